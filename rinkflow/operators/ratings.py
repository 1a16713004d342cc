"""Ratings of teams by strength of schedule, and of players by who is on the ice with them.

A simple rating system for teams: a rating is the average goal differential
plus the average rating of the opponents faced, centred so the ratings of a
season average zero.

The games are reduced in Spark to what the equations need: per season and
team the games and average differential, and per season and pair of teams
the number of games between them. That schedule matrix is bounded by the
square of the number of teams in a season, whatever the number of games, so
each season's own small system is solved in one task
(``applyInPandas`` over the season group).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATING_SCHEMA = ("season string, team string, games bigint, goal_diff_per_game double, "
                 "schedule_strength double, rating double")


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    base = pdf.drop_duplicates("team").set_index("team").sort_index()
    teams = base.index.to_list()
    pos = {t: i for i, t in enumerate(teams)}
    n = np.zeros((len(teams), len(teams)))
    for team, opp, games in pdf[["team", "opp", "pair_games"]].itertuples(index=False):
        n[pos[team], pos[opp]] += games
    mov = base["mov"].to_numpy(dtype=float)
    share = n / n.sum(axis=1, keepdims=True)
    # Where half steps of the schedule lead in the end: the average over all teams that
    # are linked by games. It settles the ratings of groups that never meet, too.
    linked = np.linalg.matrix_power((np.eye(len(teams)) + share) / 2, 1 << 40)
    rating = np.linalg.solve(np.eye(len(teams)) - share + linked, mov)
    rating -= rating.mean()
    return pd.DataFrame({
        "season": pdf["season"].iloc[0], "team": teams,
        "games": base["games"].to_numpy(dtype="int64"), "goal_diff_per_game": mov,
        "schedule_strength": share @ rating, "rating": rating})


def team_ratings(results: DataFrame) -> DataFrame:
    """Per season and team: games, average goal differential and rating.

    ``results`` holds one row per game (game_season, home, away, GF, GA of
    the home side). Games with unknown goals or team do not enter the
    ratings.
    """
    games = results.select(F.col("game_season").alias("season"), F.col("home").alias("team"),
                           F.col("away").alias("opp"), "GF", "GA").where(
        F.col("team").isNotNull() & F.col("opp").isNotNull()
        & F.col("GF").isNotNull() & F.col("GA").isNotNull())
    sides = F.array(
        F.struct(F.col("team").alias("team"), F.col("opp").alias("opp"),
                 (F.col("GF") - F.col("GA")).alias("diff")),
        F.struct(F.col("opp").alias("team"), F.col("team").alias("opp"),
                 (F.col("GA") - F.col("GF")).alias("diff")))
    both = games.select("season", F.explode(sides).alias("r")).select("season", "r.*")
    pairs = both.groupBy("season", "team", "opp").agg(
        F.count(F.lit(1)).alias("pair_games"), F.sum("diff").alias("pair_diff"))
    team = Window.partitionBy("season", "team")
    games_played = F.sum("pair_games").over(team)
    matrix = pairs.select(
        "season", "team", "opp", "pair_games", games_played.alias("games"),
        (F.sum("pair_diff").over(team) / games_played).alias("mov"))
    return matrix.groupBy("season").applyInPandas(_solve, RATING_SCHEMA)



ON_ICE_WEIGHT = 10.0


def adjusted_plus_minus(plays: DataFrame, names: DataFrame, weight: float = ON_ICE_WEIGHT) -> DataFrame:
    """Per season and player: goals for and against while on the ice, and a rating adjusted for the others there.

    A goal is worth 1, the sum of the ratings of the players on the ice for it
    less that of those against it; the ratings fit all goals of a season best,
    with `weight` times their squares holding them near zero (ridge regression).
    Spark adds up how often players were on the ice with and against each other;
    a season's equations, as many as it has players, are then solved directly.
    Ids listed on both sides of a goal are left out of it. `names` has player_id
    and player_name.
    """
    ids = lambda side: F.array_distinct(F.filter(
        F.array(*[F.col(f"{side}_player_{k}_id") for k in range(1, 7)]), lambda i: i.isNotNull() & (i != "")))
    goals = plays.where("play_type = 'Goal' and game_season is not null").select(
        F.col("game_season").alias("season"), ids("plus").alias("for"), ids("minus").alias("against"))
    signed = lambda one, other, sign: F.transform(F.array_except(one, other), lambda i: F.struct(i.alias("id"), F.lit(sign).alias("sign")))
    sides = goals.select("season", F.concat(signed("for", "against", 1), signed("against", "for", -1)).alias("on"))
    # At most twelve players a goal, so at most 144 pairs.
    pairs = sides.select("season", "on", F.explode("on").alias("a")).select("season", "a", F.explode("on").alias("b"))
    same = F.col("a.id") == F.col("b.id")
    met = pairs.groupBy("season", F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(
        F.sum(F.col("a.sign") * F.col("b.sign")).alias("n"),
        F.count_if(same & (F.col("a.sign") > 0)).alias("goals_for"), F.count_if(same & (F.col("a.sign") < 0)).alias("goals_against"))

    def solve(met: pd.DataFrame) -> pd.DataFrame:
        own = met[met["a"] == met["b"]].sort_values("a")
        place = pd.Series(np.arange(len(own)), index=own["a"])
        equations = np.zeros((len(own), len(own)))
        equations[place[met["a"]], place[met["b"]]] = met["n"]
        equations[np.diag_indices(len(own))] += weight
        wanted = (own["goals_for"] - own["goals_against"]).to_numpy(float)
        return own.assign(player_id=own["a"], rating=np.linalg.solve(equations, wanted))[
            ["season", "player_id", "goals_for", "goals_against", "rating"]]

    rated = met.groupBy("season").applyInPandas(
        solve, "season string, player_id string, goals_for long, goals_against long, rating double")
    return rated.join(names.select("player_id", F.col("player_name").alias("player")), "player_id", "left").select(
        "season", "player_id", "player", "goals_for", "goals_against", "rating")
