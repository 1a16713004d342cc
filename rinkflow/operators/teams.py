"""Team-game roll-ups: one pass per game emits the home and the away row.

Counts compare each play's ``team_id`` with the game's two team ids. A count
is unknown (null) when a play of the counted type has an unknown team or
skater test, as a sum over an unknown value is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.columns import count_if, div, kept_type, round2, strict_count

SIDES = (("home", "away"), ("away", "home"))
# The game second of a goal whose clock can't be read: after every minute.
NEVER = 2**31 - 1


def _by(side: str) -> Column:
    return F.col("team_id") == F.col(f"{side}_team_id")


def _is(t: str) -> Column:
    return F.col("play_type") == t


def _two_rows(per_game: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Turn ``<side>_<field>`` columns of one game row into two side rows."""
    rows = [F.struct(F.lit(side).alias("side"),
                     *[F.col(f"{side}_{f}").alias(f) for f in fields])
            for side, _ in SIDES]
    return per_game.select(*keys, F.explode(F.array(*rows)).alias("r")).select(
        *keys, "r.*")


def _counter(strict: bool):
    """Three-valued counts (unknown when any test is unknown) or plain ones."""
    return strict_count if strict else count_if


def _count_aggs(strict: bool = True) -> tuple[list[Column], list[str]]:
    count = _counter(strict)
    aggs = []
    for x, y in SIDES:
        aggs += [
            count(_is("Goal") & _by(x)).alias(f"{x}_GF"),
            count(_is("Goal") & _by(y)).alias(f"{x}_GA"),
            count(_is("Shot") & _by(x)).alias(f"{x}_SF"),
            count(_is("Shot") & _by(y)).alias(f"{x}_SA"),
            count(_is("BlockedShot") & _by(x)).alias(f"{x}_BlkF"),
            count(_is("BlockedShot") & _by(y)).alias(f"{x}_BlkA"),
            count(_is("Faceoff") & _by(x)).alias(f"{x}_FOW"),
            count(_is("Faceoff") & _by(y)).alias(f"{x}_FOL"),
        ]
    periods = (F.when(F.max(F.col("period").isNull().cast("int")) == 1, None)
               .otherwise(F.max("period")).cast("int"))
    aggs += [periods.alias(f"{x}_periods") for x, _ in SIDES]
    return aggs, ["team", "GF", "GA", "SF", "SA", "BlkF", "BlkA", "FOW", "FOL", "periods"]


def _five_aggs(strict: bool = True) -> tuple[list[Column], list[str]]:
    count = _counter(strict)
    even = (F.col("home_skaters") == 5) & (F.col("away_skaters") == 5)
    aggs = []
    for x, y in SIDES:
        aggs += [
            count(_is("Shot") & _by(x) & even).alias(f"{x}_SF_5v5"),
            count(_is("Shot") & _by(y) & even).alias(f"{x}_SA_5v5"),
            count(_is("Goal") & _by(x) & even).alias(f"{x}_GF_5v5"),
            count(_is("Goal") & _by(y) & even).alias(f"{x}_GA_5v5"),
        ]
    return aggs, ["SF_5v5", "SA_5v5", "GF_5v5", "GA_5v5"]


def _special_aggs(own_view: bool, strict: bool = True) -> tuple[list[Column], list[str]]:
    count = _counter(strict)
    hs, as_ = F.col("home_skaters"), F.col("away_skaters")
    aggs = []
    for x, y in SIDES:
        if own_view and x == "away":
            pp, sh = as_ > hs, as_ < hs
        else:
            pp, sh = hs > as_, hs < as_
        goal = _is("Goal")
        aggs += [
            count(goal & _by(x) & pp).alias(f"{x}_GF_pp"),
            count(goal & _by(y) & pp).alias(f"{x}_GA_pp"),
            count(goal & _by(x) & sh).alias(f"{x}_GF_sh"),
            count(goal & _by(y) & sh).alias(f"{x}_GA_sh"),
        ]
    return aggs, ["GF_pp", "GA_pp", "GF_sh", "GA_sh"]


def _per_game(kept: DataFrame, keys, parts) -> DataFrame:
    """One group-by per game with the aggregates of ``parts``, as side rows.

    The side's team abbreviation is taken from the per-game ``home_team`` /
    ``away_team`` columns (grouped on when they are among ``keys``).
    """
    aggs = [a for p in parts for a in p[0]]
    fields = [f for p in parts for f in p[1]]
    if "team" in fields:
        aggs = [F.first(f"{x}_team").alias(f"{x}_team") for x, _ in SIDES
                if f"{x}_team" not in keys] + aggs
    return _two_rows(kept.groupBy(*keys).agg(*aggs), list(keys), fields)


def team_game_counts(kept: DataFrame, keys=("game_id",), strict: bool = True) -> DataFrame:
    """Goals, shots, blocks and faceoffs for and against, and periods.

    ``strict=False`` counts a play of unknown team as no play instead of
    making the count unknown.
    """
    return _per_game(kept, keys, [_count_aggs(strict)])


def team_game_5v5(kept: DataFrame, keys=("game_id",), strict: bool = True) -> DataFrame:
    """Shots and goals for and against with five skaters a side."""
    return _per_game(kept, keys, [_five_aggs(strict)])


def team_game_ratio_counts(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """The counts behind the ratios: goals and shots, overall and with five skaters a side."""
    return _per_game(kept, keys, [_count_aggs(), _five_aggs()])


def team_game_special_teams(kept: DataFrame, keys=("game_id",),
                            own_view: bool = False, strict: bool = True) -> DataFrame:
    """Power-play and short-handed goals for and against.

    By default both rows test the home side (pp: home skaters > away
    skaters), so an away power-play goal counts as the away team's GF_sh.
    With ``own_view`` each row tests from its own team.
    """
    return _per_game(kept, keys, [_special_aggs(own_view, strict)])


def _ratios(df: DataFrame) -> DataFrame:
    sh = round2(div(F.col("GF"), F.col("SF")))
    sv = round2(1 - div(F.col("GA"), F.col("SA")))
    return df.withColumns({
        "Sh_pct": sh, "Sv_pct": sv, "PDO": sh + sv,
        "SF_pct": round2(div(F.col("SF"), F.col("SF") + F.col("SA"))),
        "SF_5v5_pct": round2(div(F.col("SF_5v5"), F.col("SF_5v5") + F.col("SA_5v5"))),
    })


def team_game_ratios(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Shooting and save percentages, PDO and shot shares, two places."""
    rows = _ratios(team_game_ratio_counts(kept, keys))
    return rows.select(*keys, "side", "Sh_pct", "Sv_pct", "PDO", "SF_pct", "SF_5v5_pct")


def team_game_table(kept: DataFrame, keys=("game_id",), strict: bool = True,
                    own_view: bool = False) -> DataFrame:
    """All team-game columns in one aggregation pass per game."""
    return _ratios(_per_game(kept, keys, [_count_aggs(strict), _five_aggs(strict),
                                          _special_aggs(own_view, strict)]))


MIRROR_PAIRS = [("GF", "GA"), ("GA", "GF"), ("SF", "SA"), ("SA", "SF"),
                ("BlkF", "BlkA"), ("FOW", "FOL"), ("SF_5v5", "SA_5v5"),
                ("GF_5v5", "GA_5v5")]


def team_mirror_check(rows: DataFrame) -> DataFrame:
    """Games whose home figures for differ from the away figures against.

    ``rows`` has a home and an away row per game (``team_game_table``), also
    as stored earlier. Pairs are equal when both are null or both equal; a
    missing row counts as null figures.
    """
    columns = dict.fromkeys(c for pair in MIRROR_PAIRS for c in pair)
    g = rows.groupBy("game_id").agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
        for side in ("home", "away") for c in columns])
    broken = sum((F.when(F.col(f"home_{x}").eqNullSafe(F.col(f"away_{y}")), 0).otherwise(1)
                  for x, y in MIRROR_PAIRS), F.lit(0))
    return g.select("game_id", broken.cast("int").alias("broken")).where("broken > 0")


def team_season_standings(counts: DataFrame, keys=("season", "team")) -> DataFrame:
    """Per season and team: games, wins, losses, ties, goals for/against."""
    gf, ga = F.col("GF"), F.col("GA")
    return counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("GP"),
        F.count(F.when(gf > ga, 1)).alias("W"),
        F.count(F.when(gf < ga, 1)).alias("L"),
        F.count(F.when(gf == ga, 1)).alias("T"),
        F.coalesce(F.sum(gf), F.lit(0)).cast("bigint").alias("GF"),
        F.coalesce(F.sum(ga), F.lit(0)).cast("bigint").alias("GA"))


def game_results(kept: DataFrame, keys=("game_id", "game_season")) -> DataFrame:
    """One row per game: home and away team and the home side's GF and GA."""
    return kept.groupBy(*keys).agg(
        F.first("home_team").alias("home"), F.first("away_team").alias("away"),
        strict_count(_is("Goal") & _by("home")).alias("GF"),
        strict_count(_is("Goal") & _by("away")).alias("GA"))


def head_to_head(results: DataFrame) -> DataFrame:
    """Per season and pair of teams: games against each other and wins.

    ``results`` holds one row per game (``game_results``).
    """
    g = results.withColumnRenamed("game_season", "season").where(
        F.col("home") != F.col("away"))
    swap = F.col("home") > F.col("away")
    a = F.when(swap, F.col("away")).otherwise(F.col("home"))
    b = F.when(swap, F.col("home")).otherwise(F.col("away"))
    a_goals = F.when(swap, F.col("GA")).otherwise(F.col("GF"))
    b_goals = F.when(swap, F.col("GF")).otherwise(F.col("GA"))
    return g.groupBy("season", a.alias("team_a"), b.alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(a_goals > b_goals, 1)).alias("wins_a"),
        F.count(F.when(b_goals > a_goals, 1)).alias("wins_b")).withColumn(
        "ties", F.col("games") - F.col("wins_a") - F.col("wins_b"))


def win_probability_table(plays: DataFrame, minutes: int = 60) -> DataFrame:
    """Per minute played and goal difference then: how often the home team went on to win.

    Every game with a real play counts in every minute. Goals of a team that
    doesn't play are ignored; goals without a readable time count only in the result.
    """
    goal = F.col("play_type") == "Goal"
    home, away = (F.when(goal & _by(side), F.coalesce("game_seconds", F.lit(NEVER)))
                  for side in ("home", "away"))
    games = plays.where(kept_type("play_type")).groupBy("game_id").agg(
        F.collect_list(home).alias("home"), F.collect_list(away).alias("away"))
    result = F.size("home") - F.size("away")
    by_minute = games.select("home", "away", result.alias("result"),
                             F.explode(F.sequence(F.lit(0), F.lit(minutes))).alias("minute"))
    scored = lambda side: F.size(F.filter(side, lambda second: second <= 60 * F.col("minute")))
    return (by_minute.select("minute", (scored("home") - scored("away")).alias("goal_diff"), "result")
            .groupBy("minute", "goal_diff")
            .agg(F.count("*").alias("games"), F.count_if(F.col("result") > 0).alias("home_wins"),
                 F.count_if(F.col("result") == 0).alias("ties"))
            .withColumn("home_win_share", F.col("home_wins") / F.col("games")))
