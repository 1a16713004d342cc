"""How sure a season's percentages are: shares drawn towards the average, and intervals for team ratios."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.operators import players, teams


def player_shares(kept: DataFrame) -> DataFrame:
    """Per season, measure, player and team: how many tries were made.

    Shooting counts goals out of shots on goal, faceoffs those won out of those
    taken, saves those of names that were in net somewhere. All come from one
    pass over the credits of the plays.
    """
    credits = players.role_credits(kept, ("game_id", "game_season"))
    sums = credits.groupBy(F.col("game_season").alias("season"), "player", "team").agg(
        F.max((F.col("role") == players.GOALIE).cast("int")).alias("_goalie"),
        *[players.credit_sum(c) for c in ("G", "SOG", "SV", "GA", "FOW", "FOL")])
    in_net = F.max("_goalie").over(Window.partitionBy("player")) == 1
    share = lambda name, made, tries: F.struct(F.lit(name).alias("measure"), made.alias("made"), tries.alias("tries"))
    measures = F.array(share("shooting", F.col("G"), F.col("SOG")), share("faceoffs", F.col("FOW"), F.col("FOW") + F.col("FOL")),
                       share("saves", F.col("SV"), F.when(F.col("_named"), F.col("SV") + F.col("GA"))))
    return (sums.withColumn("_named", in_net).select("season", "player", "team", F.explode(measures).alias("m"))
            .select("season", "m.measure", "player", "team", "m.made", "m.tries")
            .where("season is not null and player is not null and team is not null and tries > 0"))


def shrunken_shares(shares: DataFrame) -> DataFrame:
    """Add each share as it was (raw_share) and as an estimate of the player's true one.

    The spread between players that chance doesn't explain says how far the
    season's average can be trusted more than a few tries (empirical Bayes, by the
    analysis of variance). Without such a spread everyone gets the average.
    """
    group, n, raw = ["season", "measure"], F.col("tries"), F.col("made") / F.col("tries")
    average = shares.groupBy(*group).agg((F.sum("made") / F.sum("tries")).alias("p"))
    spread = shares.join(average, group).groupBy(*group, "p").agg(
        (F.count("*") - 1).alias("k1"), F.sum(n).alias("N"), F.sum(n * n).alias("N2"),
        F.sum(n * (raw - F.col("p")) * (raw - F.col("p"))).alias("between"), F.sum(F.col("made") * (1 - raw)).alias("within"))
    a, b = F.try_divide("between", "k1"), F.try_divide("within", F.col("N") - F.col("k1") - 1)
    c = F.try_divide(F.col("N") - F.col("N2") / F.col("N"), F.col("k1"))
    weight = spread.select(*group, "p", F.try_divide(a - b, a + (c - 1) * b).alias("r"))
    prior = (1 - F.col("r")) / F.col("r")
    estimate = F.when(F.col("r") > 0, (F.col("made") + prior * F.col("p")) / (n + prior)).otherwise(F.col("p"))
    return shares.join(weight, group).select("season", "measure", "player", "team", "made", "tries",
                                             raw.alias("raw_share"), estimate.alias("estimate"))


DRAWS = 2000
# Ratio -> its counts as (part, whole) pairs; a pair after a minus counts as 1 - part / whole.
RATIOS = {"Sh_pct": ("GF SF",), "Sv_pct": ("-GA SA",), "PDO": ("GF SF", "-GA SA"),
          "SF_pct": ("SF SF+SA",), "SF_5v5_pct": ("SF_5v5 SF_5v5+SA_5v5",)}


def _ratio(sums: list[Column], pairs: tuple[str, ...]) -> Column:
    """The value of a ratio from the sums of its parts and wholes."""
    value = None
    for k, pair in enumerate(pairs):
        share = F.try_divide(sums[2 * k].cast("double"), sums[2 * k + 1].cast("double"))
        share = 1 - share if pair.startswith("-") else share
        value = share if value is None else value + share
    return value


def team_ratio_intervals(kept: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per season, team and ratio: games, value, and the 95% interval of a Poisson bootstrap.

    In each draw every game counts a random number of times, Poisson with mean 1,
    drawn from its game_id and team, so reruns agree. Tasks add up all draws of
    their games in one pass; only the sums per team and draw meet. A game with an
    unknown count is left out of the ratios that need it, and draws without a
    divisor are ignored.
    """
    games = teams.team_game_ratio_counts(kept, ("game_id", "game_season")).where("game_season is not null and team is not null")
    counts = lambda pair: [F.expr(c).cast("long") for c in pair.lstrip("-").split()]
    rows = games.select("game_id", F.col("game_season").alias("season"), "team", F.explode(F.array(*[
        F.struct(F.lit(name).alias("ratio"), F.array(*[c for pair in pairs for c in counts(pair)]).alias("counts"))
        for name, pairs in RATIOS.items()])).alias("r")).select("game_id", "season", "team", "r.*")
    known = rows.where(~F.exists("counts", lambda c: c.isNull()))

    def draw(batches):
        for batch in batches:
            sums: dict[tuple, np.ndarray] = {}
            drawn: dict[tuple, np.ndarray] = {}
            for game, season, team, ratio, held in batch.itertuples(index=False):
                if (game, team) not in drawn:
                    seed = hashlib.blake2b(f"{game}/{team}".encode(), digest_size=8).digest()
                    # Draw 0 is the season as it was played.
                    drawn = {(game, team): np.append(1, np.random.default_rng(int.from_bytes(seed)).poisson(1.0, draws))}
                added = drawn[game, team][:, None] * np.append(held, [0] * (4 - len(held)) + [1])
                sums[season, team, ratio] = sums.get((season, team, ratio), 0) + added
            for (season, team, ratio), total in sums.items():
                yield pd.DataFrame({"season": season, "team": team, "ratio": ratio, "draw": np.arange(draws + 1),
                                    **{f"s{k}": total[:, k] for k in range(5)}})

    columns = [f"s{k}" for k in range(5)]
    drawn = known.mapInPandas(draw, "season string, team string, ratio string, draw int, " + ", ".join(f"{c} long" for c in columns))
    summed = drawn.groupBy("season", "team", "ratio", "draw").agg(*[F.sum(c).alias(c) for c in columns])
    sums = [F.col(c) for c in columns]
    value = F.coalesce(*[F.when(F.col("ratio") == name, _ratio(sums, pairs)) for name, pairs in RATIOS.items()])
    first, others = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("v"))
    found = summed.withColumn("v", value).groupBy("season", "team", "ratio").agg(
        F.max(F.when(first, F.col("s4"))).alias("games"), F.max(F.when(first, F.col("v"))).alias("value"),
        F.percentile(others, [0.025, 0.975]).alias("ends"))
    return found.where("value is not null").select("season", "team", "ratio", "games", "value",
                                                   F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
