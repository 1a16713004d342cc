"""Patterns of plays after a faceoff that lead to goals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.session import scratch_root

LEAST_SEQUENCES = 20
LEAST_SHARE = 0.01


def faceoff_sequences(ordered: DataFrame) -> DataFrame:
    """Per distinct sequence after a faceoff: its items and how many there were, with their goals.

    `ordered` has plays with a real type in event order. A sequence starts at a
    faceoff of a known team and ends with the first goal or before the next
    faceoff. Items are the plays between by a known team: the type with + for
    the faceoff's team, - for the other.
    """
    game = Window.partitionBy("game_id").orderBy("event_seq")
    since = ordered.select("game_id", "event_seq", "play_type", "team_id",
                           F.sum((F.col("play_type") == "Faceoff").cast("int")).over(game).alias("faceoff"))
    plays = since.where("faceoff > 0").groupBy("game_id", "faceoff").agg(
        F.sort_array(F.collect_list(F.struct("event_seq", "play_type", "team_id"))).alias("p"))
    team, goal = F.col("p")[0]["team_id"], F.array_position("p.play_type", "Goal").cast("int")
    between = F.slice("p", F.lit(2), F.when(goal > 0, goal - 2).otherwise(F.size("p") - 1))
    items = F.transform(F.filter(between, lambda p: p["team_id"].isNotNull()),
                        lambda p: F.concat(p["play_type"], F.when(p["team_id"] == team, "+").otherwise("-")))
    scorer = F.when(goal > 0, F.get("p", goal - 1)["team_id"])
    return plays.where(team.isNotNull()).select(items.alias("rest"), (scorer == team).alias("own")).groupBy("rest").agg(
        F.count("*").alias("sequences"), F.count_if("own").alias("goals_for"), F.count_if(~F.col("own")).alias("goals_against"))


def goal_patterns(sequences: DataFrame, least: int = LEAST_SEQUENCES, share: float = LEAST_SHARE) -> DataFrame:
    """Patterns that at least `least` sequences and a `share` of all hold, with the goals that followed.

    A pattern's items occur in its order, with others in between at will. Patterns
    grow by one item a step: after the first place where a pattern ends, each kind
    of play that still follows makes a longer one. Sequences with the same rest
    are one row, so a step's work doesn't grow with the number of games alone.
    """
    scratch_root(sequences.sparkSession)  # where checkpoints go
    counts = ["sequences", "goals_for", "goals_against"]
    sums = [F.sum(c).cast("long").alias(c) for c in counts]
    open_ends = sequences.withColumn("pattern", F.array().cast("array<string>")).checkpoint()
    everything = open_ends.groupBy("pattern").agg(*sums).checkpoint()
    total = everything.agg(F.sum("sequences")).first()[0] or 0
    enough = (F.col("sequences") >= least) & (F.col("sequences") >= F.lit(share) * total)
    found = [everything.where(enough)]
    while True:
        grown = open_ends.select("pattern", "rest", *counts, F.explode(F.array_distinct("rest")).alias("item"))
        longer = grown.groupBy("pattern", "item").agg(*sums).where(enough).checkpoint()
        if longer.isEmpty():
            break
        found.append(longer.select(F.array_append("pattern", F.col("item")).alias("pattern"), *counts))
        after = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest"))
        open_ends = (grown.join(longer.select("pattern", "item"), ["pattern", "item"], "left_semi")
                     .select(F.array_append("pattern", F.col("item")).alias("pattern"), after.alias("rest"), *counts)
                     .groupBy("pattern", "rest").agg(*sums).checkpoint())
    return reduce(DataFrame.union, found).select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("items"), *counts)
