"""Mixing sources to target weights along a training curriculum.

Every source has a weight schedule over the run, a straight line from its first
to its last weight. The area under the line is the source's share of the run;
the inverse of the running area says when the source's next word is due. Each
document gets its place in the source's word stream from sums over hash ranges,
and so its position in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.tables import own_columns, stored

WORD = r"[^\x20\x09-\x0D]+"
# A source's documents are summed in 2^12 hash ranges, so that even a source with
# most of all rows is spread over many tasks.
RANGE_BITS = 12
WEIGHTS = (3.0, 1.0, 2.0)
# How far a source's weight moves over the run, relative to its mean weight.
TILTS = (0.5, -0.5, 0.0)


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, volume: float = 1.5, most_repeats: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS,
                   tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """Per source: the words to take from it and its schedule's tilt.

    `sizes` has (source, source_size). Sources in code-point order, null last,
    weigh `weights` in turn and share `volume` times all words. No target
    exceeds `most_repeats` times its source; the excess goes to the others by
    weight. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", pick(weights).alias("weight"), pick(tilts).alias("tilt"))
    # Sources reach their limit in the order of limit per weight. The level is the
    # words per unit of weight that the sources below their limit share.
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * most_repeats
    level = ((F.sum("source_size").over(everything) * volume
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(from_here))
    fits = F.when(level * F.col("weight") <= limit, level)
    return (weighed.withColumn("__fits", fits)
            .withColumn("__level", F.max("__fits").over(everything))
            .select("source", "source_size", "tilt",
                    F.least(limit, F.coalesce(F.col("__level") * F.col("weight"), limit)).alias("target")))


def due(share: Column, tilt: Column) -> Column:
    """When in the run (0 to 1) a source has given this share of its words.

    The weight runs from 1 + tilt to 1 - tilt (mean 1), so the area up to t is
    (1 + tilt) t - tilt t^2; this is its inverse.
    """
    curve = F.sqrt(F.greatest((1 + tilt) * (1 + tilt) - 4 * tilt * share, F.lit(0.0)))
    return F.when(tilt == 0, share).otherwise((1 + tilt - curve) / F.when(tilt != 0, 2 * tilt) + 0.0)


def mixed(documents: DataFrame, volume: float = 1.5, most_repeats: float = 2.0,
          weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS,
          column: str = "mix") -> DataFrame:
    """Add a struct (size, source_size, target, taken, position, again) to every document.

    `taken` counts the words that the mix takes of the document, repeats
    included; a source's documents are read in hash order again and again until
    its target is met, so the last one may be taken in part. `position` (0 to
    1) is when the document is first due, null if it isn't taken. The order
    depends only on doc_id and text, so reruns agree. Null texts have no words;
    null sources form a source. All other columns stay; an existing column of
    that name is replaced.
    """
    sized = (documents.withColumn("__size", word_count("text"))
             .withColumn("__place", F.xxhash64("doc_id", "text"))
             .withColumn("__range", F.shiftright("__place", 64 - RANGE_BITS)))
    ranges = stored(sized.groupBy(F.col("source").alias("__source"), F.col("__range").alias("__part"))
                    .agg(F.sum("__size").alias("words")), "source-ranges")
    totals = ranges.groupBy(F.col("__source").alias("source")).agg(F.sum("words").alias("source_size"))
    of_source = Window.partitionBy("__source")
    ranges = ranges.select(
        "__source", "__part",
        (F.sum("words").over(of_source.orderBy("__part")) - F.col("words")).alias("__before"))
    targets = source_targets(totals, volume, most_repeats, weights, tilts).select(
        F.col("source").alias("__owner"), F.col("source_size").alias("__source_size"),
        F.col("tilt").alias("__tilt"), F.col("target").alias("__target"))
    placed = (sized.join(ranges, F.col("source").eqNullSafe(F.col("__source"))
                         & (F.col("__range") == F.col("__part")))
              .join(targets, F.col("source").eqNullSafe(F.col("__owner"))))
    in_range = Window.partitionBy("__source", "__part").orderBy("__place", "doc_id")
    size, total, target = F.col("__size"), F.col("__source_size"), F.col("__target")
    words = F.round(target).cast("long")
    start = (F.col("__before") + F.sum("__size").over(
        in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size)
    passes = F.when(total > 0, F.floor(words / total)).otherwise(0)
    placed = placed.withColumn("__start", start)
    last = F.least(F.greatest(words - passes * total - F.col("__start"), F.lit(0)), size)
    taken = passes * size + last
    return placed.withColumn(column, F.struct(
        size.alias("size"), total.alias("source_size"), target.alias("target"),
        taken.cast("long").alias("taken"),
        F.when(taken > 0, due(F.col("__start") / target, F.col("__tilt"))).alias("position"),
        F.when(taken > 0, due((F.col("__start") + total) / target, F.col("__tilt"))).alias("again"),
    )).select(*own_columns(documents, column), column)


def training_order(documents: DataFrame, column: str = "mix") -> DataFrame:
    """The mixed documents as the run reads them: one row per reading, sorted by position.

    Takes the result of `mixed`. A document read twice gives two rows; `words`
    says how many of its words a reading takes. Documents not taken are left out.
    """
    mix = F.col(column)
    first = F.least(mix["taken"], mix["size"])
    readings = F.array(F.struct(mix["position"].alias("position"), first.alias("words")),
                       F.struct(mix["again"].alias("position"), (mix["taken"] - first).alias("words")))
    return (documents.withColumn("__reading", F.explode(readings)).drop(column)
            .withColumns({"position": F.col("__reading")["position"], "words": F.col("__reading")["words"]})
            .drop("__reading").where("words > 0").orderBy("position", "doc_id"))
