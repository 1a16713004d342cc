"""Power plays of the live feed, corrected as late plays and corrections arrive.

The stream keeps the current version of every play as state. Each micro-batch
appends the plays that changed to a log and finds the power plays of the games it
touched anew. Readers take the latest result of each game. A replayed batch
overwrites its own folders, so a restart from the checkpoint loses and doubles
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.operators.feed import parse_payload, winner_order
from rinkflow.operators.power_plays import power_plays, timed_plays
from rinkflow.streaming.feed import feed_stream

CLOCK = ["play_index", "revision", "play_type", "team_id", "time_interval", "min", "sec", "play_summary"]
PLAY = ["play_type", "team_id", "time_interval", "min", "sec", "penalty_type"]
POWER_PLAYS = ("game_id string, short_team_id string, start_second int, end_second int, "
               "shots long, goals long, short_goals long, batch_id int")


def run_power_plays(spark: SparkSession, source: str, out: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> None:
    """Follow the feed to the end of what is available, then stop."""
    parsed = parse_payload(feed_stream(spark, source, files_per_trigger), CLOCK).where("_ok and _p.play_index is not null")
    msgs = parsed.select("msg_id", "game_id", "received_at", "_p.*").withColumn("penalty_type", F.col("play_summary.penalty_type"))
    # Repeats have the same winner, so they need no state of their own.
    state = msgs.groupBy("game_id", "play_index").agg(F.max_by(F.struct(*PLAY), winner_order()).alias("play"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        changed = f"{out}/plays/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(changed)
        touched = spark.read.parquet(changed).select("game_id").distinct()
        log = spark.read.parquet(f"{out}/plays").where(F.col("batch_id") <= batch_id).join(touched, "game_id", "left_semi")
        current = log.groupBy("game_id", "play_index").agg(F.max_by("play", "batch_id").alias("play"))
        found = touched.join(power_plays(timed_plays(current.select("game_id", "play.*"))), "game_id", "left")
        found.write.mode("overwrite").parquet(f"{out}/power_plays/batch_id={batch_id}")

    (state.writeStream.outputMode("update").foreachBatch(follow).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_power_plays(spark: SparkSession, out: str) -> DataFrame:
    """The current power plays of every game; a game left without any has none."""
    log = spark.read.schema(POWER_PLAYS).parquet(f"{out}/power_plays")
    latest = log.groupBy("game_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["game_id", "batch_id"], "left_semi").where("start_second is not null").drop("batch_id")
