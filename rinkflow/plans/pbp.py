"""The full enriched play-by-play table (43 columns).

Order-dependent columns (interval, running score, strength, game date) are
computed over all plays first; plays without a type are dropped last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.operators import geometry
from rinkflow.sources.schemas import ON_ICE

PBP_COLUMNS = [
    "Season", "game_id", "game_date", "home_team", "away_team", "home_score",
    "away_score", "play_index", "period", "min", "sec", "game_seconds",
    "event_interval", "event_type", "event_team", "event_player_1",
    "event_player_2", "event_player_3", "event_detail", "x_coord", "y_coord",
    "home_skaters", "away_skaters", "event_angle", "event_distance",
    "x_coord_2", "y_coord_2", "x_coord_1", "y_coord_1", "home_goalie",
    "away_goalie", *ON_ICE,
]


def enriched(plan) -> DataFrame:
    """All plays with geometry and game date, before the type filter."""
    return geometry.with_shot_geometry(plan.seasoned)


def play_by_play(plan) -> DataFrame:
    """One row per play with a type, in the published column order."""
    return published(enriched(plan))


def published(located: DataFrame) -> DataFrame:
    """Plays with a type under the published column names and order."""
    e = located.where(F.col("play_type").isNotNull() & (F.col("play_type") != ""))
    return e.select(
        F.col("season_label").alias("Season"), "game_id", "game_date",
        "home_team", "away_team", "home_score", "away_score", "play_index",
        "period", "min", "sec", "game_seconds", "event_interval",
        F.col("play_type").alias("event_type"), "event_team", "event_player_1",
        "event_player_2", "event_player_3", "event_detail",
        F.col("x").alias("x_coord"), F.col("y").alias("y_coord"),
        "home_skaters", "away_skaters", "event_angle", "event_distance",
        F.col("x2").alias("x_coord_2"), F.col("y2").alias("y_coord_2"),
        F.col("x1").alias("x_coord_1"), F.col("y1").alias("y_coord_1"),
        "home_goalie", "away_goalie", *ON_ICE)
