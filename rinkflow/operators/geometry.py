"""Rink geometry: raw 0-100 coordinates to feet, orientation, shot angle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.columns import num

# Goal line distance from centre ice, in feet.
GOAL_LINE = 89.0


def rink_coordinates(plays: DataFrame, orient_shots: bool = False) -> DataFrame:
    """Add x, y (feet), x2, y2 (blocked shots oriented) and x1, y1 (folded).

    Blocked shots are flipped when the home team's location has x < 0 or the
    away team's has x > 0; shots and goals are kept as given, as in the
    published tables. With ``orient_shots`` shots and goals are oriented
    too: flipped when the home team's location has x > 0 or the away team's
    has x < 0. The folded pair mirrors every location with x2 < 0 into the
    other half.
    """
    x = num("x_raw") * 1.98 - 99
    y = num("y_raw") * 0.85 - 42.5
    df = plays.withColumns({"x": x, "y": y})
    flip = ((F.col("play_type") == "BlockedShot")
            & (((F.col("event_team") == F.col("home_team")) & (F.col("x") < 0))
               | ((F.col("event_team") == F.col("away_team")) & (F.col("x") > 0))))
    if orient_shots:
        flip = flip | (F.col("play_type").isin("Shot", "Goal")
                       & (((F.col("event_team") == F.col("home_team")) & (F.col("x") > 0))
                          | ((F.col("event_team") == F.col("away_team")) & (F.col("x") < 0))))
    flip = F.coalesce(flip, F.lit(False))
    df = df.withColumns({
        "x2": F.when(flip, -F.col("x")).otherwise(F.col("x")),
        "y2": F.when(flip, -F.col("y")).otherwise(F.col("y")),
    })
    fold = F.col("x2") < 0
    return df.withColumns({
        "x1": F.when(fold, -F.col("x2")).otherwise(F.col("x2")),
        "y1": F.when(fold, -F.col("y2")).otherwise(F.col("y2")),
    })


def shot_angle(x: Column, y: Column) -> Column:
    """|atan(y / (89 - |x|))| in degrees; 90 on the goal line off-centre.

    Beyond the goal line the same formula applies (not a four-quadrant
    angle). On the goal line with y = 0 the angle is undefined (null).
    """
    depth = F.lit(GOAL_LINE) - F.abs(x)
    return (F.when(depth == 0, F.when(y != 0, F.lit(90.0)))
            .otherwise(F.abs(F.degrees(F.atan(F.try_divide(y, depth))))))


def shot_distance(x: Column, y: Column) -> Column:
    """Distance in feet from the nearer net."""
    return F.sqrt(F.pow(F.lit(GOAL_LINE) - F.abs(x), 2) + F.pow(y, 2))


def with_shot_geometry(plays: DataFrame, orient_shots: bool = False) -> DataFrame:
    """Add event_angle and event_distance from the oriented location."""
    located = rink_coordinates(plays, orient_shots)
    return located.withColumns({
        "event_angle": shot_angle(F.col("x2"), F.col("y2")),
        "event_distance": shot_distance(F.col("x2"), F.col("y2")),
    })
