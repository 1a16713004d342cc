"""Power plays: the unbroken stretches in which one team is short of skaters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions.columns import num, penalty_minutes
from rinkflow.operators.plays import PERIOD_SECONDS
from rinkflow.operators.strength import FULL_STRENGTH, STRENGTH_FLOOR, penalty_windows


def timed_plays(plays: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Plays with their game second and both teams of their game.

    `plays` has game_id, play_type, team_id, penalty_type and the clock as text
    (time_interval, min, sec). The teams are those that the plays name, in text
    order; games that name more than two are left out.
    """
    named = plays.groupBy("game_id").agg(F.sort_array(F.collect_set("team_id")).alias("teams"),
                                         (F.max(num("time_interval").try_cast("int")) * period_seconds).alias("clock_end"))
    seconds = (period_seconds * (num("time_interval") - 1) + period_seconds - 60 * num("min") - num("sec")).try_cast("int")
    return plays.join(named.where(F.size("teams") <= 2), "game_id").select(
        "game_id", "play_type", "team_id", seconds.alias("game_seconds"), "clock_end",
        penalty_minutes("penalty_type").alias("penalty_minutes"),
        F.get("teams", F.lit(0)).alias("home_team_id"), F.get("teams", F.lit(1)).alias("away_team_id"))


def power_plays(timed: DataFrame) -> DataFrame:
    """Per game and stretch: the short-handed team, first and last second, shots and goals.

    A team that isn't named has all its skaters. Penalties that follow on each
    other while the same team stays short are one power play. Shots and goals
    are those of the other team, short_goals those of the short-handed one.
    """
    windows = penalty_windows(timed).where("clock_end is not null")
    point = lambda second, home, away: F.struct(second.alias("from"), F.lit(home).alias("home"), F.lit(away).alias("away"))
    on = lambda side, n, second: F.when(F.col(f"{side}_pen_end").isNotNull(), point(second, *((n, 0) if side == "home" else (0, n))))
    changes = [on(side, n, second + 1) for side in ("home", "away")
               for n, second in ((1, F.col("game_seconds")), (-1, F.col(f"{side}_pen_end")))]
    # Of the few seconds at which a penalty starts or ends, each lasts until the next.
    steps = (windows.select("game_id", "home_team_id", "away_team_id", "clock_end", F.explode(F.array_compact(F.array(*changes))).alias("c"))
             .groupBy("game_id", "home_team_id", "away_team_id", "clock_end", "c.from")
             .agg(F.sum("c.home").alias("home"), F.sum("c.away").alias("away")))
    game = Window.partitionBy("game_id").orderBy("from")
    skaters = lambda side: F.greatest(FULL_STRENGTH - F.sum(side).over(game), F.lit(STRENGTH_FLOOR))
    state = steps.select("game_id", "from", (F.least(F.coalesce(F.lead("from").over(game), "clock_end"), "clock_end") - 1).alias("to"),
                         skaters("home").alias("h"), skaters("away").alias("a"), "home_team_id", "away_team_id")
    short = F.when(F.col("h") < F.col("a"), F.lit("home")).when(F.col("a") < F.col("h"), F.lit("away")).otherwise("even")
    # Seconds count from 1, whatever an odd clock says.
    sited = state.withColumn("from", F.greatest("from", F.lit(1))).where("to >= `from`").withColumn("short", short)
    begins = F.coalesce(F.col("short") != F.lag("short").over(game), F.lit(True)).cast("int")
    runs = sited.withColumn("begins", begins).withColumn("run", F.sum("begins").over(game)).where("short != 'even'")
    found = runs.groupBy("game_id", "run", "short", "home_team_id", "away_team_id").agg(
        F.min("from").cast("int").alias("start_second"), F.max("to").cast("int").alias("end_second")).select(
        "game_id", F.when(F.col("short") == "home", F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("short_team_id"),
        "start_second", "end_second")
    shots = timed.where("play_type in ('Shot', 'Goal') and team_id is not null and game_seconds is not null").select(
        F.col("game_id").alias("_game"), "team_id", "play_type", "game_seconds")
    within = (F.col("game_id") == F.col("_game")) & F.col("game_seconds").between(F.col("start_second"), F.col("end_second"))
    own, goal = F.col("team_id") == F.col("short_team_id"), F.col("play_type") == "Goal"
    return found.join(shots, within, "left").groupBy("game_id", "short_team_id", "start_second", "end_second").agg(
        F.count_if(~own).alias("shots"), F.count_if(~own & goal).alias("goals"), F.count_if(own & goal).alias("short_goals"))
