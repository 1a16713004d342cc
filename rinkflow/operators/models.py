"""Expected goals: logistic regression of goal on shot distance and angle.

Fitted with Spark ML (distributed L-BFGS over all training rows, no
penalty) and applied to every training shot. The training rows are
checkpointed to the session's shared folder first, so the fit and the
scoring read them instead of rebuilding the play table twice.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from rinkflow.session import scratch_root


def expected_goals(shots: DataFrame) -> DataFrame:
    """Per unblocked shot: label (goal 1, shot 0) and fitted goal probability."""
    rows = shots.where(F.col("play_type").isin("Shot", "Goal")
                       & F.col("event_distance").isNotNull()
                       & F.col("event_angle").isNotNull()).select(
        "game_id", "source_pos",
        (F.col("play_type") == "Goal").cast("int").alias("label"),
        "event_distance", "event_angle")
    scratch_root(rows.sparkSession)
    rows = rows.checkpoint()
    data = VectorAssembler(inputCols=["event_distance", "event_angle"],
                           outputCol="features").transform(rows)
    data = data.withColumn("label_d", F.col("label").cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="label_d",
                               regParam=0.0, elasticNetParam=0.0, maxIter=200,
                               tol=1e-12, standardization=True,
                               family="binomial").fit(data)
    scored = model.transform(data)
    return scored.select("game_id", "source_pos", "label",
                         vector_to_array("probability")[1].alias("xg"))


def goalie_expected_goals(scored: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """Per season and goalie: goals allowed against those expected from the shots faced.

    ``scored`` are the shots of ``expected_goals``, ``plays`` carry teams,
    goalies and the game's season, ``players`` the latest name of each id. Shots
    of an unknown team or at an empty net, and games without a season, don't count.
    """
    goalie = (F.when(F.col("team_id") == F.col("home_team_id"), F.col("away_goalie_id"))
              .when(F.col("team_id") == F.col("away_team_id"), F.col("home_goalie_id")))
    faced = plays.select("game_id", "source_pos", F.col("game_season").alias("season"),
                         goalie.alias("goalie_id")).where("season is not null and trim(goalie_id) != ''")
    totals = scored.join(faced, ["game_id", "source_pos"]).groupBy("season", "goalie_id").agg(
        F.count("*").alias("shots"), F.sum("label").alias("goals_against"), F.sum("xg").alias("xg_against"))
    names = players.select(F.col("player_id").alias("goalie_id"), F.col("player_name").alias("goalie"))
    return totals.join(names, "goalie_id", "left").select(
        "season", "goalie_id", "goalie", "shots", "goals_against", "xg_against",
        F.try_divide("goals_against", "xg_against").alias("goals_per_xg"))
