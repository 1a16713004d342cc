"""Column helpers and the per-game pandas hook on small hand-made frames."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import types as T

from rinkflow.functions.columns import ensure_columns
from rinkflow.plans.per_game import per_game


def test_ensure_columns_adds_typed_nulls_only_where_missing(spark):
    df = spark.createDataFrame([("g1", "3")], "game_id string, x_coord string")
    schema = T.StructType([T.StructField("game_id", T.StringType()),
                           T.StructField("x_coord", T.StringType()),
                           T.StructField("loser_id", T.StringType()),
                           T.StructField("period", T.IntegerType())])
    out = ensure_columns(df, schema)
    assert out.columns == ["game_id", "x_coord", "loser_id", "period"]
    assert dict(out.dtypes)["period"] == "int"
    assert out.first().asDict() == {"game_id": "g1", "x_coord": "3", "loser_id": None,
                                    "period": None}
    assert ensure_columns(out, schema) is out


def test_per_game_sees_each_game_whole(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), ("c", None)],
                               "game_id string, v int")

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"game_id": [pdf.game_id.iloc[0]], "n": [len(pdf)],
                             "total": [pdf.v.fillna(0).sum()]})

    got = per_game(df, summary, "game_id string, n long, total long").collect()
    assert sorted((r.game_id, r.n, r.total) for r in got) == [("a", 2, 3), ("b", 1, 5),
                                                              ("c", 1, 0)]
