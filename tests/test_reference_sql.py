"""Each job with reference SQL returns the same table as the SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from rinkflow import jobs
from rinkflow.sql import reference_queries
from tests.compare import assert_same

TABLES = ["game_docs", "league_seasons", "season_teams", "play_feed", "schedule_pages"]
SQL = reference_queries()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    expected = duck(root).execute(SQL[name]).df()
    actual = getattr(jobs, name)(spark, root).toPandas()
    assert_same(actual, expected)
