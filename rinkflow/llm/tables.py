"""Reading the input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to a new folder that all executors share, and read back.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_columns(df: DataFrame, *without: str) -> list[Column]:
    """The columns of a table by name, whatever characters the names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if name not in without]


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python that many rows at a time: whole texts and signatures are long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
