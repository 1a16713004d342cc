"""Session settings and the shared scratch location.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be a
shared file system; only a local-mode session without the setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The unit shuffled on game_id is a whole game document, which expands
    # into its few hundred plays after the shuffle; smaller post-shuffle
    # partitions keep the per-task event-order sort in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.ui.enabled": "false",
    # The jobs build wide plans from hundreds of column expressions; capturing
    # the Python call site of each one costs JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming de-duplication keeps one key per message id; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "rinkflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir", None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets
    a new private folder; any other session without it is an error, since a
    machine-local folder is not visible to executors on other hosts.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    local = tempfile.mkdtemp(prefix="rinkflow-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{job}/{uuid.uuid4().hex}"
