"""Folders that keep versions, so that a rerun replaces what readers see.

A run writes its files below a folder of its own and then commits a manifest that
names them. Readers follow the latest manifest. It becomes visible with the rename
of one small file, so they see either all of a run's files or none, and a run that
dies halfway leaves them with the version before.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version long, content string"


class Versions:
    """The versions below one folder, for one writer at a time and any number of readers.

    Nothing is deleted: earlier versions stay readable for jobs that started with
    them, and whoever owns the folder decides how long to keep them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def new_folder(self) -> str:
        """A folder for the files of one run."""
        return f"{self.path}/runs/{uuid.uuid4().hex}"

    def _latest(self) -> tuple[int, Any]:
        try:
            manifests = self.spark.read.schema(_MANIFEST).json(f"{self.path}/manifests/*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        row = manifests.agg(F.max_by(F.struct("version", "content"), "version").alias("m")).first()["m"]
        return (row["version"], json.loads(row["content"])) if row else (0, None)

    def latest(self) -> Any:
        """What the latest run committed; None if none has."""
        return self._latest()[1]

    def commit(self, content: Any) -> None:
        """Make a run's files the version that readers see; `content` says where they are."""
        version = self._latest()[0] + 1
        (self.spark.createDataFrame([(version, json.dumps(content))], _MANIFEST).coalesce(1)
         .write.json(f"{self.path}/manifests/{version:08d}-{uuid.uuid4().hex}"))
