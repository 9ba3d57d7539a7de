"""The commits of a streaming job: which stored parts make up its current output.

Each batch first writes its parts and then one manifest naming all current
ones. A batch whose manifest is complete is committed; a stopped batch leaves
none, so readers keep using the previous one. Parts are never changed.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

_MANIFEST = "state string"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/manifests"

    def _batches(self) -> list[int]:
        """Batches with a manifest folder, complete or not, newest first."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.folder)
        system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if not system.exists(path):
            return []
        return sorted((int(f.getPath().getName()) for f in system.listStatus(path)), reverse=True)

    def latest(self) -> tuple[int, dict] | None:
        """(batch id, state) of the last committed batch."""
        for batch in self._batches():
            row = self.spark.read.schema(_MANIFEST).json(f"{self.folder}/{batch}").first()
            if row is not None:
                return batch, json.loads(row["state"])
        return None

    def commit(self, batch: int, state: dict) -> None:
        entry = self.spark.createDataFrame([(json.dumps(state),)], _MANIFEST)
        entry.coalesce(1).write.mode("overwrite").json(f"{self.folder}/{batch}")
