"""Where jobs put the tables they write.

Jobs that must write (new employee tables, quarantines, exports) place their
output under the shared folder the cluster names in ``spark.checkpoint.dir``,
in a fresh sub-folder per run, so no run ever overwrites another's output or
its own input. Only a local session may fall back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffbook-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A path that no earlier run has used, for one run of ``job``."""
    return f"{shared_root(spark)}/staffbook/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once and stores it compressed and columnar, so later passes prune columns
    and push filters into the scan.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
