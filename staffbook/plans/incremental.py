"""Keeping a changed employee table current by applying only newer requests.

A maintained table lives in one folder: immutable table versions under
``versions/`` and a manifest log under ``manifests/``. Each manifest entry
names a version and the last seq applied to it, and is written only after its
version is complete, so a run that stops leaves the previous version current
and readable. Readers take the entry with the highest seq.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.operators.changes import apply_changes

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("last_seq", T.LongType(), False), T.StructField("path", T.StringType(), False)]
)


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(last applied seq, table path) of the newest committed version, if any."""
    try:
        manifests = (
            spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/manifests")
        )
    except Exception as err:  # a folder with no commit yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    row = manifests.orderBy(F.col("last_seq").desc()).first()
    return None if row is None else (int(row["last_seq"]), row["path"])


def commit_version(spark: SparkSession, root: str, table: DataFrame, last_seq: int) -> str:
    """Write a new version, then record it with its last applied seq."""
    tag = uuid.uuid4().hex
    path = f"{root}/versions/{last_seq}-{tag}"
    table.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(int(last_seq), path)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("errorifexists").json(f"{root}/manifests/{last_seq}-{tag}")
    return path


def start_table(spark: SparkSession, root: str, table: DataFrame, last_seq: int) -> str:
    """Store a starting table for ``root`` with the seq it reflects."""
    if current_version(spark, root) is not None:
        raise ValueError(f"{root} already holds a maintained table")
    return commit_version(spark, root, table, last_seq)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise ValueError(f"{root} holds no maintained table")
    return spark.read.parquet(version[1])


def apply_new_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply the requests committed after the stored seq and commit the result.

    Earlier seqs, redelivered or not, are already reflected and are skipped.
    With no newer request the stored table is returned unchanged.
    """
    version = current_version(spark, root)
    if version is None:
        raise ValueError(f"{root} holds no maintained table")
    last_seq, path = version
    newer = changes.where(F.col("seq") > F.lit(last_seq))
    newest = newer.agg(F.max("seq")).first()[0]
    if newest is None:
        return spark.read.parquet(path)
    table = apply_changes(spark.read.parquet(path), newer)
    return spark.read.parquet(commit_version(spark, root, table, int(newest)))
