"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffbook.schema import as_employees


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_employees(spark: SparkSession, folder: str) -> DataFrame:
    return as_employees(read_table(spark, folder, "employees"))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "changes")


def scan_table(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Every row and column of a catalog table (``db.name``) or a stored path."""
    if "/" in source or ":" in source:
        return spark.read.format(format).load(source)
    return spark.table(source)
