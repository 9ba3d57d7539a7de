"""Erase the data of deleted employees wherever it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.schema import DELETE, VALUE_COLUMNS
from staffbook.sources.json_feed import readable_id
from staffbook.sources.sinks import replace_table

COUNTS = ("employee_rows", "update_rows", "feed_lines")


def erase_deleted(employees: DataFrame, changes: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Write the three tables without the data of deleted ids, and count what was removed.

    An id is erased once the log holds a delete for it. Its employees, its
    updates and the feed lines with its id are left out; delete requests stay, as
    they keep a reload from bringing the id back, but lose all values. The
    cleaned tables are written to ``employees``, ``changes`` and
    ``employee_json`` under ``target``, which may not hold any of them yet.
    Returns one row for each erased id: ``id``, ``employee_rows``,
    ``update_rows``, ``feed_lines``.
    """
    erased = changes.where((F.col("op") == DELETE) & F.col("id").isNotNull()).select("id").distinct()
    is_delete = F.col("op") == DELETE
    lines = feed.withColumn("_id", readable_id("body"))

    requests = changes.select(*(F.when(~is_delete, F.col(c)).alias(c) if c in VALUE_COLUMNS else F.col(c) for c in changes.columns))
    updates = requests.where(~is_delete).join(erased, "id", "left_anti").select(*changes.columns)
    cleaned = {
        "employees": employees.join(erased, "id", "left_anti").select(*employees.columns),
        "changes": updates.unionByName(requests.where(is_delete)),
        "employee_json": lines.join(erased.withColumnRenamed("id", "_id"), "_id", "left_anti").select(*feed.columns),
    }
    for name, table in cleaned.items():
        replace_table(table, f"{target.rstrip('/')}/{name}")

    held = (employees.select("id"), changes.where(~is_delete).select("id"), lines.select(F.col("_id").alias("id")))
    removed = erased
    for name, ids in zip(COUNTS, held):
        removed = removed.join(ids.groupBy("id").agg(F.count("*").alias(name)), "id", "left")
    return removed.select("id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS))
