"""What a newly loaded feed does to the employee table: merging it, or replacing the table by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.schema import EMPLOYEE_COLUMNS
from staffbook.sources.json_feed import LOAD_EMPLOYEES_JSON_SQL


def merge_feed(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Every row of ``feed``, and the rows of ``employees`` whose id it lacks.

    An id in the feed loses all its stored rows and gets all its feed rows,
    NULLs and repeats included, so merging the same feed again changes nothing.
    """
    kept = employees.join(feed.select("id").distinct(), "id", "left_anti")
    return feed.select(*EMPLOYEE_COLUMNS).unionByName(kept.select(*EMPLOYEE_COLUMNS))


def compare_tables(current: DataFrame, new: DataFrame) -> DataFrame:
    """``(id, status, current_rows, new_rows)``: what replacing ``current`` by ``new`` does to each id.

    ``status`` is 'added', 'removed', 'unchanged' (the same rows, each equally
    often) or 'changed'. Equal rows are counted before ids are compared, so an
    id with very many rows is spread over tasks.
    """
    tagged = current.select(*EMPLOYEE_COLUMNS, F.lit(1).alias("in_current"), F.lit(0).alias("in_new")).unionByName(
        new.select(*EMPLOYEE_COLUMNS, F.lit(0).alias("in_current"), F.lit(1).alias("in_new"))
    )
    rows = tagged.groupBy(*EMPLOYEE_COLUMNS).agg(F.sum("in_current").alias("c"), F.sum("in_new").alias("n"))
    ids = rows.groupBy("id").agg(
        F.sum("c").alias("current_rows"), F.sum("n").alias("new_rows"), F.bool_and(F.col("c") == F.col("n")).alias("same")
    )
    status = (
        F.when(F.col("current_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("same"), "unchanged")
        .otherwise("changed")
    )
    return ids.select("id", status.alias("status"), "current_rows", "new_rows")


# Reference answers in DuckDB SQL over views ``employees`` and ``employee_json``.
MERGE_FEED_SQL = f"""
WITH feed AS ({LOAD_EMPLOYEES_JSON_SQL})
SELECT * FROM feed UNION ALL SELECT * FROM employees WHERE id NOT IN (SELECT id FROM feed)
"""

COMPARE_TABLES_SQL = f"""
WITH feed AS ({LOAD_EMPLOYEES_JSON_SQL}),
both_tables AS (SELECT *, 1 AS c, 0 AS n FROM employees UNION ALL SELECT *, 0, 1 FROM feed),
counted AS (SELECT {", ".join(EMPLOYEE_COLUMNS)}, sum(c) AS c, sum(n) AS n FROM both_tables GROUP BY ALL)
SELECT id,
       CASE WHEN sum(c) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed'
            WHEN bool_and(c = n) THEN 'unchanged' ELSE 'changed' END AS status,
       CAST(sum(c) AS BIGINT) AS current_rows, CAST(sum(n) AS BIGINT) AS new_rows
FROM counted GROUP BY id
"""
