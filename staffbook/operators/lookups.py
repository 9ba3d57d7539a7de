"""Lookup responses: each request's matching rows as one JSON list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.schema import EMPLOYEE_COLUMNS


def lookup_responses_json(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, response)``: a JSON array of the raw rows with the asked id.

    A request matching nothing answers '[]'. The array of an id is built once,
    from the rows of asked ids only, and joined to all requests for it.
    """
    asked = requests.select(F.col("employee_id").alias("id")).distinct()
    records = F.to_json(F.collect_list(F.struct(*EMPLOYEE_COLUMNS)), {"ignoreNullFields": "false"})
    found = employees.join(asked, "id", "left_semi").groupBy(F.col("id").alias("employee_id")).agg(records.alias("response"))
    return requests.join(found, "employee_id", "left").select(
        "request_id", F.coalesce("response", F.lit("[]")).alias("response")
    )


def lookups_by_day(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """``(day, lookups, not_found_share)`` for each UTC day with requests.

    ``not_found_share`` is the part of the day's lookups whose id no employee has.
    """
    known = employees.select(F.col("id").alias("known")).distinct()
    answered = requests.join(known, F.col("employee_id") == F.col("known"), "left")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    missed = F.avg(F.col("known").isNull().cast("int"))
    return answered.groupBy(day.alias("day")).agg(F.count("*").alias("lookups"), missed.alias("not_found_share"))


LOOKUPS_BY_DAY_SQL = """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lookups,
       avg(CASE WHEN employee_id IN (SELECT id FROM employees) THEN 0.0 ELSE 1.0 END) AS not_found_share
FROM lookup_requests GROUP BY 1
"""
