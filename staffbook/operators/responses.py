"""The report endpoints' JSON responses, built from aggregated results.

Grouped results become one JSON object keyed by group (the NULL group under
the name "null"; a real key "null" is an error) or one JSON list of records.
Only aggregated rows, one per group, are folded into a response, never
employee rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.functions.dates import DAYS_PER_YEAR, age_days, parse_birth_date
from staffbook.operators import reports
from staffbook.operators.reports import AS_OF
from staffbook.workspace import materialize

NULL_KEY = "null"
EXPERIENCE_LIST = "average_salary_per_years_of_exp"
ENDPOINTS = (
    "get_average_age_per_industry",
    "get_average_salary_per_industry",
    "get_average_salary_per_years_of_experience",
    "get_other_interesting_stats",
)


def _entries(key: Column, value: Column, where: Column | None = None) -> tuple[Column, Column]:
    """A map of key to value over the selected rows, in key order, and a flag for a real key 'null'."""
    entry = F.struct(F.coalesce(key.cast("string"), F.lit(NULL_KEY)), value)
    clash = key.cast("string") == F.lit(NULL_KEY)
    if where is not None:
        entry = F.when(where, entry)
        clash = where & clash
    return F.map_from_entries(F.array_sort(F.collect_list(entry))), F.max(clash.cast("int"))


def _guard(clashes: list[str], payload: Column) -> Column:
    bad = None
    for c in clashes:
        term = F.coalesce(F.col(c), F.lit(0)) > 0
        bad = term if bad is None else bad | term
    return F.when(bad, F.raise_error(F.lit("a group is named 'null', which collides with the NULL group"))).otherwise(payload)


def keyed_map_json(results: DataFrame, key: str, value: str) -> DataFrame:
    """One row: ``response``, a JSON object mapping each group to its value."""
    m, clash = _entries(F.col(key), F.col(value))
    return results.agg(m.alias("m"), clash.alias("clash")).select(
        _guard(["clash"], F.to_json(F.col("m"))).alias("response")
    )


def records_list_json(results: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """One row: ``response``, ``{member: [ {col: value, ...}, ... ]}`` with nulls kept."""
    return results.agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(member)).select(
        F.to_json(F.struct(member), {"ignoreNullFields": "false"}).alias("response")
    )


def avg_age_by_industry_json(df: DataFrame, as_of: dt.date | str | None = AS_OF) -> DataFrame:
    return keyed_map_json(reports.avg_age_by_industry(df, as_of), "industry", "avg_age")


def avg_salary_by_industry_json(df: DataFrame) -> DataFrame:
    return keyed_map_json(reports.avg_salary_by_industry(df), "industry", "avg_salary")


def avg_salary_by_experience_json(df: DataFrame) -> DataFrame:
    return records_list_json(
        reports.avg_salary_by_experience(df), EXPERIENCE_LIST, ["years_of_experience", "avg_salary"]
    )


def _summary_payload(summary: DataFrame, section: str = "section") -> DataFrame:
    s = F.col(section)
    gc, gc_clash = _entries(F.col("key"), F.col("value").cast("long"), s == F.lit("gender_count"))
    ga, ga_clash = _entries(F.col("key"), F.col("value"), s == F.lit("avg_salary_by_gender"))
    ti, ti_clash = _entries(F.col("key"), F.col("value").cast("long"), s == F.lit("top_industries"))
    return summary.agg(
        gc.alias("gender_count"), ga.alias("avg_salary_by_gender"), ti.alias("top_industries"),
        gc_clash.alias("c1"), ga_clash.alias("c2"), ti_clash.alias("c3"),
    ).select(
        _guard(
            ["c1", "c2", "c3"],
            F.to_json(F.struct("gender_count", "avg_salary_by_gender", "top_industries")),
        ).alias("response")
    )


def workforce_summary_json(df: DataFrame, k: int = 10) -> DataFrame:
    """One row: the three summary maps as one JSON object."""
    return _summary_payload(reports.workforce_summary(df, k))


def report_responses(df: DataFrame, as_of: dt.date | str | None = AS_OF, k: int = 10) -> DataFrame:
    """``(endpoint, response)`` for the four report endpoints from one scan.

    One grouping-sets aggregate over (industry), (years_of_experience) and
    (gender) computes every count and average in a single pass and shuffle, so
    all four responses describe the same table state. That small aggregated
    result is written once and folded into the four JSON documents.
    """
    days = age_days(parse_birth_date("date_of_birth"), as_of)
    base = df.select("industry", "years_of_experience", "gender", "salary", days.alias("age_days"))
    groups = base.groupingSets(
        [["industry"], ["years_of_experience"], ["gender"]], "industry", "years_of_experience", "gender"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        (F.avg("age_days") / F.lit(float(DAYS_PER_YEAR))).alias("avg_age"),
    )
    groups = materialize(groups, "report_groups")
    by_industry = F.col("gid") == F.lit(3)
    by_experience = F.col("gid") == F.lit(5)
    by_gender = F.col("gid") == F.lit(6)

    industries = groups.where(by_industry)
    top = reports.rank_groups(industries.select("industry", "headcount"), "industry", k)
    summary = (
        groups.where(by_gender)
        .select(F.lit("gender_count").alias("section"), F.col("gender").alias("key"),
                F.col("headcount").cast("double").alias("value"))
        .unionByName(groups.where(by_gender).select(
            F.lit("avg_salary_by_gender").alias("section"), F.col("gender").alias("key"),
            F.col("avg_salary").alias("value")))
        .unionByName(top.select(F.lit("top_industries").alias("section"), F.col("industry").alias("key"),
                                F.col("headcount").cast("double").alias("value")))
    )
    age = keyed_map_json(industries, "industry", "avg_age")
    salary = keyed_map_json(industries, "industry", "avg_salary")
    experience = records_list_json(
        groups.where(by_experience), EXPERIENCE_LIST, ["years_of_experience", "avg_salary"]
    )
    stats = _summary_payload(summary)
    parts = [age, salary, experience, stats]
    out = None
    for endpoint, part in zip(ENDPOINTS, parts):
        row = part.select(F.lit(endpoint).alias("endpoint"), "response")
        out = row if out is None else out.unionByName(row)
    return out
