"""Grouped averages and headcounts over the employee table.

Every report groups raw rows, repeats included, by a key exactly as stored:
case and spaces matter and NULL is a group of its own. Averages skip NULL
values and are NULL for a group with none. Grouping runs as a partial
aggregate before the shuffle, so a hot key (one industry holding a large
share of rows) is combined on the map side and costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.dates import DAYS_PER_YEAR, age_days, parse_birth_date
from staffbook.workspace import materialize

AS_OF = dt.date(2024, 1, 1)


def average_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``(key, name)``: mean of non-NULL ``value`` per ``key``."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def count_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, headcount)``: rows per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("headcount"))


def avg_age_by_industry(df: DataFrame, as_of: dt.date | str | None = AS_OF) -> DataFrame:
    """Mean fractional age per industry; unparseable birth dates are skipped.

    Whole days are averaged first and divided by 365 once, which keeps the sum
    exact whatever order partitions are combined in.
    """
    days = age_days(parse_birth_date("date_of_birth"), as_of)
    return (
        df.select("industry", days.alias("age_days"))
        .groupBy("industry")
        .agg((F.avg("age_days") / F.lit(float(DAYS_PER_YEAR))).alias("avg_age"))
    )


def avg_salary_by_industry(df: DataFrame) -> DataFrame:
    return average_by(df, "industry", "salary", "avg_salary")


def avg_salary_by_experience(df: DataFrame) -> DataFrame:
    """Mean salary per exact years-of-experience value (no bucketing)."""
    return average_by(df, "years_of_experience", "salary", "avg_salary")


def avg_salary_by_gender(df: DataFrame) -> DataFrame:
    return average_by(df, "gender", "salary", "avg_salary")


def headcount_by_industry(df: DataFrame) -> DataFrame:
    return count_by(df, "industry")


def headcount_by_gender(df: DataFrame) -> DataFrame:
    return count_by(df, "gender")


def rank_groups(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` largest groups of ``(key, headcount)`` with ``rank`` 1..k.

    Ties go to the smaller key in code-point order, NULL after all text. The
    cut is a top-k (one bounded sort per partition), and the rank is numbered
    over those at most ``k`` rows only.
    """
    if not isinstance(k, int) or k <= 0:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    order = [F.col("headcount").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "headcount",
    )


def top_industries(df: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, industry, headcount)`` for the ``k`` largest industries."""
    return rank_groups(headcount_by_industry(df), "industry", k)


def workforce_summary(df: DataFrame, k: int = 10) -> DataFrame:
    """Headcount by gender, average salary by gender and the top industries.

    ``(section, key, value, rank)``; rank is set only in ``top_industries``. One
    pass over the rows computes all groups, which are written once and then
    arranged.
    """
    groups = df.groupingSets([["gender"], ["industry"]], "gender", "industry").agg(
        F.grouping("gender").alias("is_industry"), F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("avg_salary")
    )
    groups = materialize(groups, "summary_groups")
    gender_sections = (
        groups.where("is_industry = 0")
        .select(
            F.col("gender").alias("key"),
            F.col("headcount").cast("double").alias("gender_count"),
            F.col("avg_salary").alias("avg_salary_by_gender"),
        )
        .unpivot("key", ["gender_count", "avg_salary_by_gender"], "section", "value")
        .select("section", "key", "value", F.lit(None).cast("int").alias("rank"))
    )
    industries = rank_groups(groups.where("is_industry = 1"), "industry", k).select(
        F.lit("top_industries").alias("section"),
        F.col("industry").alias("key"),
        F.col("headcount").cast("double").alias("value"),
        "rank",
    )
    return gender_sections.unionByName(industries)


# Reference answers in DuckDB SQL over a view named ``employees``.
AVG_AGE_BY_INDUSTRY_SQL = """
SELECT industry,
       avg(date_diff('day',
             CASE WHEN regexp_matches(date_of_birth, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                  THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) END,
             DATE '2024-01-01')) / 365.0 AS avg_age
FROM employees GROUP BY industry
"""

AVG_SALARY_BY_INDUSTRY_SQL = (
    "SELECT industry, avg(salary) AS avg_salary FROM employees GROUP BY industry"
)
AVG_SALARY_BY_EXPERIENCE_SQL = (
    "SELECT years_of_experience, avg(salary) AS avg_salary FROM employees GROUP BY years_of_experience"
)
AVG_SALARY_BY_GENDER_SQL = "SELECT gender, avg(salary) AS avg_salary FROM employees GROUP BY gender"
HEADCOUNT_BY_INDUSTRY_SQL = (
    "SELECT industry, count(*) AS headcount FROM employees GROUP BY industry"
)
HEADCOUNT_BY_GENDER_SQL = "SELECT gender, count(*) AS headcount FROM employees GROUP BY gender"

TOP_INDUSTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY headcount DESC, industry ASC NULLS LAST) AS INTEGER) AS rank,
       industry, headcount
FROM (SELECT industry, count(*) AS headcount FROM employees GROUP BY industry)
QUALIFY rank <= 10
"""

WORKFORCE_SUMMARY_SQL = """
SELECT 'gender_count' AS section, gender AS key, CAST(count(*) AS DOUBLE) AS value,
       CAST(NULL AS INTEGER) AS rank
FROM employees GROUP BY gender
UNION ALL
SELECT 'avg_salary_by_gender', gender, avg(salary), CAST(NULL AS INTEGER)
FROM employees GROUP BY gender
UNION ALL
SELECT 'top_industries', industry, CAST(headcount AS DOUBLE), rank FROM (
  SELECT industry, headcount,
         CAST(row_number() OVER (ORDER BY headcount DESC, industry ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT industry, count(*) AS headcount FROM employees GROUP BY industry)
) WHERE rank <= 10
"""

EMPLOYEE_AGES_SQL = """
SELECT id, date_of_birth, birth_date,
       date_diff('day', birth_date, DATE '2024-01-01') / 365.0 AS age
FROM (
  SELECT id, date_of_birth,
         CASE WHEN regexp_matches(date_of_birth, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) END AS birth_date
  FROM employees
)
"""


def employee_ages(df: DataFrame, as_of: dt.date | str | None = AS_OF) -> DataFrame:
    """``(id, date_of_birth, birth_date, age)`` for every row, repeats included."""
    birth = parse_birth_date("date_of_birth")
    return df.select(
        "id",
        "date_of_birth",
        birth.alias("birth_date"),
        (age_days(birth, as_of) / F.lit(float(DAYS_PER_YEAR))).alias("age"),
    )
