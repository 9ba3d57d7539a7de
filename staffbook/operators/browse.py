"""Browsing the employee table: null filling, industry filter, sort, pages, lookups.

The listing sees a filled table (text NULL as 'None', numeric NULL and NaN as
0.0); lookups and reports see raw rows. The industry filter is applied to the
raw column before filling, so Parquet still receives it as a pushed filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffbook.plans.numbering import number_in_order
from staffbook.schema import EMPLOYEE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS

NULL_TEXT = "None"
# Pages ending at or before this position are cut with one top-k sort, whose
# final merge holds this many rows per input partition; deeper pages are served
# from a parallel numbering of the whole sorted listing.
TOP_K_PAGE_LIMIT = 1_000


def fill_nulls(df: DataFrame) -> DataFrame:
    """Text NULL becomes 'None'; numeric NULL and NaN become 0.0; id is kept."""
    return df.fillna(NULL_TEXT, subset=list(TEXT_COLUMNS)).fillna(0.0, subset=list(NUMERIC_COLUMNS))


def industry_matches(industry: str | None) -> Column | None:
    """The listing's industry test on the *raw* column, or None for no filter.

    Filling turns NULL into 'None', so the value 'None' matches both the text
    and NULL. Matching is exact: case and spaces matter.
    """
    if industry is None or industry == "":
        return None
    test = F.col("industry") == F.lit(industry)
    if industry == NULL_TEXT:
        test = test | F.col("industry").isNull()
    return test


def filter_industry(df: DataFrame, industry: str | None) -> DataFrame:
    """Raw rows whose industry matches as the listing matches it."""
    test = industry_matches(industry)
    return df if test is None else df.where(test)


def check_sort_by(sort_by: str | None) -> str:
    if sort_by not in EMPLOYEE_COLUMNS:
        raise ValueError(f"sort_by must be one of {', '.join(EMPLOYEE_COLUMNS)}; got {sort_by!r}")
    return sort_by


def listing_order(sort_by: str) -> list[Column]:
    """Ascending by the column, then id, then the other columns in table order."""
    check_sort_by(sort_by)
    rest = [c for c in EMPLOYEE_COLUMNS if c not in (sort_by, "id")]
    keys = ["id", *rest] if sort_by == "id" else [sort_by, "id", *rest]
    return [F.col(c).asc() for c in keys]


def _positive_int(value: object, name: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer; got {value!r}")
    return value


def paginate(
    rows: DataFrame, order: list[Column], page_size: int | None = None, page: int | str = 1
) -> DataFrame:
    """``position`` plus the rows of one 1-based page in ``order``.

    Without ``page_size`` every row returns, numbered. ``page`` may be 'last'
    (the final page; page 1 when there are no rows, which costs one count).
    A page past the end is empty. Shallow pages are one top-k sort; deeper
    ones are cut from the parallel numbering of all rows.
    """
    columns = list(rows.columns)
    if page_size is None:
        return number_in_order(rows, order).select("position", *columns)
    size = _positive_int(page_size, "page_size")
    if page == "last":
        number = max(1, math.ceil(rows.count() / size))
    else:
        number = _positive_int(page, "page")
    first = (number - 1) * size + 1
    last = number * size
    if last <= TOP_K_PAGE_LIMIT:
        # One top-k sort; positions are numbered over the page's rows only.
        cut = rows.orderBy(*order).offset(first - 1).limit(size)
        return cut.select(
            (F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1)).cast("long").alias("position"),
            *columns,
        )
    numbered = number_in_order(rows, order)
    return numbered.where(F.col("position").between(first, last)).select("position", *columns)


def list_employees(
    df: DataFrame,
    sort_by: str = "id",
    industry: str | None = None,
    page_size: int | None = None,
    page: int | str = 1,
) -> DataFrame:
    """The listing: ``position`` plus the nine filled columns, for one page.

    Filter (on the raw column, so it reaches the scan), fill, sort by the
    column then id then the rest, and cut the page (see ``paginate``).
    """
    order = listing_order(sort_by)
    rows = fill_nulls(filter_industry(df, industry)).select(*EMPLOYEE_COLUMNS)
    return paginate(rows, order, page_size, page)


def lookup_by_id(df: DataFrame, employee_id: int) -> DataFrame:
    """Every raw row with this id; none when it matches nothing."""
    return df.where(F.col("id") == F.lit(employee_id).cast("long"))


def lookup_batch(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Raw rows whose id is in ``ids`` (a frame with an ``id`` column); a semi-join."""
    return df.join(ids.select("id"), "id", "left_semi").select(*EMPLOYEE_COLUMNS)


def sort_by_column(df: DataFrame, sort_by: str = "id") -> DataFrame:
    """Rows in listing order: the column ascending, then id, then the rest."""
    return df.orderBy(*listing_order(sort_by))


def lookup_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (request, matching employee row): request_id and the raw columns.

    An equi-join on id. Repeated requests for a hot id are answered
    independently; Spark's adaptive skew handling splits a hot join key.
    """
    asked = requests.select("request_id", F.col("employee_id").alias("id"))
    return asked.join(df, "id", "inner").select("request_id", *EMPLOYEE_COLUMNS)


def export_sorted_listing(df: DataFrame, sort_by: str, page_size: int) -> DataFrame:
    """The whole filled listing numbered once, with its page number per row."""
    size = _positive_int(page_size, "page_size")
    numbered = number_in_order(fill_nulls(df), listing_order(sort_by))
    return numbered.select(
        F.ceil(F.col("position") / F.lit(size)).cast("long").alias("page"), "position", *EMPLOYEE_COLUMNS
    )


# Rows per folder of a written listing, in whole pages.
ROWS_PER_FOLDER = 20_000_000


def _page_block(page: Column, page_size: Column) -> Column:
    """The folder of a page: as many whole pages as fit ``ROWS_PER_FOLDER``, at least one."""
    pages = F.greatest(F.lit(1), F.floor(F.lit(ROWS_PER_FOLDER) / page_size))
    return F.floor((page - 1) / pages)


def write_sorted_listing(df: DataFrame, sort_by: str, page_size: int, folder: str) -> DataFrame:
    """Write the numbered listing once, in folders of pages, and return it read back.

    Rows go to ``page_size=<size>/page_block=<n>`` folders of about
    ``ROWS_PER_FOLDER`` rows, sorted by position inside each file, so a page is
    served by reading one folder and skipping row groups by their statistics.
    """
    numbered = export_sorted_listing(df, sort_by, page_size).withColumn("page_size", F.lit(page_size))
    (
        numbered.withColumn("page_block", _page_block(F.col("page"), F.col("page_size")))
        .sortWithinPartitions("position")
        .write.partitionBy("page_size", "page_block")
        .parquet(folder)
    )
    return df.sparkSession.read.parquet(folder).drop("page_size", "page_block")


def read_listing_page(spark: SparkSession, folder: str, page: int) -> DataFrame:
    """One page of a listing written by ``write_sorted_listing``, in order, without re-sorting."""
    number = F.lit(_positive_int(page, "page"))
    in_folder = F.col("page_block") == _page_block(number, F.col("page_size"))
    return spark.read.parquet(folder).where(in_folder & (F.col("page") == number)).drop("page_size", "page_block")


FILL_EMPLOYEE_NULLS_SQL = """
SELECT id,
       coalesce(first_name, 'None') AS first_name, coalesce(last_name, 'None') AS last_name,
       coalesce(email, 'None') AS email, coalesce(gender, 'None') AS gender,
       coalesce(date_of_birth, 'None') AS date_of_birth, coalesce(industry, 'None') AS industry,
       CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary,
       CASE WHEN years_of_experience IS NULL OR isnan(years_of_experience) THEN 0.0
            ELSE years_of_experience END AS years_of_experience
FROM employees
"""

FILTER_INDUSTRY_SQL = "SELECT * FROM employees WHERE industry = 'None' OR industry IS NULL"

GET_EMPLOYEE_SQL = "SELECT * FROM employees WHERE id = 7"

LOOKUP_EMPLOYEES_SQL = """
SELECT r.request_id, e.* FROM lookup_requests r JOIN employees e ON e.id = r.employee_id
"""


def listing_sql(sort_by: str, industry: str | None, first: int | None, last: int | None) -> str:
    """Reference listing in DuckDB SQL over ``employees``, for tests."""
    rest = [c for c in EMPLOYEE_COLUMNS if c not in (sort_by, "id")]
    keys = ", ".join([sort_by, "id", *rest] if sort_by != "id" else ["id", *rest])
    where = "" if not industry else f"WHERE industry = '{industry}'"
    page = "" if first is None else f"WHERE position BETWEEN {first} AND {last}"
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {keys}) AS position, *
  FROM ({FILL_EMPLOYEE_NULLS_SQL}) {where}
) {page}
"""
