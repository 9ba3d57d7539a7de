"""Answering a log of listing requests in one distributed plan.

Each request names a sort column, an optional industry filter and a page.
Requests that share (sort column, filter) share one listing. The rows of each
listing are counted first, so every page's positions are known. Listings whose
pages all lie near their start or end are cut to those rows before any shuffle;
only the others are numbered, together, by one range-partitioned sort keyed by
the listing, so no task ever holds a whole listing.

Each distinct page is fetched once, however many requests ask for it. Positions
are cut into blocks as wide as the page, rounded up to a power of two, so a page
of any size lies in at most two blocks and is found by an equi-join. The fetched
pages are written once, and the requests are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.values import POSITIVE_DIGITS
from staffbook.operators.browse import fill_nulls
from staffbook.plans.numbering import number_in_order
from staffbook.schema import EMPLOYEE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from staffbook.workspace import materialize

OK = "ok"
EMPTY = "empty"
BAD_SORT_BY = "bad_sort_by"
BAD_PAGE_SIZE = "bad_page_size"
BAD_PAGE = "bad_page"
# More rows than any table holds; larger page sizes and numbers count as this.
_BEYOND = 10**15
# Records turned into JSON together; a longer page is joined from such pieces.
_PIECE = 10_000

RESULT_COLUMNS = ("request_id", "status", "position", *EMPLOYEE_COLUMNS)


def _positive_digits(c: Column) -> Column:
    return c.rlike(POSITIVE_DIGITS)


def _bounded(c: Column) -> Column:
    """A number in plain digits, of any length, as a long no larger than ``_BEYOND``."""
    long = F.length(F.regexp_replace(c, "^0+", "")) > 15
    return F.when(long, F.lit(_BEYOND)).otherwise(c.try_cast("long"))


def check_requests(requests: DataFrame) -> DataFrame:
    """Resolve defaults and label each request; ``status`` is NULL when accepted."""
    sort_by = F.coalesce(F.col("sort_by"), F.lit("id"))
    industry = F.when(F.col("industry") != F.lit(""), F.col("industry"))
    size_ok = F.col("page_size").isNull() | _positive_digits(F.col("page_size"))
    page_ok = (
        F.col("page_size").isNull()
        | F.col("page").isNull()
        | (F.col("page") == F.lit("last"))
        | _positive_digits(F.col("page"))
    )
    status = (
        F.when(~sort_by.isin(*EMPLOYEE_COLUMNS), F.lit(BAD_SORT_BY))
        .when(~size_ok, F.lit(BAD_PAGE_SIZE))
        .when(~page_ok, F.lit(BAD_PAGE))
    )
    return requests.select(
        "request_id",
        sort_by.alias("l_sort"),
        industry.alias("l_industry"),
        _bounded(F.col("page_size")).alias("page_size"),
        F.col("page"),
        status.alias("status"),
    )


def _sort_key(columns: tuple[str, ...], sort: Column) -> Column:
    return F.coalesce(*[F.when(sort == F.lit(c), F.col(c)) for c in columns], F.lit(None))


def _in_order(sort: Column) -> list[Column]:
    return [_sort_key(TEXT_COLUMNS, sort), _sort_key(NUMERIC_COLUMNS, sort), *[F.col(c) for c in EMPLOYEE_COLUMNS]]


def _near_end(rows: DataFrame, filtered: DataFrame, unfiltered: list, limit: int, last: bool) -> DataFrame:
    """The first (or ``last``) ``limit`` rows of each listing, with their positions.

    Rows of filtered listings are cut by a window group limit, so each task keeps
    only its first rows per listing before the shuffle. An unfiltered listing
    holds every row, so its rows are cut by a top-k, which sorts and copies none
    of the others.
    """
    columns = [*EMPLOYEE_COLUMNS, "listing", "l_sort", "total"]
    cut = filtered.select(*columns)
    for r in unfiltered:
        order = [F.col(c).desc() if last else F.col(c).asc() for c in dict.fromkeys([r["l_sort"], *EMPLOYEE_COLUMNS])]
        top = rows.orderBy(*order).limit(limit)
        cut = cut.unionByName(top.select(*EMPLOYEE_COLUMNS, *[F.lit(r[c]).alias(c) for c in columns[-3:]]))
    order = [c.desc() if last else c.asc() for c in _in_order(F.col("l_sort"))]
    place = F.row_number().over(Window.partitionBy("listing").orderBy(*order))
    near = cut.withColumn("place", place).where(F.col("place") <= F.lit(limit))
    position = F.col("total") + 1 - F.col("place") if last else F.col("place")
    return near.select("listing", position.cast("long").alias("position"), *EMPLOYEE_COLUMNS)


def numbered_listings(rows: DataFrame, listings: DataFrame, shallow_limit: int) -> DataFrame:
    """``listing``, ``position`` and the filled columns, for the requested listings.

    ``listings`` holds ``listing``, its (l_sort, l_industry) (a NULL industry
    means no filter), its number of rows ``total``, and which of its rows are
    needed: ``whole``, or else ``head`` (the first ``shallow_limit`` rows) and
    ``tail`` (the last ones). A filtered listing joins rows on the filled
    industry; the unfiltered ones take every row.

    Only whole listings are numbered by the parallel sort. Rows in both the head
    and the tail of a listing come from the head.
    """
    attrs = ["listing", "l_sort", "total", "whole", "head", "tail"]
    filtered = rows.join(
        listings.where(F.col("l_industry").isNotNull()), rows["industry"] == listings["l_industry"], "inner"
    ).select(*EMPLOYEE_COLUMNS, *attrs)
    # Unfiltered listings differ only in their sort column, one of nine names.
    unfiltered = listings.where(F.col("l_industry").isNull()).select(*attrs).collect()
    copies = filtered.where("whole").select(*EMPLOYEE_COLUMNS, "listing", "l_sort")
    if whole := [r for r in unfiltered if r["whole"]]:
        structs = F.array(*[F.struct(*[F.lit(r[a]).alias(a) for a in ("listing", "l_sort")]) for r in whole])
        copies = copies.unionByName(rows.select(*EMPLOYEE_COLUMNS, F.explode(structs).alias("_l")).select(*EMPLOYEE_COLUMNS, "_l.*"))
    deep = number_in_order(copies, _in_order(F.col("l_sort")), groups=["listing"])
    head = _near_end(rows, filtered.where("head"), [r for r in unfiltered if r["head"]], shallow_limit, last=False)
    tail = _near_end(rows, filtered.where("tail"), [r for r in unfiltered if r["tail"]], shallow_limit, last=True)
    near = materialize(head.unionByName(tail.where(F.col("position") > F.lit(shallow_limit))), "listings")
    return deep.select(*near.columns).unionByName(near)


def _level(rows: Column) -> Column:
    """The smallest power of two that is at least ``rows``, as its exponent."""
    return F.when(rows <= 1, F.lit(0)).otherwise(F.length(F.bin(rows - 1)))


def _fetch(numbered: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows of each distinct page (``listing``, ``first``, ``last``), written once."""
    pages = pages.select("listing", "first", "last").distinct()
    pages = pages.withColumn("level", _level(F.col("last") - F.col("first") + 1))
    ends = [F.expr(f"shiftright({end} - 1, level)") for end in ("first", "last")]
    wanted = pages.withColumn("block", F.explode(F.array_distinct(F.array(*ends))))
    # At most one copy of a row for each width of block used in its listing.
    levels = pages.select("listing", "level").distinct()
    placed = numbered.join(levels, "listing").withColumn("block", F.expr("shiftright(position - 1, level)"))
    hits = placed.join(wanted, ["listing", "level", "block"]).where(F.col("position").between(F.col("first"), F.col("last")))
    return materialize(hits.select("listing", "first", "last", "position", *EMPLOYEE_COLUMNS), "listing_pages")


def _answer(employees: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The checked requests with the page each one gets, and the rows of those pages.

    An accepted request whose page has no rows gets the status 'empty'.
    """
    # A page past the end of any table may as well be the first such page, so products stay small.
    first_beyond = F.floor(F.lit(_BEYOND) / F.col("page_size")) + 2
    is_last = F.coalesce(F.col("page") == F.lit("last"), F.lit(False))
    listing = F.concat("l_sort", F.lit(":"), F.coalesce("l_industry", F.lit("")))
    checked = (
        check_requests(requests)
        .withColumn("page_size", F.when(F.col("status").isNull(), F.col("page_size")))
        .withColumn("number", F.when(~is_last, F.least(F.coalesce(_bounded(F.col("page")), F.lit(1)), first_beyond)))
        .withColumn("listing", F.when(F.col("status").isNull(), listing))
    )
    filled = fill_nulls(employees)
    # One row for each industry, and one with a NULL industry for the whole table.
    totals = filled.rollup("industry").agg(F.count(F.lit(1)).alias("total"))
    sized = checked.join(totals, F.col("l_industry").eqNullSafe(F.col("industry")), "left").withColumn("total", F.coalesce("total", F.lit(0)))
    page = F.coalesce("number", F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("page_size"))))
    ranged = sized.select(
        "request_id", "listing", "l_sort", "l_industry", "total", "status",
        F.coalesce((page - 1) * F.col("page_size") + 1, F.lit(1)).alias("first"),
        F.least(F.coalesce(page * F.col("page_size"), "total"), "total").alias("last"),
    )
    asked = ranged.withColumn("status", F.coalesce("status", F.when(F.col("first") > F.col("last"), EMPTY).otherwise(OK)))
    asked = materialize(asked, "listing_requests")
    wanted = asked.where(F.col("status") == OK)

    # Spark cuts window groups before the shuffle up to this limit.
    limit = int(employees.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    beyond_head = F.col("last") > limit
    whole = F.max(beyond_head & (F.col("total") - F.col("first") >= limit))
    listings = wanted.groupBy("listing", "l_sort", "l_industry", "total").agg(
        whole.alias("whole"), (~whole & F.max(F.col("first") <= limit)).alias("head"), (~whole & F.max(beyond_head)).alias("tail")
    )
    numbered = numbered_listings(filled, materialize(listings, "listings"), limit)
    return asked, _fetch(numbered, wanted)


def serve_list_requests(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer per request: its page rows, or one row saying why there are none.

    ``status`` is 'ok' (one row per record, with its position in the full
    sorted listing and the filled columns), 'empty' (an accepted page with no
    rows), or 'bad_sort_by', 'bad_page_size', 'bad_page' for refused requests.
    """
    asked, pages = _answer(employees, requests)
    ok = asked.where(F.col("status") == OK).join(pages, ["listing", "first", "last"])
    nulls = [F.lit(None).cast(t).alias(c) for c, t in zip(EMPLOYEE_COLUMNS, _TYPES)]
    none = asked.where(F.col("status") != OK).select("request_id", "status", F.lit(None).cast("long").alias("position"), *nulls)
    return ok.select(*RESULT_COLUMNS).unionByName(none)


def _in_sequence(place: str, text: Column) -> Column:
    """The texts of a group, in order of ``place``, joined by commas."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(place), text.alias("text"))))
    return F.concat_ws(",", F.transform(parts, lambda p: p["text"]))


def _page_arrays(pages: DataFrame) -> DataFrame:
    """One row for each page: its records as one JSON array, ``response``.

    Records are sorted and turned into text in pieces of a page, spread over the
    tasks. The task that puts a page together holds only the text of its pieces.
    """
    page = ["listing", "first", "last"]
    piece = F.floor((F.col("position") - F.col("first")) / F.lit(_PIECE))
    opening = F.when(F.col("piece") == 0, "[").otherwise("")
    closing = F.when(F.max("position") == F.col("last"), "]").otherwise("")
    records = _in_sequence("position", F.to_json(F.struct(*EMPLOYEE_COLUMNS)))
    pieces = pages.withColumn("piece", piece).groupBy(*page, "piece").agg(F.concat(opening, records, closing).alias("text"))
    return pieces.groupBy(*page).agg(_in_sequence("piece", F.col("text")).alias("response"))


def serve_list_requests_json(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, response)``: each accepted request's page as one JSON array, in listing order.

    An empty page gives '[]'; refused requests give no row. The array of a page
    is built once and joined to all requests for it. A request without a page
    size gets its whole listing in one array, as the listing endpoint answers.
    """
    asked, pages = _answer(employees, requests)
    # An inner join lets Spark keep the long arrays in place and send the short requests to them.
    full = asked.where(F.col("status") == OK).join(_page_arrays(pages), ["listing", "first", "last"])
    empty = asked.where(F.col("status") == EMPTY).select("request_id", F.lit("[]").alias("response"))
    return full.select("request_id", "response").unionByName(empty)


_TYPES = ["long", *["string"] * len(TEXT_COLUMNS), *["double"] * len(NUMERIC_COLUMNS)]


def _serve_sql() -> str:
    fill = (
        "SELECT id, "
        + ", ".join(f"coalesce({c}, 'None') AS {c}" for c in TEXT_COLUMNS)
        + ", "
        + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in NUMERIC_COLUMNS)
        + " FROM employees"
    )
    names = ", ".join(f"'{c}'" for c in EMPLOYEE_COLUMNS)
    text_key = "CASE r.s " + " ".join(f"WHEN '{c}' THEN f.{c}" for c in TEXT_COLUMNS) + " END"
    num_key = "CASE r.s " + " ".join(f"WHEN '{c}' THEN f.{c}" for c in NUMERIC_COLUMNS) + " END"
    cols = ", ".join(f"f.{c}" for c in EMPLOYEE_COLUMNS)
    nulls = ", ".join(f"NULL AS {c}" for c in EMPLOYEE_COLUMNS)
    return f"""
WITH r AS (
  SELECT request_id, coalesce(sort_by, 'id') AS s, nullif(industry, '') AS ind,
         TRY_CAST(page_size AS BIGINT) AS ps, page,
         CASE WHEN coalesce(sort_by, 'id') NOT IN ({names}) THEN 'bad_sort_by'
              WHEN page_size IS NOT NULL AND NOT (regexp_full_match(page_size, '[0-9]+')
                   AND TRY_CAST(page_size AS BIGINT) > 0) THEN 'bad_page_size'
              WHEN page_size IS NOT NULL AND page IS NOT NULL AND page <> 'last'
                   AND NOT (regexp_full_match(page, '[0-9]+') AND TRY_CAST(page AS BIGINT) > 0) THEN 'bad_page'
         END AS status
  FROM list_requests
), f AS ({fill}),
ranked AS (
  SELECT r.request_id, r.ps, r.page,
         row_number() OVER (PARTITION BY r.request_id ORDER BY {text_key}, {num_key}, {cols}) AS position,
         count(*) OVER (PARTITION BY r.request_id) AS total, {cols}
  FROM r JOIN f ON r.ind IS NULL OR f.industry = r.ind
  WHERE r.status IS NULL
), paged AS (
  SELECT * FROM (
    SELECT *, CASE WHEN page = 'last' THEN greatest(1, CAST(ceil(total / ps) AS BIGINT))
                   ELSE coalesce(TRY_CAST(page AS BIGINT), 1) END AS p
    FROM ranked
  ) WHERE ps IS NULL OR position BETWEEN (p - 1) * ps + 1 AND p * ps
)
SELECT request_id, 'ok' AS status, position, {", ".join(EMPLOYEE_COLUMNS)} FROM paged
UNION ALL
SELECT request_id, status, NULL AS position, {nulls} FROM r WHERE status IS NOT NULL
UNION ALL
SELECT request_id, 'empty', NULL, {nulls} FROM r
WHERE status IS NULL AND request_id NOT IN (SELECT request_id FROM paged)
"""


# Reference answer in DuckDB SQL over views ``employees`` and ``list_requests``.
SERVE_LIST_REQUESTS_SQL = _serve_sql()
