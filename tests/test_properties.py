"""Properties checked against brute-force versions on generated small tables."""

from __future__ import annotations

import json
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import change
from staffbook.operators import browse, changes, sketches
from staffbook.plans.numbering import number_in_order
from staffbook.schema import CHANGE_SCHEMA, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, VALUE_COLUMNS
from staffbook.sources import json_feed, sinks

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up values for generated rows, with quotes, accents, blanks and case variants.
texts = st.one_of(st.none(), st.sampled_from(["", " ", "A", "a", "None", "O'Neil", "Émile", "de Vries", "B "]))
numbers = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 50000.25, 1e7]))
employee = st.tuples(
    st.integers(1, 6), texts, texts, texts, texts, texts, texts, numbers, numbers
)


def apply_one_by_one(rows, log):
    """Brute force: apply valid requests in seq order, one at a time."""
    table = [list(r) for r in rows]
    seen = set()
    for req in sorted(log, key=lambda r: r[0]):
        seq, op, id_ = req[0], req[1], req[2]
        if seq in seen:
            continue
        seen.add(seq)
        values = dict(zip(VALUE_COLUMNS, req[3:11]))
        blank = {c: v is None or v == "" for c, v in values.items()}
        if id_ is None or (op == "update" and all(blank.values())):
            continue
        if op == "delete":
            table = [r for r in table if r[0] != id_]
            continue
        for r in table:
            if r[0] == id_:
                for i, c in enumerate(VALUE_COLUMNS, start=1):
                    if not blank[c]:
                        r[i] = values[c]
    return [tuple(r) for r in table]


request = st.tuples(
    st.sampled_from(["update", "update", "update", "delete"]),
    st.one_of(st.none(), st.integers(1, 7)),
    texts, texts, numbers,
)


def to_log(requests):
    log = []
    for seq, (op, id_, first, industry, salary) in enumerate(requests, start=1):
        if op == "delete":
            log.append(change(seq, op, id_))
        else:
            log.append(change(seq, op, id_, first_name=first, industry=industry, salary=salary))
    return log + log[:2]  # two redelivered copies


@SETTINGS
@given(rows=st.lists(employee, min_size=1, max_size=12), requests=st.lists(request, max_size=15))
def test_apply_changes_equals_requests_one_by_one(spark, rows, requests):
    log = to_log(requests)
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    got = [tuple(r) for r in changes.apply_changes(emp, spark.createDataFrame(log, CHANGE_SCHEMA)).collect()]
    assert Counter(got) == Counter(apply_one_by_one(rows, log))


@SETTINGS
@given(rows=st.lists(employee, min_size=0, max_size=15), size=st.integers(1, 6),
       sort_by=st.sampled_from(list(EMPLOYEE_COLUMNS)))
def test_pages_concatenate_to_the_listing(spark, rows, size, sort_by):
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    whole = [tuple(r) for r in browse.list_employees(emp, sort_by).orderBy("position").collect()]
    assert [r[0] for r in whole] == list(range(1, len(rows) + 1))
    pages = []
    for page in range(1, max(1, math.ceil(len(rows) / size)) + 1):
        pages += [tuple(r) for r in browse.list_employees(emp, sort_by, page_size=size, page=page)
                  .orderBy("position").collect()]
    assert pages == whole
    last = browse.list_employees(emp, sort_by, page_size=size, page="last").collect()
    assert len(last) == (len(rows) - (max(1, math.ceil(len(rows) / size)) - 1) * size if rows else 0)


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), max_size=40))
def test_numbering_matches_a_plain_sort(spark, values):
    df = spark.createDataFrame(values, "g string, v long").repartition(3)
    got = number_in_order(df, ["v"], groups=["g"]).collect()
    for g in {v[0] for v in values}:
        mine = sorted((r.position, r.v) for r in got if r.g == g)
        expected = sorted(v for k, v in values if k == g)
        assert [p for p, _ in mine] == list(range(1, len(expected) + 1))
        assert [v for _, v in mine] == expected


@SETTINGS
@given(weights=st.lists(st.integers(1, 400), min_size=1, max_size=25))
def test_approximate_top_industries_within_bounds(spark, weights):
    rows = [(i, f"ind{k:02d}" if k else None) for k, w in enumerate(weights) for i in range(w)]
    df = spark.createDataFrame(rows, "id long, industry string").repartition(4)
    error = 0.01
    got = sketches.approx_top_industries(df, 10, error).collect()
    truth = Counter(r[1] for r in rows)
    n = len(rows)
    for r in got:
        assert truth[r.industry] - error * n <= r.headcount <= truth[r.industry]
    tenth = sorted(truth.values(), reverse=True)[min(9, len(truth) - 1)]
    chosen = {r.industry for r in got}
    assert all(k in chosen for k, v in truth.items() if v > tenth + 2 * error * n)
    assert not any(k in chosen for k, v in truth.items() if v < tenth - 2 * error * n)
    if len(truth) <= 10:
        assert chosen == set(truth)


@SETTINGS
@given(rows=st.lists(employee, min_size=1, max_size=10))
def test_json_records_round_trip(spark, rows):
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    records = sinks.records_json(emp)
    for r in records.collect():
        assert set(json.loads(r.record)) == set(EMPLOYEE_COLUMNS)
    feed = records.selectExpr("'f.json' AS file_name", "CAST(0 AS BIGINT) AS line_no", "record AS body")
    loaded, rejected = json_feed.load_lines(feed)
    assert rejected.count() == 0
    assert Counter(tuple(r) for r in loaded.collect()) == Counter(rows)


@SETTINGS
@given(rows=st.lists(employee, min_size=0, max_size=15), size=st.integers(1, 6),
       sort_by=st.sampled_from(list(EMPLOYEE_COLUMNS)))
def test_deep_pages_match_top_k_pages(spark, rows, size, sort_by):
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    last = max(1, math.ceil(len(rows) / size))
    for page in (1, last, last + 1):
        shallow = browse.list_employees(emp, sort_by, page_size=size, page=page).collect()
        saved = browse.TOP_K_PAGE_LIMIT
        browse.TOP_K_PAGE_LIMIT = 0  # force the parallel numbering path
        try:
            deep = browse.list_employees(emp, sort_by, page_size=size, page=page).collect()
        finally:
            browse.TOP_K_PAGE_LIMIT = saved
        assert sorted(map(tuple, shallow)) == sorted(map(tuple, deep))


list_request = st.tuples(
    st.sampled_from([None, "", "id", "salary", "last_name", "industry", "Salary", "years_of_experience"]),
    st.sampled_from([None, "", "A", "None", "B ", "a"]),
    st.sampled_from([None, "1", "2", "3", "0", "-1", "x", "007"]),
    st.sampled_from([None, "1", "2", "5", "last", "0", "x"]),
)


@SETTINGS
@given(rows=st.lists(employee, min_size=0, max_size=14), asks=st.lists(list_request, min_size=1, max_size=6),
       threshold=st.sampled_from(["1", "4", "1000"]))
def test_served_requests_equal_single_listings(spark, rows, asks, threshold):
    from staffbook.plans import listing

    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    requests = spark.createDataFrame(
        [(i, *a) for i, a in enumerate(asks)],
        "request_id long, sort_by string, industry string, page_size string, page string",
    )
    previous = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    try:
        served = listing.serve_list_requests(emp, requests).collect()
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", previous)
    for i, (sort_by, industry, page_size, page) in enumerate(asks):
        mine = sorted((r.status, r.position, r.id, r.first_name, r.industry, r.salary)
                      for r in served if r.request_id == i)
        sort_by = "id" if sort_by is None else sort_by
        if sort_by not in EMPLOYEE_COLUMNS:
            assert mine == [("bad_sort_by", None, None, None, None, None)]
            continue
        if page_size is not None and not (page_size.isdigit() and int(page_size) > 0):
            assert mine == [("bad_page_size", None, None, None, None, None)]
            continue
        if page_size is not None and page is not None and page != "last" and not (page.isdigit() and int(page) > 0):
            assert mine == [("bad_page", None, None, None, None, None)]
            continue
        kwargs = {} if page_size is None else {"page_size": int(page_size), "page": page or 1}
        if "page" in kwargs and kwargs["page"] != "last":
            kwargs["page"] = int(kwargs["page"])
        want = browse.list_employees(emp, sort_by, industry or None, **kwargs).collect()
        expected = sorted(("ok", r.position, r.id, r.first_name, r.industry, r.salary) for r in want)
        assert mine == (expected or [("empty", None, None, None, None, None)])
