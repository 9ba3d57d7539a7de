"""Logged listing requests: pages shared by many requests, and answers as JSON."""

from __future__ import annotations

import json
import re

from helpers import changes_frame, employees_frame
from staffbook import jobs
from staffbook.operators import browse
from staffbook.plans import listing
from staffbook.plans.numbering import number_in_order

# Made-up requests: most ask for the same first page, one for a huge page, two are refused.
REQUESTS = [(i, None, None, "3", None) for i in range(1, 40)] + [
    (40, "salary", "Tech", "2", "last"),
    (41, "salary", "Tech", None, "ignored"),
    (42, "id", None, "4", "99"),
    (43, "last_name", "None", "9" * 40, "1"),
    (44, "id", "nobody", None, None),
    (45, "pay", None, "3", "1"),
    (46, "id", None, "0", "1"),
]
SCHEMA = "request_id long, sort_by string, industry string, page_size string, page string"


def expected(employees, request):
    _, sort_by, industry, size, page = request
    if size is None:
        rows = browse.list_employees(employees, sort_by or "id", industry)
    else:
        number = page if page == "last" else int(page or 1)
        rows = browse.list_employees(employees, sort_by or "id", industry, min(int(size), 1000), number)
    return [r.asDict() for r in rows.orderBy("position").collect()]


def test_many_requests_for_one_page_and_json_answers(spark):
    employees = employees_frame(spark)
    requests = spark.createDataFrame(REQUESTS, SCHEMA)
    rows = {}
    for r in listing.serve_list_requests(employees, requests).orderBy("position").collect():
        rows.setdefault(r.request_id, []).append(r.asDict())
    answers = {r.request_id: json.loads(r.response) for r in listing.serve_list_requests_json(employees, requests).collect()}
    assert answers.keys() == set(range(1, 45))
    assert [rows[i][0]["status"] for i in (42, 44, 45, 46)] == ["empty", "empty", "bad_sort_by", "bad_page_size"]
    first = expected(employees, REQUESTS[0])
    for request in REQUESTS[:44]:
        number = request[0]
        want = first if number < 40 else expected(employees, request)
        got = [{k: v for k, v in r.items() if k not in ("request_id", "status")} for r in rows[number] if r["status"] == "ok"]
        assert got == want
        assert answers[number] == [{k: v for k, v in r.items() if k != "position"} for r in want]


def test_no_task_gathers_the_records_of_a_long_page(spark, monkeypatch):
    monkeypatch.setattr(listing, "_PIECE", 2, raising=False)
    # Made-up employees: ids fall as salaries rise; 25 records make 13 pieces, the last one short.
    rows = [(i, 'A "quoted" name', None, None, None, None, "Tech" if i % 5 else None, float(100 - i), None) for i in range(1, 26)]
    employees = employees_frame(spark, rows)
    requests = [(1, "salary", None, None, None), (2, "id", "Tech", None, None), (3, "id", None, "4", "2"), (4, "id", None, "5", "9")]
    answers = listing.serve_list_requests_json(employees, spark.createDataFrame(requests, SCHEMA))
    got = {r.request_id: json.loads(r.response) for r in answers.collect()}
    for request in requests:
        want = [{k: v for k, v in r.items() if k != "position"} for r in expected(employees, request)]
        assert got[request[0]] == want
    plan = answers._jdf.queryExecution().executedPlan().toString()
    gathered = re.findall(r"Aggregate\(keys=\[(.*?)\], functions=\[\w*collect_list\(.*first_name", plan)
    assert gathered and all("piece#" in keys for keys in gathered)


def test_a_page_lies_in_at_most_two_blocks(spark):
    for size in (1, 2, 3, 4096, 4097, 10**15):
        level = spark.range(1).select(listing._level(listing.F.lit(size)).alias("n")).first().n
        assert 2**level >= size and (level == 0 or 2 ** (level - 1) < size)


def numbered_rows(monkeypatch, employees, requests):
    """The answers, and how many rows the parallel sort numbered for them."""
    numbered = []

    def counted(rows, *args, **kwargs):
        numbered.append(rows.count())
        return number_in_order(rows, *args, **kwargs)

    monkeypatch.setattr(listing, "number_in_order", counted)
    answers = {}
    for r in listing.serve_list_requests(employees, requests).collect():
        answers.setdefault(r.request_id, []).append((r.status, r.position, r.id))
    return {k: sorted(v) for k, v in answers.items()}, sum(numbered)


def test_pages_near_either_end_need_no_numbering(spark, monkeypatch):
    # Made-up employees: ids fall as salaries rise; "Tech" holds two thirds of them.
    rows = [(i, "A", None, None, None, None, "Tech" if i % 3 else "Banks", float(3000 - i), None) for i in range(1, 2701)]
    employees = employees_frame(spark, rows)
    pages = [
        (1, "salary", None, "7", "last"), (2, "id", None, "50", "999"), (3, "salary", None, "400", "5"), (4, "id", None, "3", "2"),
        (5, "id", "Tech", "300", "4"), (6, "id", "Tech", "11", "last"), (7, "id", "Tech", "10", "1"), (8, "salary", "Banks", None, None),
    ]
    got, numbered = numbered_rows(monkeypatch, employees, spark.createDataFrame(pages[:2] + pages[3:], SCHEMA))
    assert numbered == 0
    wholly, numbered = numbered_rows(monkeypatch, employees, spark.createDataFrame(pages[:4], SCHEMA))
    assert numbered == 2700  # page 5 of 400 rows lies too far from both ends: one listing is numbered
    assert all(wholly[i] == got[i] for i in (1, 2, 4))
    for request, sort_by, industry, size, page in pages:
        ids = [r[0] for r in rows if industry in (None, r[6])][:: -1 if sort_by == "salary" else 1]
        width = int(size or len(ids))
        number = -(-len(ids) // width) if page == "last" else int(page or 1)
        first = (number - 1) * width
        want = [("ok", first + k + 1, i) for k, i in enumerate(ids[first:first + width])] or [("empty", None, None)]
        assert {**got, **wholly}[request] == want


def test_changed_table_is_written_before_it_is_listed(spark, monkeypatch, scratch):
    employees_frame(spark).write.parquet(f"{scratch}/employees.parquet")
    changes_frame(spark).write.parquet(f"{scratch}/changes.parquet")
    spark.createDataFrame(REQUESTS, SCHEMA).write.parquet(f"{scratch}/list_requests.parquet")
    monkeypatch.setattr(listing, "serve_list_requests", lambda employees, requests: employees)
    listed = jobs.serve_list_requests_after_changes(spark, scratch)
    assert "Join" not in listed._jdf.queryExecution().executedPlan().toString()
    assert listed.count() == 8
