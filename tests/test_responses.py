"""JSON responses parse back to exactly the tabular results they render."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from staffbook import jobs
from staffbook.schema import EMPLOYEE_COLUMNS


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9)


def keyed(rows, key, value):
    return {("null" if r[key] is None else r[key]): r[value] for r in rows}


def test_industry_maps(spark, folder):
    for table_job, json_job, value in (
        (jobs.avg_age_by_industry, jobs.avg_age_by_industry_json, "avg_age"),
        (jobs.avg_salary_by_industry, jobs.avg_salary_by_industry_json, "avg_salary"),
    ):
        expected = keyed(table_job(spark, folder).collect(), "industry", value)
        got = json.loads(json_job(spark, folder).first().response)
        assert got.keys() == expected.keys()
        assert all(close(got[k], expected[k]) for k in expected)


def test_experience_list(spark, folder):
    expected = {r.years_of_experience: r.avg_salary for r in jobs.avg_salary_by_experience(spark, folder).collect()}
    got = json.loads(jobs.avg_salary_by_experience_json(spark, folder).first().response)
    items = got["average_salary_per_years_of_exp"]
    assert len(items) == len(expected)
    assert all(close(i["avg_salary"], expected[i["years_of_experience"]]) for i in items)


def test_summary_maps(spark, folder):
    rows = jobs.workforce_summary(spark, folder).collect()
    got = json.loads(jobs.workforce_summary_json(spark, folder).first().response)
    for section in ("gender_count", "avg_salary_by_gender", "top_industries"):
        expected = keyed([r for r in rows if r.section == section], "key", "value")
        assert got[section].keys() == expected.keys()
        assert all(close(float(got[section][k]) if got[section][k] is not None else None, expected[k])
                   for k in expected)
    assert all(isinstance(v, int) for v in got["gender_count"].values())


def test_report_responses_equal_the_single_endpoints(spark, folder):
    both = {r.endpoint: json.loads(r.response) for r in jobs.report_responses(spark, folder).collect()}
    single = {
        "get_average_age_per_industry": jobs.avg_age_by_industry_json,
        "get_average_salary_per_industry": jobs.avg_salary_by_industry_json,
        "get_average_salary_per_years_of_experience": jobs.avg_salary_by_experience_json,
        "get_other_interesting_stats": jobs.workforce_summary_json,
    }
    assert both.keys() == single.keys()
    for endpoint, job in single.items():
        want = json.loads(job(spark, folder).first().response)
        if endpoint == "get_average_salary_per_years_of_experience":
            key = "average_salary_per_years_of_exp"
            a = {i["years_of_experience"]: i["avg_salary"] for i in both[endpoint][key]}
            b = {i["years_of_experience"]: i["avg_salary"] for i in want[key]}
            assert a.keys() == b.keys() and all(close(a[k], b[k]) for k in b)
        elif endpoint == "get_other_interesting_stats":
            assert both[endpoint] == want
        else:
            assert both[endpoint].keys() == want.keys()
            assert all(close(both[endpoint][k], want[k]) for k in want)


def test_lookup_responses(spark, folder):
    matches = defaultdict(Counter)
    for r in jobs.lookup_employees(spark, folder).collect():
        matches[r.request_id][tuple(r[c] for c in EMPLOYEE_COLUMNS)] += 1
    responses = jobs.lookup_employees_json(spark, folder).collect()
    assert len(responses) == spark.read.parquet(f"{folder}/lookup_requests.parquet").count()
    for r in responses:
        got = Counter(tuple(o[c] for c in EMPLOYEE_COLUMNS) for o in json.loads(r.response))
        assert got == matches.get(r.request_id, Counter())


def test_listing_response_is_the_page_in_order(spark, folder):
    page = jobs.browse.list_employees(
        jobs.read_employees(spark, folder), **jobs.LIST_JSON_PARAMS
    ).orderBy("position").collect()
    got = json.loads(jobs.list_employees_json(spark, folder).first().response)
    assert [tuple(o[c] for c in EMPLOYEE_COLUMNS) for o in got] == [
        tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in page]
    assert all(list(o) == list(EMPLOYEE_COLUMNS) for o in got)


def test_exported_records_are_the_table(spark, folder):
    records = [json.loads(r.record) for r in jobs.export_employees_json(spark, folder).collect()]
    got = Counter(tuple(o[c] for c in EMPLOYEE_COLUMNS) for o in records)
    want = Counter(tuple(r) for r in jobs.read_employees(spark, folder).collect())
    assert got == want
