"""Hand-checked answers on a ten-row table with the awkward cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_CHANGES, changes_frame, employees_frame
from staffbook.operators import browse, changes, reports, responses
from staffbook.functions.dates import parse_birth_date


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_birth_dates_are_strict(spark):
    df = employees_frame(spark).select("id", parse_birth_date("date_of_birth").alias("d"))
    assert sorted({r.id for r in df.where(F.col("d").isNull()).collect()}) == [5, 6, 7]


def test_average_age_per_industry(spark):
    got = as_dict(reports.avg_age_by_industry(employees_frame(spark), "2024-01-01"), "industry", "avg_age")
    assert got["Tech"] == pytest.approx(33.969863, abs=1e-6)
    assert got["Banks"] == pytest.approx(38.860274, abs=1e-6)
    assert got["Retail"] == pytest.approx(1.5, abs=1e-9)
    assert got["n/a"] == pytest.approx(-1.002740, abs=1e-6)
    assert got["None"] is None and got[None] is None


def test_salary_reports(spark):
    df = employees_frame(spark)
    by_industry = as_dict(reports.avg_salary_by_industry(df), "industry", "avg_salary")
    assert by_industry == {"Tech": 75000.0, "Banks": 65000.25, "Retail": 50000.0, "n/a": None,
                           "None": 20000.0, None: 30000.0}
    by_experience = as_dict(reports.avg_salary_by_experience(df), "years_of_experience", "avg_salary")
    assert by_experience == {0.0: 40000.0, 1.0: 50000.0, 5.0: 75000.0, 10.0: 20000.0, 20.0: None, None: 80000.5}
    assert as_dict(reports.headcount_by_gender(df), "gender", "headcount") == {"F": 5, "M": 3, None: 2}
    by_gender = as_dict(reports.avg_salary_by_gender(df), "gender", "avg_salary")
    assert by_gender["F"] == pytest.approx(62000.1) and by_gender["M"] == 40000.0 and by_gender[None] is None


def test_top_industries_rank_ties_by_name_null_last(spark):
    top = reports.top_industries(employees_frame(spark), 10).orderBy("rank").collect()
    assert [(r.rank, r.industry, r.headcount) for r in top] == [
        (1, "Tech", 3), (2, "Banks", 2), (3, "Retail", 2), (4, "None", 1), (5, "n/a", 1), (6, None, 1)]
    assert [r.industry for r in reports.top_industries(employees_frame(spark), 2).orderBy("rank").collect()] == [
        "Tech", "Banks"]
    with pytest.raises(ValueError):
        reports.top_industries(employees_frame(spark), 0)


def test_workforce_summary_sections(spark):
    rows = reports.workforce_summary(employees_frame(spark)).collect()
    sections = [r.section for r in rows]
    assert sections.count("gender_count") == 3 and sections.count("avg_salary_by_gender") == 3
    assert sections.count("top_industries") == 6


def ids(df):
    return [r.id for r in df.orderBy("position").collect()]


def test_listing_orders(spark):
    df = employees_frame(spark)
    assert ids(browse.list_employees(df, "salary")) == [3, 8, 7, 6, 9, 2, 5, 9, 4, 1]
    assert ids(browse.list_employees(df, "date_of_birth")) == [1, 9, 9, 8, 4, 7, 3, 5, 2, 6]
    assert ids(browse.list_employees(df, "last_name")) == [5, 2, 3, 4, 1, 6, 9, 9, 7, 8]


def test_listing_pages(spark):
    df = employees_frame(spark)
    page2 = browse.list_employees(df, "salary", page_size=4, page=2).orderBy("position").collect()
    assert [(r.position, r.id) for r in page2] == [(5, 9), (6, 2), (7, 5), (8, 9)]
    assert ids(browse.list_employees(df, "salary", page_size=4, page="last")) == [4, 1]
    assert ids(browse.list_employees(df, "salary", page_size=4, page=4)) == []
    assert ids(browse.list_employees(df, "salary", industry="tech", page_size=4, page="last")) == []


def test_listing_filter_and_fill(spark):
    df = employees_frame(spark)
    rows = browse.list_employees(df, industry="None").collect()
    assert sorted(r.id for r in rows) == [6, 7] and all(r.industry == "None" for r in rows)
    assert browse.list_employees(df, industry="tech").count() == 0
    filled = browse.fill_nulls(df).where(F.col("id") == 3).first()
    assert filled.gender == "None" and filled.salary == 0.0


@pytest.mark.parametrize("kwargs", [{"sort_by": "Salary"}, {"sort_by": ""}, {"page_size": 0},
                                    {"page_size": -5}, {"page_size": 5, "page": 0}, {"page_size": 5, "page": "x"}])
def test_listing_rejects_bad_parameters(spark, kwargs):
    with pytest.raises(ValueError):
        browse.list_employees(employees_frame(spark), **kwargs)


def test_lookup_keeps_raw_rows(spark):
    df = employees_frame(spark)
    assert browse.lookup_by_id(df, 9).count() == 2
    assert browse.lookup_by_id(df, 99).count() == 0
    assert browse.lookup_by_id(df, 3).first().salary is None


def test_validation_labels(spark):
    got = as_dict(changes.validate_changes(changes_frame(spark)), "seq", "status")
    assert got[4] == "missing_id" and got[5] == "empty_patch"
    assert all(v == "ok" for k, v in got.items() if k not in (4, 5))
    assert len(got) == len({c[0] for c in GOLDEN_CHANGES})


def test_whole_log_applied(spark):
    out = {(r.id, r.first_name): r for r in changes.apply_changes(employees_frame(spark), changes_frame(spark)).collect()}
    assert sorted({k[0] for k in out}) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert out[(1, "Ada")].industry == "Banks" and out[(1, "Ada")].salary == 0.0
    assert out[(2, "Ben")].last_name == "D'Arcy"
    assert out[(3, "Cy")].last_name == "Park"
    assert out[(4, "Di")].gender == " "


def test_update_and_delete_by_id(spark):
    df = employees_frame(spark)
    patch = {"id": 7, "salary": 91000.5, "industry": "Retail Grocery", "last_name": ""}
    row = changes.update_by_id(df, patch).where(F.col("id") == 7).first()
    assert (row.salary, row.industry, row.last_name) == (91000.5, "Retail Grocery", "de Vries")
    quoted = changes.update_by_id(df, {"id": 9, "last_name": "O'Neil"}).where(F.col("id") == 9).collect()
    assert [r.last_name for r in quoted] == ["O'Neil", "O'Neil"]
    assert changes.update_by_id(df, {"id": 42, "salary": 1.0}).count() == 10
    for bad in ({"salary": 1.0}, {"id": 7, "salary": None, "email": ""}, {"id": 7, "Salary": 1.0}):
        with pytest.raises(ValueError):
            changes.update_by_id(df, bad)
    assert changes.delete_by_id(df, 9).count() == 8
    assert changes.delete_by_id(df, 42).count() == 10


def test_keyed_map_response(spark):
    got = json.loads(responses.keyed_map_json(reports.headcount_by_gender(employees_frame(spark)),
                                              "gender", "headcount").first().response)
    assert got == {"F": 5, "M": 3, "null": 2}


def test_keyed_map_refuses_real_null_key(spark):
    df = spark.createDataFrame([("null", 1), (None, 2)], "k string, v long")
    with pytest.raises(Exception):
        responses.keyed_map_json(df, "k", "v").collect()


def test_report_responses_agree_with_single_endpoints(spark):
    df = employees_frame(spark)
    all_four = {r.endpoint: json.loads(r.response) for r in responses.report_responses(df).collect()}
    assert all_four["get_average_salary_per_industry"] == json.loads(
        responses.avg_salary_by_industry_json(df).first().response)
    assert all_four["get_other_interesting_stats"] == json.loads(
        responses.workforce_summary_json(df).first().response)
    experience = all_four["get_average_salary_per_years_of_experience"]["average_salary_per_years_of_exp"]
    assert {e["years_of_experience"]: e["avg_salary"] for e in experience}[None] == 80000.5
    ages = all_four["get_average_age_per_industry"]
    assert ages["Retail"] == pytest.approx(1.5) and ages["null"] is None


def test_conform_sets_aside_rows_that_do_not_fit(spark):
    from staffbook.schema import conform

    # Made-up raw rows with text in numeric columns.
    raw = spark.createDataFrame(
        [("1", "Ada", "52000.5", "3"), (None, "Ben", "1", "1"), ("3", "Cy", "n/a", "2"), ("x", "Di", None, None)],
        "id string, first_name string, salary string, years_of_experience string",
    )
    valid, rejected = conform(raw)
    assert [(r.id, r.salary, r.email) for r in valid.collect()] == [(1, 52000.5, None)]
    assert sorted((r.first_name, r.reason) for r in rejected.collect()) == [
        ("Ben", "missing_id"), ("Cy", "bad_value"), ("Di", "bad_value")]


def test_batch_lookup_and_sort(spark):
    df = employees_frame(spark)
    ids = spark.createDataFrame([(9,), (9,), (42,), (2,)], "id long")
    assert sorted(r.id for r in browse.lookup_batch(df, ids).collect()) == [2, 9, 9]
    assert [r.id for r in browse.sort_by_column(df, "salary").collect()][:3] == [3, 8, 7]


def test_written_listing_serves_pages(spark, scratch):
    import os

    folder = os.path.join(scratch, "listing")
    written = browse.write_sorted_listing(employees_frame(spark), "salary", 4, folder)
    assert written.count() == 10
    page2 = browse.read_listing_page(spark, folder, 2).orderBy("position").collect()
    assert [(r.page, r.position, r.id) for r in page2] == [(2, 5, 9), (2, 6, 2), (2, 7, 5), (2, 8, 9)]
    assert browse.read_listing_page(spark, folder, 4).count() == 0


def test_conform_rejects_a_fractional_id(spark):
    from staffbook.schema import conform

    rows = spark.createDataFrame([(3.5, "Ada"), (4.0, "Bo"), (None, "Cy")], "id double, first_name string")
    valid, rejected = conform(rows)
    assert [r.id for r in valid.collect()] == [4]
    assert sorted((r.first_name, r.reason) for r in rejected.collect()) == [("Ada", "bad_value"), ("Cy", "missing_id")]


def test_rejected_rows_keep_all_columns(spark):
    from staffbook.schema import conform

    # Made-up rows of an older table with columns of its own.
    rows = spark.createDataFrame([("4", "x", 1.5, "late"), ("5x", "y", 2.5, None)], "id string, Source string, bonus double, reason string")
    valid, rejected = conform(rows)
    assert [r.id for r in valid.collect()] == [4]
    assert [r.asDict() for r in rejected.collect()] == [{"id": "5x", "Source": "y", "bonus": 2.5, "reason": None, "_reason": "bad_value"}]


def test_listing_requests_take_numbers_of_any_length(spark):
    from staffbook.plans.listing import serve_list_requests

    nines, long = "9" * 18, "1" + "0" * 39
    asked = [(1, "2", "1"), (2, nines, "1"), (3, "1000", nines), (4, long, None), (5, "2", long), (6, "2\n", "1"), (7, "0" * 30, "1"), (8, long, long)]
    requests = spark.createDataFrame([(i, "id", None, size, page) for i, size, page in asked], "request_id long, sort_by string, industry string, page_size string, page string")
    got = {}
    for r in serve_list_requests(employees_frame(spark), requests).collect():
        got.setdefault(r.request_id, []).append(r.status)
    n = employees_frame(spark).count()
    assert got == {1: ["ok"] * 2, 2: ["ok"] * n, 3: ["empty"], 4: ["ok"] * n, 5: ["empty"], 6: ["bad_page_size"], 7: ["bad_page_size"], 8: ["empty"]}
