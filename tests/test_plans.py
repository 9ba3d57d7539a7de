"""The physical plans do what the design says: pushdown, pruning, top-k, no Python."""

from __future__ import annotations

import os

import pytest

from staffbook.operators import browse, changes, reports
from staffbook.sources.tables import read_changes, read_employees


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_industry_filter_reaches_the_scan(spark, folder):
    p = plan(browse.filter_industry(read_employees(spark, folder), "None"))
    assert "PushedFilters: [Or(EqualTo(industry,None),IsNull(industry))]" in p


def test_reports_read_only_their_columns(spark, folder):
    p = plan(reports.avg_salary_by_industry(read_employees(spark, folder)))
    assert "ReadSchema: struct<industry:string,salary:double>" in p


def test_reports_aggregate_before_the_shuffle(spark, folder):
    p = plan(reports.headcount_by_industry(read_employees(spark, folder)))
    assert "partial_count" in p


def test_changes_fold_before_the_join(spark, folder):
    p = plan(changes.apply_changes(read_employees(spark, folder), read_changes(spark, folder)))
    assert "partial_max" in p


def test_shallow_page_is_a_top_k(spark, folder):
    p = plan(browse.list_employees(read_employees(spark, folder), "salary", page_size=20, page=3))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_the_relational_jobs(spark, folder):
    emp, log = read_employees(spark, folder), read_changes(spark, folder)
    for df in (reports.workforce_summary(emp), changes.apply_changes(emp, log),
               browse.list_employees(emp, "last_name", page_size=10, page=2)):
        p = plan(df)
        assert "PythonEval" not in p and "ArrowEval" not in p and "PythonUDF" not in p
