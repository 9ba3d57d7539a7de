"""Every job with a fixed answer equals its DuckDB reference SQL on the tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_matches_sql
from staffbook import jobs
from staffbook.operators import browse, changes, replacement, reports
from staffbook.plans import listing
from staffbook.sources import json_feed

CASES = {
    "avg_age_by_industry": (jobs.avg_age_by_industry, reports.AVG_AGE_BY_INDUSTRY_SQL),
    "avg_salary_by_industry": (jobs.avg_salary_by_industry, reports.AVG_SALARY_BY_INDUSTRY_SQL),
    "avg_salary_by_experience": (jobs.avg_salary_by_experience, reports.AVG_SALARY_BY_EXPERIENCE_SQL),
    "avg_salary_by_gender": (jobs.avg_salary_by_gender, reports.AVG_SALARY_BY_GENDER_SQL),
    "headcount_by_industry": (jobs.headcount_by_industry, reports.HEADCOUNT_BY_INDUSTRY_SQL),
    "headcount_by_gender": (jobs.headcount_by_gender, reports.HEADCOUNT_BY_GENDER_SQL),
    "top_industries": (jobs.top_industries, reports.TOP_INDUSTRIES_SQL),
    "workforce_summary": (jobs.workforce_summary, reports.WORKFORCE_SUMMARY_SQL),
    "employee_ages": (jobs.employee_ages, reports.EMPLOYEE_AGES_SQL),
    "fill_employee_nulls": (jobs.fill_employee_nulls, browse.FILL_EMPLOYEE_NULLS_SQL),
    "filter_industry": (jobs.filter_industry, browse.FILTER_INDUSTRY_SQL),
    "list_employees": (jobs.list_employees, browse.listing_sql("id", None, None, None)),
    "get_employee": (jobs.get_employee, browse.GET_EMPLOYEE_SQL),
    "lookup_employees": (jobs.lookup_employees, browse.LOOKUP_EMPLOYEES_SQL),
    "serve_list_requests": (jobs.serve_list_requests, listing.SERVE_LIST_REQUESTS_SQL),
    "validate_changes": (jobs.validate_changes, changes.VALIDATE_CHANGES_SQL),
    "rejected_changes": (jobs.rejected_changes, changes.REJECTED_CHANGES_SQL),
    "fold_changes": (jobs.fold_changes, changes.FOLD_CHANGES_SQL),
    "apply_changes": (jobs.apply_changes, changes.APPLY_CHANGES_SQL),
    "update_employees_batch": (jobs.update_employees_batch, changes.UPDATE_EMPLOYEES_BATCH_SQL),
    "delete_employees_batch": (jobs.delete_employees_batch, changes.DELETE_EMPLOYEES_BATCH_SQL),
    "apply_changes_through_seq": (jobs.apply_changes_through_seq, changes.APPLY_CHANGES_THROUGH_SEQ_SQL),
    "headcount_by_industry_after_changes": (
        jobs.headcount_by_industry_after_changes, jobs.HEADCOUNT_BY_INDUSTRY_AFTER_CHANGES_SQL),
    "avg_salary_by_industry_after_changes": (
        jobs.avg_salary_by_industry_after_changes, jobs.AVG_SALARY_BY_INDUSTRY_AFTER_CHANGES_SQL),
    "avg_salary_by_experience_after_changes": (
        jobs.avg_salary_by_experience_after_changes, jobs.AVG_SALARY_BY_EXPERIENCE_AFTER_CHANGES_SQL),
    "avg_age_by_industry_after_changes": (
        jobs.avg_age_by_industry_after_changes, jobs.AVG_AGE_BY_INDUSTRY_AFTER_CHANGES_SQL),
    "workforce_summary_after_changes": (
        jobs.workforce_summary_after_changes, jobs.WORKFORCE_SUMMARY_AFTER_CHANGES_SQL),
    "top_industries_after_changes": (jobs.top_industries_after_changes, jobs.TOP_INDUSTRIES_AFTER_CHANGES_SQL),
    "lookup_after_changes": (jobs.lookup_after_changes, jobs.LOOKUP_AFTER_CHANGES_SQL),
    "list_employees_after_changes": (jobs.list_employees_after_changes, jobs.LIST_EMPLOYEES_AFTER_CHANGES_SQL),
    "serve_list_requests_after_changes": (
        jobs.serve_list_requests_after_changes, jobs.SERVE_LIST_REQUESTS_AFTER_CHANGES_SQL),
    "load_employees_json": (jobs.load_employees_json, json_feed.LOAD_EMPLOYEES_JSON_SQL),
    "rejected_employee_json": (jobs.rejected_employee_json, json_feed.REJECTED_EMPLOYEE_JSON_SQL),
    "merge_employee_feed": (jobs.merge_employee_feed, replacement.MERGE_FEED_SQL),
    "preview_table_replacement": (jobs.preview_table_replacement, replacement.COMPARE_TABLES_SQL),
    "update_employee": (jobs.update_employee, jobs.UPDATE_EMPLOYEE_SQL),
    "delete_employee": (jobs.delete_employee, jobs.DELETE_EMPLOYEE_SQL),
    "export_sorted_listing": (jobs.export_sorted_listing, jobs.EXPORT_SORTED_LISTING_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_matches_sql(job(spark, path), path, sql)
