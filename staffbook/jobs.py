"""Runnable jobs over a folder of the service's tables.

Each job takes a session and a folder holding ``employees``, ``changes``,
``employee_json``, ``lookup_requests`` and ``list_requests`` as Parquet, and
returns a DataFrame. Jobs that must write (new tables, quarantines, exports)
write under a fresh folder in the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.operators import browse, changes, erasure, history, lookups, replacement, reports, responses, sketches, spelling, timeline
from staffbook.plans import listing
from staffbook.plans.stats import lower_median
from staffbook.schema import EMPLOYEE_COLUMNS
from staffbook.sources import inference, json_feed, sinks
from staffbook.sources.tables import read_changes, read_employees, read_table
from staffbook.workspace import materialize, new_run_dir

# Parameters of the jobs below.
EMPLOYEE_ID = 7
PATCH = {"id": 7, "salary": 91000.5, "industry": "Retail Grocery", "last_name": ""}
FILTER_INDUSTRY = "None"
LIST_JSON_PARAMS = {"sort_by": "salary", "industry": "None", "page_size": 20, "page": "last"}
LIST_AFTER_CHANGES_PARAMS = {"sort_by": "last_name", "industry": "n/a", "page_size": 50, "page": 2}
EXPORT_SORT_BY = "salary"
EXPORT_PAGE_SIZE = 25


def _changed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.apply_changes(read_employees(spark, folder), read_changes(spark, folder))


# Reports over the raw table.
def avg_age_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_age_by_industry(read_employees(spark, folder))


def avg_salary_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_industry(read_employees(spark, folder))


def avg_salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_experience(read_employees(spark, folder))


def avg_salary_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_gender(read_employees(spark, folder))


def headcount_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headcount_by_industry(read_employees(spark, folder))


def headcount_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headcount_by_gender(read_employees(spark, folder))


def top_industries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_industries(read_employees(spark, folder), 10)


def approx_top_industries(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_industries(read_employees(spark, folder), 10, 0.001)


def workforce_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.workforce_summary(read_employees(spark, folder))


def employee_ages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_ages(read_employees(spark, folder))


# Endpoint responses.
def avg_age_by_industry_json(spark: SparkSession, folder: str) -> DataFrame:
    return responses.avg_age_by_industry_json(read_employees(spark, folder))


def avg_salary_by_industry_json(spark: SparkSession, folder: str) -> DataFrame:
    return responses.avg_salary_by_industry_json(read_employees(spark, folder))


def avg_salary_by_experience_json(spark: SparkSession, folder: str) -> DataFrame:
    return responses.avg_salary_by_experience_json(read_employees(spark, folder))


def workforce_summary_json(spark: SparkSession, folder: str) -> DataFrame:
    return responses.workforce_summary_json(read_employees(spark, folder))


def report_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All four report responses from one scan, each written under its endpoint."""
    out = new_run_dir(spark, "report_responses")
    responses.report_responses(read_employees(spark, folder)).write.partitionBy("endpoint").text(out)
    return spark.read.text(out).select("endpoint", F.col("value").alias("response"))


# Browsing.
def fill_employee_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return browse.fill_nulls(read_employees(spark, folder))


def filter_industry(spark: SparkSession, folder: str) -> DataFrame:
    return browse.filter_industry(read_employees(spark, folder), FILTER_INDUSTRY)


def list_employees(spark: SparkSession, folder: str) -> DataFrame:
    return browse.list_employees(read_employees(spark, folder))


def list_employees_json(spark: SparkSession, folder: str) -> DataFrame:
    page = browse.list_employees(read_employees(spark, folder), **LIST_JSON_PARAMS)
    return page.agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", F.struct(*EMPLOYEE_COLUMNS).alias("r")))),
                lambda x: x["r"],
            ),
            {"ignoreNullFields": "false"},
        ).alias("response")
    )


def get_employee(spark: SparkSession, folder: str) -> DataFrame:
    return browse.lookup_by_id(read_employees(spark, folder), EMPLOYEE_ID)


def lookup_employees(spark: SparkSession, folder: str) -> DataFrame:
    return browse.lookup_requests(read_employees(spark, folder), read_table(spark, folder, "lookup_requests"))


def lookup_requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookups_by_day(read_employees(spark, folder), read_table(spark, folder, "lookup_requests"))


def lookup_employees_json(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_responses_json(
        read_employees(spark, folder), read_table(spark, folder, "lookup_requests")
    )


def serve_list_requests(spark: SparkSession, folder: str) -> DataFrame:
    return listing.serve_list_requests(read_employees(spark, folder), read_table(spark, folder, "list_requests"))


def serve_list_requests_json(spark: SparkSession, folder: str) -> DataFrame:
    return listing.serve_list_requests_json(read_employees(spark, folder), read_table(spark, folder, "list_requests"))


def export_sorted_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered listing written once, in folders of pages sorted by position."""
    out = new_run_dir(spark, "export_sorted_listing")
    return browse.write_sorted_listing(read_employees(spark, folder), EXPORT_SORT_BY, EXPORT_PAGE_SIZE, out)


def export_employees_json(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.export_records(read_employees(spark, folder), new_run_dir(spark, "export_employees_json"))


# Changes.
def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.validate_changes(read_changes(spark, folder))


def rejected_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.rejected_changes(read_changes(spark, folder))


def fold_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.fold_changes(read_changes(spark, folder))


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole log; write the new table and the quarantine to a new folder."""
    out = new_run_dir(spark, "apply_changes")
    log = read_changes(spark, folder)
    changes.rejected_changes(log).write.parquet(f"{out}/rejected_changes")
    return sinks.replace_table(changes.apply_changes(read_employees(spark, folder), log), f"{out}/employees")


def update_employees_batch(spark: SparkSession, folder: str) -> DataFrame:
    return changes.update_employees_batch(read_employees(spark, folder), read_changes(spark, folder))


def delete_employees_batch(spark: SparkSession, folder: str) -> DataFrame:
    return changes.delete_employees_batch(read_employees(spark, folder), read_changes(spark, folder))


def apply_changes_through_seq(spark: SparkSession, folder: str) -> DataFrame:
    log = read_changes(spark, folder)
    return changes.apply_changes_through_seq(read_employees(spark, folder), log, lower_median(log, "seq"))


def employee_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.employee_versions(read_employees(spark, folder), read_changes(spark, folder))


def update_employee(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "update_employee")
    return sinks.replace_table(changes.update_by_id(read_employees(spark, folder), PATCH), out)


def delete_employee(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "delete_employee")
    return sinks.replace_table(changes.delete_by_id(read_employees(spark, folder), EMPLOYEE_ID), out)


# Reports and browsing after the whole change log.
def headcount_by_industry_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headcount_by_industry(_changed(spark, folder))


def avg_salary_by_industry_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_industry(_changed(spark, folder))


def avg_salary_by_experience_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_salary_by_experience(_changed(spark, folder))


def avg_age_by_industry_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_age_by_industry(_changed(spark, folder))


def workforce_summary_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.workforce_summary(_changed(spark, folder))


def top_industries_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_industries(_changed(spark, folder), 10)


def lookup_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return browse.lookup_requests(_changed(spark, folder), read_table(spark, folder, "lookup_requests"))


def list_employees_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    return browse.list_employees(_changed(spark, folder), **LIST_AFTER_CHANGES_PARAMS)


def serve_list_requests_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    # Written once: the listings read it several times.
    changed = materialize(_changed(spark, folder), "changed_employees")
    return listing.serve_list_requests(changed, read_table(spark, folder, "list_requests"))


# Loading and storing.
def load_employees_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON feed into a new employee table; rejected lines go to a quarantine."""
    out = new_run_dir(spark, "load_employees_json")
    loaded, rejected = json_feed.load_lines(read_table(spark, folder, "employee_json"))
    rejected.write.parquet(f"{out}/rejected_employee_json")
    return sinks.replace_table(loaded, f"{out}/employees", overwrite=True)


def rejected_employee_json(spark: SparkSession, folder: str) -> DataFrame:
    return json_feed.load_lines(read_table(spark, folder, "employee_json"))[1]


def merge_employee_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the employees that the JSON feed holds, keep the others; rejected lines go to a quarantine."""
    out = new_run_dir(spark, "merge_employee_feed")
    loaded, rejected = json_feed.load_lines(read_table(spark, folder, "employee_json"))
    rejected.write.parquet(f"{out}/rejected_employee_json")
    merged = replacement.merge_feed(read_employees(spark, folder), materialize(loaded, "employee_feed"))
    return sinks.replace_table(merged, f"{out}/employees")


def preview_table_replacement(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _ = json_feed.load_lines(read_table(spark, folder, "employee_json"))
    return replacement.compare_tables(read_employees(spark, folder), loaded)


# The table at earlier moments, and its upkeep.
def workforce_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.workforce_by_month(read_employees(spark, folder), read_changes(spark, folder))


def audit_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.audit_lookups(read_employees(spark, folder), read_changes(spark, folder), read_table(spark, folder, "lookup_requests"))


def lost_updates(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.lost_updates(read_employees(spark, folder), read_changes(spark, folder))


def erase_deleted_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned tables to a new folder; returns what was removed of each id."""
    tables = read_employees(spark, folder), read_changes(spark, folder), read_table(spark, folder, "employee_json")
    return erasure.erase_deleted(*tables, new_run_dir(spark, "erase_deleted_employees"))


def unify_report_groups(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.unify_groups(read_employees(spark, folder))


def infer_employee_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed by the types it holds; rejected lines are written beside the table."""
    root = new_run_dir(spark, "infer_employee_schema")
    _, schema, rejected = inference.load_inferred(read_table(spark, folder, "employee_json"), f"{root}/records")
    rejected.write.parquet(f"{root}/rejected")
    return schema


# Reference answers in DuckDB SQL for the jobs above that run after the change log.
HEADCOUNT_BY_INDUSTRY_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.HEADCOUNT_BY_INDUSTRY_SQL)
AVG_SALARY_BY_INDUSTRY_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.AVG_SALARY_BY_INDUSTRY_SQL)
AVG_SALARY_BY_EXPERIENCE_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.AVG_SALARY_BY_EXPERIENCE_SQL)
AVG_AGE_BY_INDUSTRY_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.AVG_AGE_BY_INDUSTRY_SQL)
WORKFORCE_SUMMARY_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.WORKFORCE_SUMMARY_SQL)
TOP_INDUSTRIES_AFTER_CHANGES_SQL = changes.after_changes_sql(reports.TOP_INDUSTRIES_SQL)
LOOKUP_AFTER_CHANGES_SQL = changes.after_changes_sql(browse.LOOKUP_EMPLOYEES_SQL)
LIST_EMPLOYEES_AFTER_CHANGES_SQL = changes.after_changes_sql(browse.listing_sql("last_name", "n/a", 51, 100))
SERVE_LIST_REQUESTS_AFTER_CHANGES_SQL = changes.after_changes_sql(listing.SERVE_LIST_REQUESTS_SQL)

# Reference answers for the jobs that write a new table and read it back.
UPDATE_EMPLOYEE_SQL = """
SELECT id, first_name, last_name, email, gender, date_of_birth,
       CASE WHEN id = 7 THEN 'Retail Grocery' ELSE industry END AS industry,
       CASE WHEN id = 7 THEN 91000.5 ELSE salary END AS salary,
       years_of_experience
FROM employees
"""
DELETE_EMPLOYEE_SQL = "SELECT * FROM employees WHERE id <> 7"
EXPORT_SORTED_LISTING_SQL = (
    "SELECT CAST(ceil(position / 25) AS BIGINT) AS page, * FROM ("
    + browse.listing_sql("salary", None, None, None)
    + ")"
)
