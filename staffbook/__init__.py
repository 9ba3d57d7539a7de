"""staffbook: workforce-records analytics on Spark.

The package loads employee records, browses them (fill, filter, sort, page,
look up), applies logged update and delete requests, and reports averages and
headcounts, all as DataFrame plans that Catalyst optimises and Spark runs in
parallel. Functions take and return DataFrames; the caller owns the session.
"""

from staffbook.schema import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_SCHEMA,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)

__all__ = [
    "EMPLOYEE_COLUMNS",
    "EMPLOYEE_SCHEMA",
    "NUMERIC_COLUMNS",
    "TEXT_COLUMNS",
    "VALUE_COLUMNS",
]
