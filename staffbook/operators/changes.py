"""Applying logged update and delete requests to the employee table.

A change request has a unique ``seq`` (commit order), an ``op`` ('update' or
'delete'), the target ``id`` and the eight value columns of a patch, where
NULL or '' means "leave unchanged". Redelivered copies share their seq and
content.

The log is folded, not replayed: per id and column, the non-blank value with
the highest seq wins, and any delete removes every row of its id. Folding is
a grouped max, so it partially aggregates before the shuffle (a hot id costs
one row per partition) and is idempotent, which makes redelivered copies
harmless without a separate de-duplication pass. The folded patch has one row
per id and is joined to the employee table once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.functions.values import is_blank, is_set
from staffbook.schema import DELETE, EMPLOYEE_COLUMNS, EMPLOYEE_TYPES, UPDATE, VALUE_COLUMNS

OK = "ok"
MISSING_ID = "missing_id"
EMPTY_PATCH = "empty_patch"
CHANGE_COLUMNS = ("seq", "op", *EMPLOYEE_COLUMNS, "requested_at")


def all_blank() -> Column:
    cond = None
    for c in VALUE_COLUMNS:
        cond = is_blank(c) if cond is None else cond & is_blank(c)
    return cond


def status() -> Column:
    """'missing_id' without an id; 'empty_patch' for an update that sets nothing; else 'ok'."""
    return (
        F.when(F.col("id").isNull(), F.lit(MISSING_ID))
        .when((F.col("op") == F.lit(UPDATE)) & all_blank(), F.lit(EMPTY_PATCH))
        .otherwise(F.lit(OK))
    )


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per seq; redelivered copies are identical, so any copy will do."""
    return changes.dropDuplicates(["seq"])


def validate_changes(changes: DataFrame) -> DataFrame:
    """``(seq, op, id, status)``, one row per distinct seq."""
    return distinct_requests(changes.select("seq", "op", "id", status().alias("status")))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """The quarantine: every request that cannot be applied, with its full content."""
    labelled = changes.select(*CHANGE_COLUMNS, status().alias("reason"))
    return distinct_requests(labelled.where(F.col("reason") != F.lit(OK)))


def _latest(column: str, applies: Column) -> Column:
    """The (seq, value) of the highest-seq row that sets ``column``."""
    return F.max(F.when(applies & is_set(column), F.struct(F.col("seq"), F.col(column).alias("v"))))


def net_changes(changes: DataFrame, deletes: bool = True) -> DataFrame:
    """Fold the valid requests into one row per id.

    Columns: ``id``, one ``(seq, v)`` struct per value column (NULL where no
    valid update sets it) and ``deleted``. Requests without an id are invalid
    and dropped before the shuffle; an update that sets nothing contributes
    nothing by construction.
    """
    valid = changes.where(F.col("id").isNotNull())
    is_update = F.col("op") == F.lit(UPDATE)
    aggs = [_latest(c, is_update).alias(c) for c in VALUE_COLUMNS]
    if deletes:
        aggs.append(F.max(F.col("op") == F.lit(DELETE)).alias("deleted"))
    else:
        valid = valid.where(is_update)
    return valid.groupBy("id").agg(*aggs)


def fold_changes(changes: DataFrame) -> DataFrame:
    """One net patch per id with at least one valid update; values exactly as given."""
    updates = changes.where(
        F.col("id").isNotNull() & (F.col("op") == F.lit(UPDATE)) & ~all_blank()
    )
    net = net_changes(updates, deletes=False)
    return net.select("id", *[F.col(f"{c}.v").alias(c) for c in VALUE_COLUMNS])


def patch_rows(employees: DataFrame, net: DataFrame, drop_deleted: bool) -> DataFrame:
    """Apply a folded patch (from ``net_changes``) to the rows with its ids."""
    e = employees.alias("e")
    n = net.alias("n")
    joined = e.join(n, F.col("e.id") == F.col("n.id"), "left")
    if drop_deleted:
        joined = joined.where(~F.coalesce(F.col("n.deleted"), F.lit(False)))
    return joined.select(
        F.col("e.id").alias("id"),
        *[F.coalesce(F.col(f"n.{c}.v"), F.col(f"e.{c}")).alias(c) for c in VALUE_COLUMNS],
    )


def apply_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """The employee table after the whole log, as if applied request by request.

    Rows of deleted ids are gone wherever the delete falls; every other row
    keeps its occurrence count and takes, per column, the latest valid value.
    Nothing is inserted for ids with no employee.
    """
    return patch_rows(employees, net_changes(changes), drop_deleted=True)


def update_employees_batch(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Only the valid updates; deletes are ignored and no row is removed."""
    return patch_rows(employees, net_changes(changes, deletes=False), drop_deleted=False)


def delete_employees_batch(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Only the deletes: remove every row of each id with a delete request."""
    # Distinct first: repeated deletes of a hot id collapse on the map side.
    deleted = changes.where((F.col("op") == F.lit(DELETE)) & F.col("id").isNotNull()).select("id").distinct()
    return employees.join(deleted, "id", "left_anti").select(*EMPLOYEE_COLUMNS)


def apply_changes_through_seq(employees: DataFrame, changes: DataFrame, through_seq: int) -> DataFrame:
    """The table as it stood after commit ``through_seq``: later seqs are left out."""
    return apply_changes(employees, changes.where(F.col("seq") <= F.lit(through_seq)))


def _check_patch(patch: Mapping[str, object]) -> dict[str, object]:
    if "id" not in patch or patch["id"] is None:
        raise ValueError("a patch needs an id")
    unknown = [k for k in patch if k not in EMPLOYEE_COLUMNS]
    if unknown:
        raise ValueError(f"unknown columns in patch: {unknown}")
    values = {k: v for k, v in patch.items() if k != "id" and v is not None and v != ""}
    if not values:
        raise ValueError("the patch sets no column")
    return values


def update_by_id(employees: DataFrame, patch: Mapping[str, object]) -> DataFrame:
    """Set the patch's non-blank values on every row with its id.

    NULL and '' are skipped; 0 and ' ' are values. Values are literals, never
    pasted into SQL text, so quotes such as O'Neil are stored as given.
    """
    values = _check_patch(patch)
    hit = F.col("id") == F.lit(patch["id"]).cast("long")
    return employees.select(
        "id",
        *[
            (F.when(hit, F.lit(values[c]).cast(EMPLOYEE_TYPES[c])).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
            for c in VALUE_COLUMNS
        ],
    )


def delete_by_id(employees: DataFrame, employee_id: int) -> DataFrame:
    """Every row whose id differs from ``employee_id``."""
    return employees.where(~F.col("id").eqNullSafe(F.lit(employee_id).cast("long")))


# Reference answers in DuckDB SQL over views ``employees`` and ``changes``.
def set_sql(c: str) -> str:
    return f"{c} IS NOT NULL AND {c} <> ''" if EMPLOYEE_TYPES[c].typeName() == "string" else f"{c} IS NOT NULL"


_ALL_BLANK_SQL = " AND ".join(f"NOT ({set_sql(c)})" for c in VALUE_COLUMNS)

VALIDATE_CHANGES_SQL = f"""
SELECT DISTINCT seq, op, id,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN op = 'update' AND {_ALL_BLANK_SQL} THEN 'empty_patch'
            ELSE 'ok' END AS status
FROM changes
"""

REJECTED_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT *,
         CASE WHEN id IS NULL THEN 'missing_id'
              WHEN op = 'update' AND {_ALL_BLANK_SQL} THEN 'empty_patch'
              ELSE 'ok' END AS reason
  FROM changes
) WHERE reason <> 'ok'
"""

_NET_SQL = (
    "SELECT id, "
    + ", ".join(
        f"arg_max({c}, seq) FILTER (WHERE op = 'update' AND {set_sql(c)}) AS {c}" for c in VALUE_COLUMNS
    )
    + ", bool_or(op = 'delete') AS deleted FROM (SELECT DISTINCT * FROM changes) "
    "WHERE id IS NOT NULL {extra} GROUP BY id"
)

FOLD_CHANGES_SQL = (
    "SELECT id, "
    + ", ".join(VALUE_COLUMNS)
    + " FROM ("
    + _NET_SQL.format(extra=f"AND op = 'update' AND NOT ({_ALL_BLANK_SQL})")
    + ")"
)


def apply_changes_sql(extra: str = "", deletes: bool = True) -> str:
    cols = ", ".join(f"coalesce(n.{c}, e.{c}) AS {c}" for c in VALUE_COLUMNS)
    keep = "WHERE NOT coalesce(n.deleted, false)" if deletes else ""
    net = _NET_SQL.format(extra=extra if deletes else f"{extra} AND op = 'update'")
    return f"SELECT e.id, {cols} FROM employees e LEFT JOIN ({net}) n ON e.id = n.id {keep}"


APPLY_CHANGES_SQL = apply_changes_sql()
UPDATE_EMPLOYEES_BATCH_SQL = apply_changes_sql(deletes=False)
DELETE_EMPLOYEES_BATCH_SQL = """
SELECT * FROM employees
WHERE id NOT IN (SELECT id FROM changes WHERE op = 'delete' AND id IS NOT NULL)
"""
# The lower median of the distinct seq values.
LOWER_MEDIAN_SEQ_SQL = "(SELECT quantile_disc(seq, 0.5) FROM (SELECT DISTINCT seq FROM changes))"
APPLY_CHANGES_THROUGH_SEQ_SQL = apply_changes_sql(extra=f"AND seq <= {LOWER_MEDIAN_SEQ_SQL}")


def after_changes_sql(sql: str) -> str:
    """Reference SQL of a query run on the table after the whole change log."""
    body = sql.replace("FROM employees", "FROM changed_employees").replace(
        "JOIN employees", "JOIN changed_employees"
    )
    changed = f"changed_employees AS ({APPLY_CHANGES_SQL})"
    stripped = body.lstrip()
    if stripped.upper().startswith("WITH "):
        return f"WITH {changed},\n{stripped[5:]}"
    return f"WITH {changed}\n{body}"
