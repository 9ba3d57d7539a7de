"""The history of every employee row: its values after each valid change.

For each id, a change's version is the base row with, per column, the latest
value set by a valid update at or before that seq. This is a running max over
seq per id. A single hot id may receive a large share of all changes, so the
scan is split in two levels: seq is cut into fixed-width blocks, the running
max runs inside each (id, block), and each block starts from the fold of the
id's earlier blocks (a running max over one row per block). First deletes are
found the same way, and the employee rows are joined to the blocks, so changes
are never dealt out by id alone and no task holds all changes of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.values import is_set
from staffbook.operators.changes import OK, distinct_requests, status
from staffbook.schema import DELETE, UPDATE, VALUE_COLUMNS
from staffbook.workspace import materialize

# Width of a seq block for the two-level running max.
SEQ_BLOCK = 1 << 16

VERSION_COLUMNS = ("id", "seq", "op", "requested_at", "deleted", *VALUE_COLUMNS)


def employee_versions(employees: DataFrame, changes: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """One row per (employee row, valid change of its id) up to the id's first delete.

    Columns: id, seq, op, requested_at, ``deleted`` (true on the delete that
    removes the row) and the eight values as they stand after that change.
    Changes after an id's first delete touch no row and are left out.
    """
    # Written once: the running values and the folded blocks both read it.
    valid = materialize(distinct_requests(changes).where(status() == F.lit(OK)), "valid_changes")
    is_update = F.col("op") == F.lit(UPDATE)
    latest = {
        c: F.when(is_update & is_set(c), F.struct(F.col("seq"), F.col(c).alias("v"))) for c in VALUE_COLUMNS
    }
    events = valid.withColumn("block", F.floor(F.col("seq") / F.lit(seq_block))).select(
        "id", "seq", "op", "requested_at", "block", (F.col("op") == F.lit(DELETE)).alias("deleted"),
        *[latest[c].alias(f"s_{c}") for c in VALUE_COLUMNS],
    )
    # Running max inside each (id, block), up to the block's first delete.
    inside = Window.partitionBy("id", "block").orderBy("seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    running = events.select(
        "id", "seq", "op", "requested_at", "block", "deleted", F.max("deleted").over(before).alias("gone"),
        *[F.max(f"s_{c}").over(so_far).alias(f"r_{c}") for c in VALUE_COLUMNS],
    ).where(~F.coalesce("gone", F.lit(False)))
    # What each block inherits: the fold of the id's earlier blocks, none after a delete.
    per_block = events.groupBy("id", "block").agg(
        F.max("deleted").alias("deleted"), *[F.max(f"s_{c}").alias(f"b_{c}") for c in VALUE_COLUMNS]
    )
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        "id", "block", F.max("deleted").over(earlier).alias("gone"),
        *[F.max(f"b_{c}").over(earlier).alias(f"c_{c}") for c in VALUE_COLUMNS],
    ).where(~F.coalesce("gone", F.lit(False)))
    # The employee's rows as each block finds them. They meet the id's blocks, not all of its changes.
    found = carry.join(employees, "id", "inner").select(
        "id", "block", *[F.coalesce(F.col(f"c_{c}.v"), F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
    return running.join(found, ["id", "block"], "inner").select(
        "id", "seq", "op", "requested_at", "deleted",
        *[F.coalesce(F.col(f"r_{c}.v"), F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )
