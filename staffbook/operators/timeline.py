"""The employee table at earlier moments: by month, as each lookup saw it, and what late requests undid.

Every change request has two orders: ``seq``, in which requests were committed,
and ``requested_at``, when each was sent. Both matter here. None of these plans
copies the employee table for each moment: the log is folded into a few states
per id, which meet the employees once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.values import is_set
from staffbook.operators.changes import OK, set_sql, status
from staffbook.schema import DELETE, UPDATE, VALUE_COLUMNS
from staffbook.workspace import materialize

#: Width of the blocks of time and of seq in which running values are computed side by side.
TIME_BLOCK_MICROS = 3_600_000_000
SEQ_BLOCK = 1 << 16
_AFTER_ALL = 2**63 - 1


def _month(instant: str) -> Column:
    """Months since year 0 in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def workforce_by_month(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Headcount and average salary per industry at the end of each month with requests.

    Columns: ``month`` (its first day), ``industry``, ``headcount``,
    ``avg_salary``. A month's table follows from the requests sent before its
    end; among them the highest seq wins. The log is folded per id and month, so
    an id has at most one state for each month, valid until its next one. Rows
    are counted by industry and span of months before the spans are spread over
    their months.
    """
    sent = changes.withColumn("month", _month("requested_at"))
    first, last = sent.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return employees.select(F.lit(None).cast("date").alias("month"), "industry", F.lit(0).cast("long").alias("headcount"), F.col("salary").alias("avg_salary")).limit(0)

    def latest(column: str) -> Column:
        return F.max(F.when((F.col("op") == UPDATE) & is_set(column), F.struct("seq", F.col(column).alias("v"))))

    folded = sent.where("id is not null").groupBy("id", "month").agg(
        latest("industry").alias("industry"), latest("salary").alias("salary"), F.max(F.col("op") == DELETE).alias("deleted")
    )
    by_month = Window.partitionBy("id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(
        F.col("month").alias("start"),
        F.coalesce(F.lead("month").over(by_month), F.lit(last + 1)).alias("stop"),
        F.max("industry").over(so_far)["v"].alias("industry"),
        F.max("salary").over(so_far)["v"].alias("salary"),
        F.max("deleted").over(so_far).alias("deleted"),
    )
    states = folded.select("id", state.alias("state")).groupBy("id").agg(F.collect_list("state").alias("states"))

    kept = employees.select("id", "industry", "salary").join(states, "id", "left")
    none = F.lit(None)
    before = F.struct(
        F.lit(first).alias("start"),
        F.coalesce(F.array_min(F.transform("states", lambda s: s["start"])), F.lit(last + 1)).alias("stop"),
        none.cast("string").alias("industry"),
        none.cast("double").alias("salary"),
        F.lit(False).alias("deleted"),
    )
    spans = kept.select("industry", "salary", F.explode(F.concat(F.array(before), F.coalesce("states", F.array()))).alias("s"))
    spans = spans.where("not s.deleted and s.start < s.stop").select(
        F.coalesce("s.industry", "industry").alias("industry"), F.coalesce("s.salary", "salary").alias("salary"), "s.start", "s.stop"
    )
    counted = spans.groupBy("industry", "start", "stop").agg(F.count("*").alias("n"), F.count("salary").alias("paid"), F.sum("salary").alias("total"))
    spread = counted.withColumn("month", F.explode(F.sequence("start", F.col("stop") - 1)))
    months = sent.select("month").distinct()
    totals = spread.join(months, "month", "left_semi").groupBy("month", "industry").agg(*(F.sum(c).alias(c) for c in ("n", "paid", "total")))
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return totals.select(month.alias("month"), "industry", F.col("n").alias("headcount"), F.when(F.col("paid") > 0, F.col("total") / F.col("paid")).alias("avg_salary"))


def first_later_seq(lookups: DataFrame, changes: DataFrame, block: int = TIME_BLOCK_MICROS) -> DataFrame:
    """Add ``before_seq``: the lowest seq of a request sent after the lookup; requests below it had taken effect.

    Requests and lookups are dealt into blocks of time. What later blocks hold
    comes from one row for each block.
    """
    moments = lookups.withColumn("at", F.unix_micros("requested_at")).withColumn("seq", F.lit(None).cast("long"))
    sent = changes.select(F.unix_micros("requested_at").alias("at"), "seq")
    events = moments.unionByName(sent, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / block))
    later_blocks = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("block").agg(F.min("seq").alias("low")).select("block", F.min("low").over(later_blocks).alias("low"))
    later = Window.partitionBy("block").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("here", F.min("seq").over(later)).where("request_id is not null").join(blocks, "block")
    return found.select(*lookups.columns, F.coalesce(F.least("here", "low"), F.lit(_AFTER_ALL)).alias("before_seq"))


def _states_before(points: DataFrame, changes: DataFrame, block: int) -> DataFrame:
    """The patch that valid requests with a lower seq make up, for each ``(id, before_seq)``.

    As in the history of employees, seq is cut into blocks: a block's running
    values start from the fold of the id's earlier blocks. Requests are dealt out
    by id and block, never by id alone, so that no task holds all requests of an
    id. Running values are computed only in blocks that hold a point.
    """
    values = {c: F.when((F.col("op") == UPDATE) & is_set(c), F.struct("seq", F.col(c).alias("v"))) for c in VALUE_COLUMNS}
    requests = changes.where("id is not null").select("id", F.col("seq").alias("place"), F.lit(1).alias("kind"), (F.col("op") == DELETE).alias("deleted"), *(v.alias(c) for c, v in values.items()))
    in_block = F.floor(F.col("place") / block)
    marks = points.select("id", F.col("before_seq").alias("place"), F.lit(0).alias("kind")).distinct().withColumn("block", in_block)
    events = requests.withColumn("block", in_block).unionByName(marks, allowMissingColumns=True)
    folds = [*VALUE_COLUMNS, "deleted"]
    inside = Window.partitionBy("id", "block").orderBy("place", "kind").rowsBetween(Window.unboundedPreceding, 0)
    near = events.join(marks.select("id", "block").distinct(), ["id", "block"], "left_semi")
    running = near.select("id", "block", "place", "kind", *(F.max(c).over(inside).alias(c) for c in folds)).where("kind = 0")
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = events.groupBy("id", "block").agg(*(F.max(c).alias(c) for c in folds)).join(points.select("id").distinct(), "id", "left_semi")
    carried = per_block.select("id", "block", *(F.max(c).over(earlier).alias(f"old_{c}") for c in folds))
    both = running.join(carried, ["id", "block"])
    return both.select("id", F.col("place").alias("before_seq"), *(F.greatest(c, f"old_{c}").alias(c) for c in folds))


def audit_lookups(employees: DataFrame, changes: DataFrame, lookups: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """What each lookup disclosed: ``request_id`` and the employee's rows as they stood when it was asked.

    Requests take effect in seq order, so one had taken effect unless it, or one
    with a lower seq, was sent after the lookup. Ids that were unknown or deleted
    by then give no row; rows that share an id give one row each.
    """
    points = first_later_seq(lookups.select("request_id", F.col("employee_id").alias("id"), "requested_at"), changes)
    # Written once: the states before each lookup read it several times.
    known = materialize(points.join(employees.select("id").distinct(), "id", "left_semi"), "known_lookups")
    states = _states_before(known, changes, seq_block).where("not coalesce(deleted, false)")
    answered = known.join(states.select("id", "before_seq", *(F.col(c)["v"].alias(f"new_{c}") for c in VALUE_COLUMNS)), ["id", "before_seq"])
    return answered.join(employees, "id").select("request_id", "id", *(F.coalesce(f"new_{c}", c).alias(c) for c in VALUE_COLUMNS))


def lost_updates(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Values that a late request overwrote although a newer one had set them: ``id``, ``column_name``, ``kept_seq``, ``newest_seq``.

    The table holds what the highest seq set; the newest value is the one sent
    last (of several sent at once, the highest seq). Only ids that still have a
    row count, and only where the two values differ.
    """
    updates = changes.where((F.col("op") == UPDATE) & (status() == OK))
    pairs = []
    for c in VALUE_COLUMNS:
        kept = F.max(F.when(is_set(c), F.struct("seq", F.col(c).alias("v"))))
        newest = F.max(F.when(is_set(c), F.struct("requested_at", "seq", F.col(c).alias("v"))))
        stale = ~kept["v"].eqNullSafe(newest["v"])
        pairs.append(F.when(stale, F.struct(F.lit(c).alias("column_name"), kept["seq"].alias("kept_seq"), newest["seq"].alias("newest_seq"))))
    found = updates.groupBy("id").agg(F.array_compact(F.array(*pairs)).alias("stale")).where(F.size("stale") > 0)
    deleted = changes.where(F.col("op") == DELETE).select("id").distinct()
    present = found.join(employees.select("id").distinct(), "id", "left_semi").join(deleted, "id", "left_anti")
    return present.select("id", F.explode("stale").alias("s")).select("id", "s.*")


def _lost_updates_sql() -> str:
    found = " UNION ALL ".join(
        f"""
SELECT id, '{c}' AS column_name, max(seq) AS kept_seq, first(seq ORDER BY requested_at DESC, seq DESC) AS newest_seq
FROM changes WHERE op = 'update' AND id IS NOT NULL AND {set_sql(c)}
GROUP BY id HAVING first({c} ORDER BY seq DESC) <> first({c} ORDER BY requested_at DESC, seq DESC)"""
        for c in VALUE_COLUMNS
    )
    return f"""
SELECT * FROM ({found})
WHERE id IN (SELECT id FROM employees) AND id NOT IN (SELECT id FROM changes WHERE op = 'delete' AND id IS NOT NULL)
"""


# Reference answer in DuckDB SQL over views ``employees`` and ``changes``.
LOST_UPDATES_SQL = _lost_updates_sql()
