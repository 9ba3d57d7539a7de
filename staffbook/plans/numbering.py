"""Dense 1-based positions in a global sort order, computed in parallel.

A window ``row_number()`` without a partition key moves every row into one
task. Instead the rows are range-partitioned and sorted by Spark, each row is
tagged with its partition and its index inside it, and a small table of
per-partition counts (one row per partition and group) gives each partition
its starting offset. The tagged rows are written once to the shared folder,
so both passes see the same tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.workspace import materialize

_PART = "_np_part"
_ROW = "_np_row"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_np_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_np_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_np_r_{k}" for k in keys])


def number_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "position",
    materialized: bool = True,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group, in ``order``.

    ``groups`` may hold NULL; a NULL group is one group. Rows that tie on the
    whole order are interchangeable, so any order among them is correct.
    Returns the rows with the position column added; no row is dropped.
    """
    group_cols = [F.col(g) for g in groups]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (
        df.orderBy(*[g.asc_nulls_first() for g in group_cols], *order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    if materialized:
        tagged = materialize(tagged, "numbering")
    stats = tagged.groupBy(_PART, *groups).agg(
        F.min(_ROW).alias("_np_first"), F.count(F.lit(1)).alias("_np_n")
    )
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_np_before", F.coalesce(F.sum("_np_n").over(before), F.lit(0)))
    # At most a row for each partition and each group: small, so the numbered rows stay where they are.
    numbered = _null_safe_join(tagged, F.broadcast(stats.drop("_np_n")), [_PART, *groups])
    return numbered.withColumn(
        name, (F.col("_np_before") + (F.col(_ROW) - F.col("_np_first")) + F.lit(1)).cast("long")
    ).drop(_PART, _ROW, "_np_first", "_np_before")
