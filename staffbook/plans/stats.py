"""Exact order statistics computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.plans.numbering import number_in_order


def lower_median(df: DataFrame, column: str) -> int | float | None:
    """The lower median of the distinct non-NULL values of ``column``.

    With n distinct values, the value at 1-based place ceil(n / 2). The values
    are numbered by a parallel sort instead of being gathered in one task.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    numbered = number_in_order(values, [F.col(column)])
    n = numbered.agg(F.max("position")).first()[0]
    if n is None:
        return None
    return numbered.where(F.col("position") == F.lit((n + 1) // 2)).first()[column]
