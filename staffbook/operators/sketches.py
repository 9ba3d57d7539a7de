"""Heavy hitters in one bounded-memory pass: the largest industries, estimated.

Spark's frequent-items sketch keeps a bounded number of counters in each task
and merges them; only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.operators.reports import rank_groups

#: The most counters that the sketch accepts.
_MOST_COUNTERS = 1_000_000


def approx_top_industries(df: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """``(rank, industry, headcount)``: the k largest industries, counts estimated.

    Each estimate is within ``error * N`` of the true count, so any industry
    clearly inside (or outside) the top k by more than ``2 * error * N`` is
    placed correctly. NULL is an industry of its own.
    """
    if not 10 / _MOST_COUNTERS <= error < 1:
        raise ValueError(f"error must be at least {10 / _MOST_COUNTERS} and below 1")
    counters = max(k, math.ceil(10 / error))
    top = df.agg(F.expr(f"approx_top_k(industry, {int(k)}, {counters})").alias("top")).select(F.inline("top"))
    found = top.select(F.col("item").alias("industry"), F.col("count").alias("headcount"))
    return rank_groups(found, "industry", k)
