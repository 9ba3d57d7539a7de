"""One spelling for values that differ only by case or surrounding white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bare(value: Column) -> Column:
    """The value in lower case, without Unicode white space at its ends."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""))


def spellings(df: DataFrame, column: str) -> DataFrame:
    """``value`` and ``spelling`` for each value that is not its own best spelling.

    The best is the one that most rows have among those alike; on a tie, the
    first by code point.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    alike = counts.withColumn("bare", bare(F.col("value")))
    best = alike.groupBy("bare").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("spelling"))
    return alike.join(best, "bare").where("value <> spelling").select("value", "spelling")


def unify_groups(df: DataFrame, columns: Sequence[str] = ("gender", "industry")) -> DataFrame:
    """Replace each value of ``columns`` by the most usual spelling of those alike; NULL stays NULL."""
    for column in columns:
        known = spellings(df, column).withColumnsRenamed({"value": "_value", "spelling": "_spelling"})
        joined = df.join(known, F.col(column) == F.col("_value"), "left")
        df = joined.withColumn(column, F.coalesce("_spelling", column)).select(*df.columns)
    return df
