"""Incremental maintenance: catching up from a stored seq equals the whole log."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import changes_frame, employees_frame
from staffbook.operators import changes
from staffbook.plans import incremental
from staffbook.plans.stats import lower_median


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_catch_up_equals_whole_log(spark, scratch):
    root = os.path.join(scratch, "maintained")
    employees, log = employees_frame(spark), changes_frame(spark)
    start = lower_median(log, "seq")
    assert start == 5  # distinct seqs 1..9: the lower median is the 5th
    incremental.start_table(spark, root, changes.apply_changes_through_seq(employees, log, start), start)
    first = incremental.current_version(spark, root)
    caught_up = incremental.apply_new_changes(spark, root, log)
    assert bag(caught_up) == bag(changes.apply_changes(employees, log))
    # The earlier version stays readable, and the new one records the newest seq.
    assert spark.read.parquet(first[1]).count() > 0
    assert incremental.current_version(spark, root)[0] == 9
    # Nothing newer: the table and its version are unchanged.
    again = incremental.apply_new_changes(spark, root, log)
    assert bag(again) == bag(caught_up)
    assert incremental.current_version(spark, root)[0] == 9


def test_starting_twice_is_refused(spark, scratch):
    root = os.path.join(scratch, "maintained")
    employees = employees_frame(spark)
    incremental.start_table(spark, root, employees, 0)
    with pytest.raises(ValueError):
        incremental.start_table(spark, root, employees, 0)


def test_lower_median_of_distinct_values(spark):
    df = spark.createDataFrame([(v,) for v in [4, 1, 1, 3, 2, None, 2]], "v long")
    assert lower_median(df, "v") == 2
    assert lower_median(df.where(F.col("v") > 1), "v") == 3
    assert lower_median(df.where(F.col("v") > 10), "v") is None
