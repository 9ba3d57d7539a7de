"""Streaming jobs: same answers as the batch jobs, across stops and restarts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_CHANGES, change, changes_frame, employees_frame
from staffbook.operators import browse, changes, reports
from staffbook.schema import CHANGE_SCHEMA
from staffbook.sources import json_feed
from staffbook.streaming import changes as sc
from staffbook.streaming import feeds

# Later requests arrive first, a delete precedes later-seq updates, and seq 8
# is redelivered in a later wave.
WAVES = [
    GOLDEN_CHANGES[6:],
    GOLDEN_CHANGES[:3] + [change(8, "update", 9, salary=1.0), change(10, "update", 5, industry="Tech")],
    GOLDEN_CHANGES[3:6] + [change(8, "update", 9, salary=1.0)],
]
ALL = [r for wave in WAVES for r in wave]


def land(spark, landing, rows, wave):
    spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{landing}/wave={wave}")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_maintained_table_and_live_reports_survive_restarts(spark, scratch):
    employees = employees_frame(spark)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(WAVES):
        land(spark, landing, rows, i)
        stream = sc.read_change_stream(spark, landing, files_per_batch=1)
        sc.start_maintained_table(employees, stream, out, ckpt, merge_every=1, buckets=3).awaitTermination()
        # Readable between runs, and a rerun with nothing new changes nothing.
        assert sc.read_maintained(spark, out).count() > 0
    log = changes_frame(spark, ALL)
    expected = changes.apply_changes(employees, log)
    assert bag(sc.read_maintained(spark, out)) == bag(expected)
    totals = sc.read_maintained(spark, out, "industry_totals")
    assert bag(sc.live_headcount(totals)) == bag(reports.headcount_by_industry(expected))
    got = {r.industry: r.avg_salary for r in sc.live_avg_salary(totals).collect()}
    want = {r.industry: r.avg_salary for r in reports.avg_salary_by_industry(expected).collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-6 for k in want)
    quarantine = spark.read.parquet(f"{out}/quarantine").select("seq", "reason").distinct()
    assert {(r.seq, r.reason) for r in quarantine.collect()} == {(4, "missing_id"), (5, "empty_patch")}


def test_pending_patches_read_like_merged_ones(spark, scratch):
    employees = employees_frame(spark)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(WAVES):
        land(spark, landing, rows, i)
        stream = sc.read_change_stream(spark, landing, files_per_batch=1)
        sc.start_maintained_table(employees, stream, out, ckpt, merge_every=100).awaitTermination()
    expected = changes.apply_changes(employees, changes_frame(spark, ALL))
    assert bag(sc.read_maintained(spark, out)) == bag(expected)


def test_live_reports_hold_for_any_salary(spark, scratch):
    # Made-up extreme salaries.
    rows = [(1, "Tiny", 1e-12), (2, "Huge", 5.0), (3, "Odd", 1.0), (4, "Huge", None), (5, "Tiny", 3e-12)]
    employees = employees_frame(spark, [(i, None, None, None, None, None, ind, pay, None) for i, ind, pay in rows])
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    land(spark, landing, [change(1, "update", 2, salary=1e30), change(2, "update", 3, salary=float("nan"))], 0)
    for merge_every in (1, 5):
        stream = sc.read_change_stream(spark, landing)
        sc.start_maintained_table(employees, stream, f"{out}{merge_every}", f"{ckpt}{merge_every}", merge_every=merge_every).awaitTermination()
        totals = sc.read_maintained(spark, f"{out}{merge_every}", "industry_totals")
        assert bag(sc.live_headcount(totals)) == Counter({("Tiny", 2): 1, ("Huge", 2): 1, ("Odd", 1): 1})
        average = {r.industry: r.avg_salary for r in sc.live_avg_salary(totals).collect()}
        assert average["Huge"] == 1e30 and math.isclose(average["Tiny"], 2e-12) and math.isnan(average["Odd"])


@pytest.mark.parametrize("merge_every", [1, 2])
def test_a_batch_that_fails_before_its_commit_is_run_again(spark, scratch, monkeypatch, merge_every):
    employees = employees_frame(spark)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def run():
        stream = sc.read_change_stream(spark, landing)
        sc.start_maintained_table(employees, stream, out, ckpt, merge_every=merge_every).awaitTermination()

    land(spark, landing, WAVES[0], 0)
    run()
    before = bag(sc.read_maintained(spark, out))
    land(spark, landing, WAVES[1] + WAVES[2], 1)

    def fail(*_):
        raise RuntimeError("stopped after writing, before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(sc.CommitLog, "commit", fail)
        with pytest.raises(Exception, match="before the commit"):
            run()
    assert bag(sc.read_maintained(spark, out)) == before
    run()
    assert bag(sc.read_maintained(spark, out)) == bag(changes.apply_changes(employees, changes_frame(spark, ALL)))


def test_validation_stream_has_one_row_per_seq(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(WAVES):
        land(spark, landing, rows, i)
        sc.start_validation(sc.read_change_stream(spark, landing), out, ckpt).awaitTermination()
    got = spark.read.parquet(f"{out}/validated").select("seq", "op", "id", "status")
    assert bag(got) == bag(changes.validate_changes(changes_frame(spark, ALL)))


def test_lookup_stream_answers_each_request_once(spark, scratch):
    employees = employees_frame(spark)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    asked = [(1, 9, None), (2, 99, None), (3, 1, None), (4, 9, None)]
    schema = "request_id long, employee_id long, requested_at timestamp"
    for i, part in enumerate((asked[:2], asked[2:])):
        spark.createDataFrame(part, schema).write.parquet(f"{landing}/wave={i}")
        feeds.start_lookup_answers(spark, employees, landing, out, ckpt).awaitTermination()
        feeds.start_lookup_answers(spark, employees, landing, out, ckpt).awaitTermination()
    expected = browse.lookup_requests(employees, spark.createDataFrame(asked, schema))
    assert bag(spark.read.parquet(out).drop("batch")) == bag(expected)


def test_json_ingest_loads_each_file_once(spark, scratch):
    # Made-up feed lines, one of them truncated.
    feed = spark.createDataFrame(
        [("a.json", 1, '{"id": 1, "salary": 5}'), ("a.json", 2, '{"id": 2, "salary": "x"} \n'),
         ("b.json", 1, '{"id": 3'), ("b.json", 2, '{"id": 1, "salary": 5}')],
        "file_name string, line_no long, body string",
    )
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for name in ("a.json", "b.json"):
        (feed.where(F.col("file_name") == name).orderBy("line_no").select("file_name", "body")
         .coalesce(1).write.mode("append").partitionBy("file_name").text(landing))
        feeds.start_json_ingest(spark, landing, out, ckpt).awaitTermination()
        feeds.start_json_ingest(spark, landing, out, ckpt).awaitTermination()
    loaded, rejected = json_feed.load_lines(feed)
    assert bag(spark.read.parquet(f"{out}/employees").drop("batch")) == bag(loaded)
    got = spark.read.parquet(f"{out}/rejected").select("file_name", "line_no", "reason")
    # The second body ends in a line break, so a blank third line lands and is set aside too.
    assert bag(got) == Counter({("a.json", 2, "bad_value"): 1, ("a.json", 3, "malformed"): 1, ("b.json", 1, "malformed"): 1})
