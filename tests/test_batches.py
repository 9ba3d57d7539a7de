"""Batch changes, replacements, ages and lookups per day, against plain Python over the same rows."""

import datetime as dt
from collections import Counter

from helpers import GOLDEN_CHANGES, GOLDEN_EMPLOYEES, assert_same_bag, changes_frame, employees_frame
from staffbook.operators import changes, lookups, replacement, reports
from test_timeline import made_up_log, replay


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_updates_and_deletes_alone(spark):
    for log in (GOLDEN_CHANGES, made_up_log(11), []):
        frame = changes_frame(spark, log)
        updated = replay([c for c in log if c[1] == "update"])
        assert_same_bag(rows(changes.update_employees_batch(employees_frame(spark), frame)), updated)
        gone = {c[2] for c in log if c[1] == "delete"}
        kept = [r for r in GOLDEN_EMPLOYEES if r[0] not in gone]
        assert_same_bag(rows(changes.delete_employees_batch(employees_frame(spark), frame)), kept)


def test_folded_and_rejected(spark):
    log = made_up_log(12)
    patches, refused = {}, set()
    for c in sorted(set(log), key=lambda c: c[0]):
        values = [None if v == "" else v for v in c[3:11]]
        if c[2] is None:
            refused.add((*c[:11], "missing_id"))
        elif c[1] == "update" and values == [None] * 8:
            refused.add((*c[:11], "empty_patch"))
        elif c[1] == "update":
            old = patches.get(c[2], [None] * 8)
            patches[c[2]] = [o if v is None else v for o, v in zip(old, values)]
    assert_same_bag(rows(changes.fold_changes(changes_frame(spark, log))), [(i, *v) for i, v in patches.items()])
    got = changes.rejected_changes(changes_frame(spark, log)).drop("requested_at")
    assert_same_bag(rows(got), list(refused))


def test_employee_ages(spark):
    as_of = dt.date(2024, 5, 6)
    ages = {r.id: r.age for r in reports.employee_ages(employees_frame(spark), as_of).collect()}
    for row in GOLDEN_EMPLOYEES:
        if row[0] in (2, 3, 4, 8):
            born = dt.datetime.strptime(row[5], "%d/%m/%Y").date()
            assert ages[row[0]] == (as_of - born).days / 365
    assert ages[5] is ages[6] is ages[7] is None


def test_lookups_by_day(spark):
    utc = dt.timezone.utc
    asked = [(1, 9, dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=utc)), (2, 77, dt.datetime(2024, 2, 29, tzinfo=utc)), (3, 1, dt.datetime(2024, 3, 1, tzinfo=utc))]
    frame = spark.createDataFrame(asked, "request_id long, employee_id long, requested_at timestamp")
    assert sorted(rows(lookups.lookups_by_day(employees_frame(spark), frame))) == [(dt.date(2024, 2, 29), 2, 0.5), (dt.date(2024, 3, 1), 1, 0.0)]


def test_merge_a_feed(spark):
    feed = [(9, "New", *GOLDEN_EMPLOYEES[0][2:]), (50, "Next", *[None] * 7)]
    got = rows(replacement.merge_feed(employees_frame(spark), employees_frame(spark, feed)))
    assert Counter(got) == Counter([r for r in GOLDEN_EMPLOYEES if r[0] != 9] + feed)
