"""The table at earlier moments, against a replay of the log for each of them."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from helpers import GOLDEN_EMPLOYEES, assert_same_bag, changes_frame, employees_frame
from staffbook.operators import timeline
from staffbook.schema import CHANGE_SCHEMA, VALUE_COLUMNS

UTC = dt.timezone.utc


def made_up_log(seed, n=120):
    """Requests made up for this test: late, redelivered, empty and without id; some share an instant."""
    rng = random.Random(seed)
    rows, start = [], dt.datetime(2024, 1, 31, 22, tzinfo=UTC)
    for seq in range(1, n):
        row = dict.fromkeys(f.name for f in CHANGE_SCHEMA.fields)
        at = start + dt.timedelta(hours=seq * 17 - (rng.random() < 0.3) * rng.randrange(900))
        row.update(seq=seq * 3, op="delete" if rng.random() < 0.04 else "update", id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 9, 77, None]), requested_at=at)
        if row["op"] == "update":
            for c in rng.sample(VALUE_COLUMNS, rng.randrange(3)):
                row[c] = rng.choice([None, 0.0, 5.5, 7.0]) if c in ("salary", "years_of_experience") else rng.choice([None, "", " ", "Tech", "Banks"])
        rows += [tuple(row.values())] * (2 if rng.random() < 0.1 else 1)
    return rows


def replay(changes):
    """The employee rows after the given requests, one after the other; a delete removes its id for good."""
    rows = [list(r) for r in GOLDEN_EMPLOYEES]
    gone = {c[2] for c in changes if c[1] == "delete"}
    for change in sorted(set(changes), key=lambda c: c[0]):
        if change[1] == "update" and change[2] is not None:
            for row in rows:
                if row[0] == change[2]:
                    row[1:] = [old if new is None or new == "" else new for old, new in zip(row[1:], change[3:11])]
    return [tuple(r) for r in rows if r[0] not in gone]


@pytest.fixture(params=[1, 2, 3])
def log(request):
    return made_up_log(request.param)


def test_workforce_by_month(spark, log):
    expected = []
    for year, month in sorted({(c[11].year, c[11].month) for c in log}):
        end = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        groups = defaultdict(list)
        for row in replay([c for c in log if c[11] < end]):
            groups[row[6]].append(row[7])
        for industry, salaries in groups.items():
            paid = [s for s in salaries if s is not None]
            expected.append((dt.date(year, month, 1), industry, len(salaries), sum(paid) / len(paid) if paid else None))
    got = timeline.workforce_by_month(employees_frame(spark), changes_frame(spark, log))
    assert_same_bag([tuple(r) for r in got.collect()], expected)


def test_audit_lookups(spark, log):
    rng = random.Random(len(log))
    times = [c[11] + dt.timedelta(seconds=rng.choice([-1, 0, 1])) for c in rng.sample(log, 40)]
    times += [dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)]
    asked = [(i, rng.choice([1, 2, 3, 9, 77, 1000]), t) for i, t in enumerate(times)]
    expected = []
    for request, id_, at in asked:
        later = [c[0] for c in log if c[11] > at]
        seen = replay([c for c in log if not later or c[0] < min(later)])
        expected += [(request, *row) for row in seen if row[0] == id_]
    lookups = spark.createDataFrame(asked, "request_id long, employee_id long, requested_at timestamp")
    got = timeline.audit_lookups(employees_frame(spark), changes_frame(spark, log), lookups, seq_block=50)
    assert_same_bag([tuple(r) for r in got.collect()], expected)


def test_lost_updates(spark, log):
    present, expected = {r[0] for r in replay(log)}, []
    for id_ in present:
        for place, column in enumerate(VALUE_COLUMNS, 3):
            setting = [c for c in log if c[2] == id_ and c[1] == "update" and c[place] not in (None, "")]
            if setting:
                kept, newest = max(setting, key=lambda c: c[0]), max(setting, key=lambda c: (c[11], c[0]))
                if kept[place] != newest[place]:
                    expected.append((id_, column, kept[0], newest[0]))
    got = timeline.lost_updates(employees_frame(spark), changes_frame(spark, log))
    assert_same_bag([tuple(r) for r in got.collect()], expected)


def test_no_requests(spark):
    none = changes_frame(spark, [])
    assert timeline.workforce_by_month(employees_frame(spark), none).collect() == []
    assert timeline.lost_updates(employees_frame(spark), none).collect() == []
    lookups = spark.createDataFrame([(1, 9, dt.datetime(2024, 1, 1))], "request_id long, employee_id long, requested_at timestamp")
    assert timeline.audit_lookups(employees_frame(spark), none, lookups).count() == 2
