"""Per-row history equals replaying the valid requests one at a time."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import GOLDEN_EMPLOYEES, changes_frame, employees_frame
from staffbook.operators import history
from staffbook.schema import CHANGE_SCHEMA, EMPLOYEE_SCHEMA, VALUE_COLUMNS
from test_properties import employee, request, to_log


def replay_versions(rows, log):
    """Brute force: after each valid change of an id, one version per row with that id."""
    table = [list(r) for r in rows]
    out = []
    seen = set()
    gone = set()
    for req in sorted(log, key=lambda r: r[0]):
        seq, op, id_ = req[0], req[1], req[2]
        if seq in seen:
            continue
        seen.add(seq)
        values = dict(zip(VALUE_COLUMNS, req[3:11]))
        blank = {c: v is None or v == "" for c, v in values.items()}
        if id_ is None or (op == "update" and all(blank.values())) or id_ in gone:
            continue
        targets = [r for r in table if r[0] == id_]
        if op == "update":
            for r in targets:
                for i, c in enumerate(VALUE_COLUMNS, start=1):
                    if not blank[c]:
                        r[i] = values[c]
        for r in targets:
            out.append((id_, seq, op, op == "delete", *r[1:]))
        if op == "delete":
            gone.add(id_)
            table = [r for r in table if r[0] != id_]
    return out


def versions(df):
    return Counter((r.id, r.seq, r.op, r.deleted, *[r[c] for c in VALUE_COLUMNS]) for r in df.collect())


def test_golden_history(spark):
    log = [tuple(r) for r in changes_frame(spark).collect()]
    got = versions(history.employee_versions(employees_frame(spark), changes_frame(spark), seq_block=2))
    assert got == Counter(replay_versions(GOLDEN_EMPLOYEES, log))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(employee, min_size=1, max_size=10), requests=st.lists(request, max_size=14),
       block=st.sampled_from([1, 3, 1 << 16]))
def test_history_equals_replay(spark, rows, requests, block):
    log = to_log(requests)
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    got = versions(history.employee_versions(emp, spark.createDataFrame(log, CHANGE_SCHEMA), seq_block=block))
    assert got == Counter(replay_versions(rows, log))
