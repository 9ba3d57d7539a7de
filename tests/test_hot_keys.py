"""One id, one industry and one redelivered request each hold a third of the rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from helpers import change
from staffbook.operators import changes, history, reports, timeline
from staffbook.plans import listing
from staffbook.schema import CHANGE_SCHEMA, EMPLOYEE_SCHEMA
from test_history import replay_versions
from test_properties import apply_one_by_one


def hot_tables(spark):
    # Made-up rows: industry "Hot" holds a third of the employees, id 1 is
    # shared by several rows, and id 1 receives a third of all requests.
    employees = [(i % 7 + 1, f"n{i}", None, None, "F" if i % 2 else None, None,
                  "Hot" if i % 3 == 0 else f"ind{i % 5}", float(i * 10), float(i % 4)) for i in range(60)]
    log = []
    for seq in range(1, 91):
        if seq % 3 == 0:
            log.append(change(seq, "update", 1, industry=f"Moved{seq % 4}", salary=float(seq)))
        elif seq % 11 == 0:
            log.append(change(seq, "delete", seq % 7 + 1))
        else:
            log.append(change(seq, "update", seq % 7 + 2, first_name=f"f{seq}"))
    log += [log[5]] * 45  # one request redelivered many times
    return employees, log


def test_hot_keys_apply_and_history(spark):
    rows, log = hot_tables(spark)
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA).repartition(4)
    chg = spark.createDataFrame(log, CHANGE_SCHEMA).repartition(4)
    assert Counter(tuple(r) for r in changes.apply_changes(emp, chg).collect()) == Counter(
        apply_one_by_one(rows, log))
    got = history.employee_versions(emp, chg, seq_block=8).collect()
    assert Counter((r.id, r.seq, r.op, r.deleted, r.first_name, r.last_name, r.email, r.gender,
                    r.date_of_birth, r.industry, r.salary, r.years_of_experience) for r in got) == Counter(
        replay_versions(rows, log))
    assert len({r[0] for r in changes.validate_changes(chg).collect()}) == changes.validate_changes(chg).count()


def test_hot_industry_reports_and_listing(spark):
    rows, _ = hot_tables(spark)
    emp = spark.createDataFrame(rows, EMPLOYEE_SCHEMA).repartition(4)
    counts = {r.industry: r.headcount for r in reports.headcount_by_industry(emp).collect()}
    assert counts["Hot"] == 20 and sum(counts.values()) == 60
    requests = spark.createDataFrame(
        [(1, "salary", "Hot", None, None), (2, "salary", "Hot", "3", "last"), (3, "first_name", None, "7", "2")],
        "request_id long, sort_by string, industry string, page_size string, page string",
    )
    served = listing.serve_list_requests(emp, requests).collect()
    hot = sorted((r.position, r.salary) for r in served if r.request_id == 1)
    assert [p for p, _ in hot] == list(range(1, 21))
    assert [s for _, s in hot] == sorted(float(i * 10) for i in range(60) if i % 3 == 0)
    assert sorted(r.position for r in served if r.request_id == 2) == [19, 20]
    assert sorted(r.position for r in served if r.request_id == 3) == list(range(8, 15))


def exchanges_below_windows(df):
    """For each window over blocks of an id: how its rows were dealt out."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(lines) if re.search(r"\bWindow \[.*\], \[id#\d+L, block#\d+L\]", line)]
    assert windows
    return [next(line for line in lines[i:] if "Exchange hashpartitioning" in line) for i in windows]


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


BY_BLOCK = r"hashpartitioning\(id#\d+L, block#\d+L"


def test_history_deals_requests_out_by_block(spark, large_tables):
    rows, log = hot_tables(spark)
    versions = history.employee_versions(spark.createDataFrame(rows, EMPLOYEE_SCHEMA), spark.createDataFrame(log, CHANGE_SCHEMA))
    assert all(re.search(BY_BLOCK, x) for x in exchanges_below_windows(versions))


def test_lookup_audit_deals_requests_out_by_block(spark, large_tables):
    rows, log = hot_tables(spark)
    lookups = spark.createDataFrame([(1, 1, log[40][-1])], "request_id long, employee_id long, requested_at timestamp")
    seen = timeline.audit_lookups(spark.createDataFrame(rows, EMPLOYEE_SCHEMA), spark.createDataFrame(log, CHANGE_SCHEMA), lookups)
    assert all(re.search(BY_BLOCK, x) for x in exchanges_below_windows(seen))
