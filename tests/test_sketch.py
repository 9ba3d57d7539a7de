"""The bounded-memory top industries keep their error bound on the tables."""

from __future__ import annotations

import os

import pytest

from staffbook import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimates_within_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {r.industry: r.headcount for r in jobs.headcount_by_industry(spark, folder).collect()}
    n, error = sum(exact.values()), 0.001
    got = jobs.approx_top_industries(spark, folder).collect()
    assert sorted(r.rank for r in got) == list(range(1, min(10, len(exact)) + 1))
    assert all(exact[r.industry] - error * n <= r.headcount <= exact[r.industry] for r in got)
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    chosen = {r.industry for r in got}
    assert {k for k, v in exact.items() if v > tenth + 2 * error * n} <= chosen
    assert not {k for k, v in exact.items() if v < tenth - 2 * error * n} & chosen
