"""Archives by round trip, vector search by brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from staffbook.llm import vector_search, warc


def test_archived_pages_come_back(spark):
    # Made-up pages: two large ones alike, two small ones alike, an empty and a missing one.
    pages = {1: "é" * 600, 2: "é" * 600, 3: "small", 4: "small", 5: "", 6: None}
    frame = spark.createDataFrame([(i, None if i == 4 else f"http://x.example/{i} \n", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_report(frame).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to} == {1: ("revisit", 2)}
    assert warc.archive_report(frame.limit(0)).count() == 0


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(0, 300)]
    rows += [(300 + i, rows[50][1]) for i in range(100)] + [(900, None), (950, [float("nan")] * 8), (1000, [1.0, None]), (1050, [0.5, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.nearest_embeddings(frame).collect()} == expected
    assert vector_search.nearest_embeddings(frame.where(F.lit(False))).count() == 0
