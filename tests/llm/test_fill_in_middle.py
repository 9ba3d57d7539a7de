"""Rearranged documents: exact round trips, and the draws that decide the cuts."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffbook.llm import fill_in_middle as fim

TEXTS = st.text(alphabet="ab <>PSM\n\t é", max_size=40)
SCHEMA = "doc_id long, text string, output string, n string"


@given(TEXTS, st.tuples(st.integers(0, 2**32), st.integers(0, 2**32)), st.sampled_from(["psm", "spm", "plain"]))
def test_round_trip(text, cuts, form):
    units, form, prefix, middle, output, digest = fim._rearranged(text, cuts, form)
    assert units == len(re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text))
    assert digest == hashlib.sha256(output.encode()).hexdigest()
    if form == "plain":
        assert (output, prefix, middle) == (text, None, None)
        return
    assert fim.text_of(fim.recover(output, form)) == text
    start, rest = text[:prefix], text[prefix + middle :]
    inner = text[prefix : prefix + middle]
    assert output == (f"<P>{start}<S>{rest}<M>{inner}" if form == "psm" else f"<S>{rest}<P>{start}<M>{inner}")


def test_documents(spark, prose):
    texts = [prose(i) for i in range(60)] + ["", None, "a <M> b", " \n ", prose(1, 5000), prose(0), prose(0)]
    rows = [(i, t, "other", None) for i, t in enumerate(texts)] + [(None, prose(3), None, None), (4, prose(5), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fim.rearrange(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(i), t or "") for i, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    by_id = {r.doc_id: r for r in found if r.doc_id != 4}
    assert all(by_id[i].form == "plain" for i in (60, 61, 62))
    for i, row in by_id.items():
        draws = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(draws[8 * k : 8 * k + 8], 16) for k in range(4))
        if row.form != "plain":
            assert h3 % 100 < 50 and row.form == ("spm" if h4 % 100 < 80 else "psm")
            units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", row.back)
            assert row.prefix_chars == len("".join(units[: min(h1 % (row.n + 1), h2 % (row.n + 1))]))


def test_report_and_no_documents(spark, prose):
    docs = spark.createDataFrame([(i, prose(i), None, None) for i in range(9)], SCHEMA)
    for row in fim.rearrangement_report(docs).collect():
        assert row.restored_sha256 == hashlib.sha256(prose(row.doc_id).encode()).hexdigest()
    assert fim.rearrange(docs.limit(0)).collect() == []
