"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_drops_copies_leaks_and_insults_and_keeps_the_rest(spark, prose, scratch):
    passage = prose(500, 40)
    # Made-up documents: clean ones, near copies of the first two, one with a benchmark passage, insulting ones, one without text.
    clean = {i: prose(i, 120) for i in range(60)}
    copies = {100 + i: clean[i] + " end" for i in range(2)}
    leaks = {200: f"{prose(201, 60)} {passage} {prose(202, 60)}"}
    insults = {300 + i: f"{prose(300 + i, 50)} you stupid worthless idiot grumble{i % 5}" for i in range(40)}
    texts = clean | copies | leaks | insults | {400: None}
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in insults)) for i in texts if i != 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    expected = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], (insults, copies, leaks)):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        columns, kept = kept.columns, spark.read.parquet(f"{scratch}/{name}")
        expected -= set(gone)
        assert kept.columns == columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(expected), name

    sharded = corpus_pipeline.run(spark, scratch)
    rows = sharded.collect()
    assert "shard" in sharded.columns and rows
    assert {r.doc_id for r in rows} <= expected
    assert all(r.text == texts[r.doc_id] for r in rows)
