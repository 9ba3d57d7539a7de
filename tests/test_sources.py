"""Sources and sinks: JSON lines and arrays, safe replacement, JDBC, exports."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_EMPLOYEES, employees_frame
from staffbook.schema import EMPLOYEE_COLUMNS
from staffbook.sources import json_feed, sinks
from staffbook.sources.tables import scan_table

# Made-up feed lines, including ones that must be refused.
FEED = [
    ("a.json", 1, '{"id": 1, "first_name": "Ada", "salary": 52000.5, "years_of_experience": 3}'),
    ("a.json", 2, '  {"years_of_experience": "7", "id": "2", "salary": "1e3", "phone": "x"} \n'),
    ("a.json", 3, '{"id": 3, "first_name": "Gal\\u0142", "salary": null}'),
    ("a.json", 4, '{"id": 4, "salary": "52,000"}'),
    ("a.json", 5, '{"id": 3.5}'),
    ("a.json", 6, '{"id": true}'),
    ("a.json", 7, '{"first_name": "No Id"}'),
    ("a.json", 8, '{"id": null, "salary": 1}'),
    ("a.json", 9, '{"id": 9, "first_name": "Cut'),
    ("a.json", 10, '[{"id": 10}]'),
    ("a.json", 11, '{"id": 11} trailing'),
    ("a.json", 12, '{"id": 12, "years_of_experience": "ten"}'),
    ("a.json", 13, '{"id": "12ab"}'),
    ("a.json", 14, '{"id": ""}'),
    ("a.json", 15, '{"id": 1}],[{"id": 2}'),
    ("a.json", 16, '{"id": "12\\n"}'),
    ("b.json", 1, '{"id": -5, "gender": " Male ", "salary": 0}'),
]


def test_feed_lines_loaded_or_quarantined(spark):
    feed = spark.createDataFrame(FEED, "file_name string, line_no long, body string")
    loaded, rejected = json_feed.load_lines(feed)
    got = {r.id: r for r in loaded.collect()}
    assert sorted(got) == [-5, 1, 2, 3]
    assert got[2].salary == 1000.0 and got[2].years_of_experience == 7.0
    assert got[3].first_name == "Galł" and got[3].salary is None
    assert got[-5].gender == " Male " and got[-5].salary == 0.0
    reasons = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {
        ("a.json", 4): "bad_value", ("a.json", 5): "bad_value", ("a.json", 6): "bad_value",
        ("a.json", 7): "missing_id", ("a.json", 8): "missing_id", ("a.json", 9): "malformed",
        ("a.json", 10): "malformed", ("a.json", 11): "malformed", ("a.json", 12): "bad_value",
        ("a.json", 13): "bad_value", ("a.json", 14): "bad_value",
        ("a.json", 15): "malformed", ("a.json", 16): "bad_value",
    }


def test_array_documents(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.json"), "w") as f:
        f.write('[\n{"id": 1, "first_name": "Ada"},\n{"id": "x"},\n{"id": 2, "salary": "5.5"}\n]')
    loaded, rejected = json_feed.load_array_documents(spark, folder)
    assert sorted((r.id, r.salary) for r in loaded.collect()) == [(1, None), (2, 5.5)]
    assert [r.reason for r in rejected.collect()] == ["bad_value"]


def test_bad_array_elements_are_set_aside_alone(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    # Made-up documents: one with elements that are no records, an empty one, and one that is no array.
    for name, text in (("a", '[{"id":1},5,null,{"id":2}]'), ("b", "[]"), ("c", '[{"id":3}')):
        with open(os.path.join(folder, f"{name}.json"), "w") as f:
            f.write(text)
    loaded, rejected = json_feed.load_array_documents(spark, folder)
    assert sorted(r.id for r in loaded.collect()) == [1, 2]
    assert sorted((r.reason, r.record) for r in rejected.collect()) == [
        ("malformed", "5"), ("malformed", '[{"id":3}'), ("malformed", "null"),
    ]


def test_json_lines_files_keep_file_and_line(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Made-up feed file: one good line, a blank line, a truncated line.
    with open(os.path.join(folder, "feed.json"), "w") as f:
        f.write('{"id": 1, "salary": "5"}\n\n{"id": 2, "first_name": "Cu\n')
    loaded, rejected = json_feed.load_json(spark, folder)
    assert [(r.id, r.salary) for r in loaded.collect()] == [(1, 5.0)]
    assert sorted((r.file_name, r.line_no, r.reason, r.body) for r in rejected.collect()) == [
        ("feed.json", 2, "malformed", ""),
        ("feed.json", 3, "malformed", '{"id": 2, "first_name": "Cu'),
    ]


def test_line_numbers_across_many_splits(spark, scratch):
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    # Made-up lines; every fifth id is not a number, so it is quarantined.
    bodies = [f'{{"id": {"x" if i % 5 == 0 else i}, "first_name": "n{i}"}}' for i in range(1, 401)]
    with open(os.path.join(folder, "big.json"), "w") as f:
        f.write("\n".join(bodies) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = spark.read.text(folder).select("value", "_metadata")
        assert lines.rdd.getNumPartitions() > 5
        numbered = json_feed.file_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, r.body) for r in numbered) == list(enumerate(bodies, start=1))
    loaded, rejected = json_feed.load_json(spark, folder)
    assert sorted(r.line_no for r in rejected.collect()) == list(range(5, 401, 5))
    assert loaded.count() == 320


def test_replace_table_guards(spark, scratch):
    source = os.path.join(scratch, "source")
    employees_frame(spark).write.parquet(source)
    df = spark.read.parquet(source)
    with pytest.raises(ValueError):
        sinks.replace_table(df, source, overwrite=True)
    with pytest.raises(ValueError):
        sinks.replace_table(df, scratch, overwrite=True)
    target = os.path.join(scratch, "target")
    spark.createDataFrame([(1,)], "x int").write.parquet(target)
    with pytest.raises(ValueError):
        sinks.replace_table(df, target)
    back = sinks.replace_table(df, target, overwrite=True)
    assert back.columns == list(EMPLOYEE_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(GOLDEN_EMPLOYEES)
    assert spark.read.parquet(source).count() == len(GOLDEN_EMPLOYEES)


def test_replace_table_sees_through_other_spellings_of_the_source(spark, scratch):
    source = os.path.join(scratch, "the source")
    employees_frame(spark).write.parquet(source)
    df = spark.read.parquet(source)
    spellings = [f"file://{source}", f"{scratch}/x/../the source", os.path.relpath(source), f"{os.path.relpath(scratch)}/", f"file:{scratch}"]
    for target in spellings:
        with pytest.raises(ValueError, match="holds input file"):
            sinks.replace_table(df, target, overwrite=True)
    assert spark.read.parquet(source).count() == len(GOLDEN_EMPLOYEES)


def test_replace_a_database_table(spark):
    url = f"jdbc:derby:memory:r{uuid.uuid4().hex};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    spark.createDataFrame([(1,)], "x int").write.format("jdbc").options(
        url=url, dbtable="EMPLOYEES", driver=driver).save()
    with pytest.raises(Exception):
        sinks.replace_table(employees_frame(spark), "EMPLOYEES", format="jdbc", url=url, driver=driver)
    back = sinks.replace_table(employees_frame(spark), "EMPLOYEES", overwrite=True, format="jdbc",
                               url=url, driver=driver)
    assert Counter(tuple(r) for r in back.collect()) == Counter(GOLDEN_EMPLOYEES)


def test_exported_records_keep_nulls(spark, scratch):
    import json

    out = sinks.export_records(employees_frame(spark), os.path.join(scratch, "export"))
    records = [json.loads(r.record) for r in out.collect()]
    assert len(records) == len(GOLDEN_EMPLOYEES)
    assert all(list(r) == list(EMPLOYEE_COLUMNS) for r in records)
    assert any(r["email"] is None for r in records)


def test_scan_a_catalog_table_and_a_path(spark, scratch):
    name = f"staff_{uuid.uuid4().hex}"
    employees_frame(spark).withColumn("source", F.lit("old")).write.option("path", f"{scratch}/t").saveAsTable(name)
    for source in (name, f"{scratch}/t"):
        table = scan_table(spark, source)
        assert table.columns == [*EMPLOYEE_COLUMNS, "source"]
        assert Counter(tuple(r)[:9] for r in table.collect()) == Counter(GOLDEN_EMPLOYEES)
