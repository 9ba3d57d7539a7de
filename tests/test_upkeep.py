"""Erasing deleted employees, unifying spellings, and loading a feed without a schema."""

import json
from collections import Counter

import pytest

from helpers import GOLDEN_CHANGES, GOLDEN_EMPLOYEES, changes_frame, employees_frame
from staffbook.operators import changes as log
from staffbook.operators import erasure, reports, spelling
from staffbook.sources import inference, json_feed

# Feed lines made up for these tests, faulty ones included.
LINES = [
    '{"id": 9, "first_name": "Io", "salary": "n/a"}',
    ' {"id": "9", "salary": 5} ',
    '{"id": 9.5}',
    '{"id": 1, "id": 9}',
    '{"id": 2, "Salary": 1.0, "salary": true, "tags": [1], "": null}',
    '{"id": 3, "salary": 1e2, "first_name": null, "big": 123456789012345678901}',
    '{"id": 3, "salary": 1e2, "first_name": null, "big": 123456789012345678901}',
    '{"id": 9',
    "[]",
    "null",
    "",
]


def feed(spark, lines=LINES):
    return spark.createDataFrame([("a", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, body string")


def test_erase_deleted(spark, scratch):
    employees, changes = employees_frame(spark), changes_frame(spark, [*GOLDEN_CHANGES, GOLDEN_CHANGES[6][:3] + ("left",) + GOLDEN_CHANGES[6][4:]])
    removed = erasure.erase_deleted(employees, changes, feed(spark), f"{scratch}/one")
    assert [tuple(r) for r in removed.collect()] == [(9, 2, 2, 3)]
    kept = [spark.read.parquet(f"{scratch}/one/{name}") for name in ("employees", "changes", "employee_json")]
    assert [t.columns for t in kept] == [t.columns for t in (employees, changes, feed(spark))]
    assert sorted(r.id for r in kept[0].collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    deletes = kept[1].where("op = 'delete'").collect()
    assert [(r.id, r.first_name) for r in deletes] == [(9, None)] * 2
    assert kept[1].count() == changes.count() - 2
    assert sorted(r.line_no for r in kept[2].collect()) == [3, 5, 6, 7, 8, 9, 10, 11]
    assert Counter(log.apply_changes(kept[0], kept[1]).collect()) == Counter(log.apply_changes(employees, changes).collect())
    assert json_feed.load_lines(kept[2])[0].where("id = 9").count() == 0
    again = erasure.erase_deleted(*kept, f"{scratch}/two")
    assert [tuple(r) for r in again.collect()] == [(9, 0, 0, 0)]
    with pytest.raises(ValueError):
        erasure.erase_deleted(*kept, f"{scratch}/one")


def test_unify_groups(spark):
    # Spellings made up for this test: a no-break space, an accent, a tie.
    values = ["Tech", "Tech", "tech ", " TECH", "Téch", "b", "B", None, "", " ", "a b", "A  b"]
    rows = [(i, *GOLDEN_EMPLOYEES[0][1:4], v, None, v, None, None) for i, v in enumerate(values)]
    once = spelling.unify_groups(employees_frame(spark, rows))
    got = {r.id: r.industry for r in once.collect()}
    assert got == dict(enumerate(["Tech"] * 4 + ["Téch", "B", "B", None, "", "", "a b", "A  b"]))
    assert sorted(spelling.unify_groups(once).collect(), key=str) == sorted(once.collect(), key=str)
    assert dict(reports.headcount_by_gender(once).collect())["Tech"] == 4


def test_infer_schema(spark, scratch):
    table, schema, rejected = inference.load_inferred(feed(spark), f"{scratch}/t")
    assert sorted(r.body for r in rejected.collect()) == sorted(['{"id": 9', "[]", "null", ""])
    assert {r.name: tuple(r)[1:] for r in schema.collect()} == {
        "id": ("STRING", 5, 1, 1, 0, 0, 0, 0),
        "first_name": ("STRING", 0, 0, 1, 0, 0, 2, 4),
        "salary": ("STRING", 1, 2, 1, 1, 0, 0, 2),
        "Salary": ("DOUBLE", 0, 1, 0, 0, 0, 0, 6),
        "tags": ("STRING", 0, 0, 0, 0, 1, 0, 6),
        "": ("STRING", 0, 0, 0, 0, 0, 1, 6),
        "big": ("DOUBLE", 0, 2, 0, 0, 0, 0, 5),
    }
    assert dict(table.dtypes) == {"_": "string", "Salary": "double", "big": "double", "first_name": "string", "id": "string", "salary_2": "string", "tags": "string"}
    assert sorted(r.id for r in table.collect()) == sorted(["9", "9", "9.5", "9", "2", "3", "3"])


def test_inferred_types(spark, scratch):
    records = [{"a": 1, "b": 1.5, "c": True, "d": "x"}, {"a": -(2**63), "b": 2, "c": None}]
    table, _, _ = inference.load_inferred(feed(spark, [json.dumps(r) for r in records]), f"{scratch}/t")
    assert table.dtypes == [("a", "bigint"), ("b", "double"), ("c", "boolean"), ("d", "string")]
    assert {tuple(r) for r in table.collect()} == {(1, 1.5, True, "x"), (-(2**63), 2.0, None, None)}
    table, schema, _ = inference.load_inferred(feed(spark, []), f"{scratch}/t", overwrite=True)
    assert table.count() == schema.count() == 0
