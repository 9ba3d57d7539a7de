"""Test helpers: small frames, and bag comparison with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from staffbook.schema import CHANGE_SCHEMA, EMPLOYEE_SCHEMA

TABLES = ("employees", "changes", "employee_json", "lookup_requests", "list_requests")

# Hand-written employee rows; ids, names and values are made up for the tests.
# They hold repeated ids, NULLs in every column, a stored text 'None', quotes,
# accents, impossible and unpadded dates, and a birth date after the as-of day.
GOLDEN_EMPLOYEES = [
    (1, "Ada", "Stone", "a@example.com", "F", "01/01/1990", "Tech", 100000.0, 5.0),
    (2, "Ben", "O'Neil", None, "M", "31/12/1979", "Tech", 50000.0, 5.0),
    (3, "Cy", "Park", "c@example.com", None, "29/02/2000", "Tech", None, 1.0),
    (4, "Di", "Ruiz", "d@example.com", "F", "02/03/1985", "Banks", 80000.5, None),
    (5, "Ed", None, "e@example.com", "M", "31/02/1990", "Banks", 50000.0, 0.0),
    (6, "Flo", "Wu", "f@example.com", "F", None, None, 30000.0, 0.0),
    (7, "Gus", "de Vries", "g@example.com", "M", "1/2/1990", "None", 20000.0, 10.0),
    (8, "Hal", "Émile", "h@example.com", None, "01/01/2025", "n/a", None, 20.0),
    (9, "Io", "Zed", "i@example.com", "F", "01/01/2023", "Retail", 40000.0, 1.0),
    (9, "Jo", "Zed", "j@example.com", "F", "01/01/2022", "Retail", 60000.0, 1.0),
]

_TS = dt.datetime(2024, 3, 1, 12, 0, 0)


def change(seq, op, id_, **values):
    row = {f.name: None for f in CHANGE_SCHEMA.fields}
    row.update(seq=seq, op=op, id=id_, requested_at=_TS + dt.timedelta(minutes=seq), **values)
    return tuple(row[f.name] for f in CHANGE_SCHEMA.fields)


# A made-up change log: blanks, a missing id, an unknown id, an update after a
# delete, a redelivered copy and a single-space value.
GOLDEN_CHANGES = [
    change(1, "update", 1, industry="Banks", salary=110000.0),
    change(2, "update", 1, industry="", salary=0.0),
    change(3, "update", 2, last_name="D'Arcy"),
    change(4, "update", None, industry="Tech"),
    change(5, "update", 3, last_name=""),
    change(6, "update", 99, salary=1.0),
    change(7, "delete", 9),
    change(8, "update", 9, salary=1.0),
    change(8, "update", 9, salary=1.0),
    change(9, "update", 4, gender=" "),
]


def employees_frame(spark, rows=GOLDEN_EMPLOYEES):
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def changes_frame(spark, rows=GOLDEN_CHANGES):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _key(v):
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, float(f"{v:.6g}"))
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return (0, "" if v is None else str(type(v)), "" if v is None else v)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        a = a.astimezone(dt.timezone.utc).replace(tzinfo=None) if a.tzinfo else a
        b = b.astimezone(dt.timezone.utc).replace(tzinfo=None) if b.tzinfo else b
    return a == b


def assert_same_bag(got, expected):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"

    def order(r):
        return tuple(_key(v) for v in r)

    for a, b in zip(sorted(got, key=order), sorted(expected, key=order)):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, folder: str, sql: str):
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == list(columns)
    assert_same_bag([tuple(r) for r in df.collect()], expected)
