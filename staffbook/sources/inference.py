"""Loading JSON records without a declared schema: find the columns and their types first.

Records are read twice: once to count, for each member name, which JSON types
its values have, and once to write them with the types that follow. Counting is
one partial aggregate over the members of all records, so the result grows with
the number of names only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.sources.json_feed import STRICT_JSON, single_object, strip_blanks
from staffbook.sources.sinks import replace_table
from staffbook.workspace import materialize

COUNTS = ("integers", "decimals", "texts", "booleans", "nested", "nulls")
#: Columns that one table may have; a feed that uses values as names would have one for each record.
MOST_COLUMNS = 5_000
_OPTIONS = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}


def split_records(feed: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """The lines that are one JSON object, and all others as they are."""
    is_record = F.coalesce(single_object(strip_blanks(F.col(body))), F.lit(False))
    return feed.where(is_record), feed.where(~is_record)


def _members(records: DataFrame, body: str, kind: str) -> DataFrame:
    """One column ``values``: each record's members as a map; the last value of a repeated name counts."""
    parsed = records.select(F.map_entries(F.from_json(strip_blanks(F.col(body)), f"map<string,{kind}>", _OPTIONS)).alias("entries"))
    # A column of its own, as a lambda would work the names out anew for each member.
    named = parsed.withColumn("names", F.col("entries.key"))
    last = F.filter("entries", lambda e, i: ~F.array_contains(F.slice("names", i + 2, F.size("names")), e["key"]))
    return named.select(F.map_from_entries(last).alias("values"))


def _kind(found: Column) -> Column:
    """Which of ``COUNTS`` a value of this type belongs to."""
    return (
        F.when(found.isNull() | (found == "VOID"), "nulls")
        .when(found == "BIGINT", "integers")
        .when((found == "DOUBLE") | (found == "FLOAT") | found.startswith("DECIMAL"), "decimals")
        .when(found == "BOOLEAN", "booleans")
        .when(found.startswith("OBJECT") | found.startswith("ARRAY"), "nested")
        .otherwise("texts")
    )


def infer_schema(records: DataFrame, body: str = "body") -> DataFrame:
    """What each member of the records holds: ``name``, ``type``, one count for each kind of value, and ``missing``.

    Names are exact, case included. ``type`` is BIGINT if all values are whole
    numbers of 64 bits, DOUBLE if all are numbers, BOOLEAN if all are booleans,
    else STRING; nulls don't matter. The counts of a name sum to the number of
    records.
    """
    total = records.count()
    members = _members(records, body, "variant").select(F.explode_outer("values").alias("name", "value")).where("name is not null")
    members = members.select("name", F.schema_of_variant("value").alias("found")).select("name", _kind(F.col("found")).alias("kind"))
    counts = members.groupBy("name").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in COUNTS), F.count("*").alias("present"))
    values = F.col("present") - F.col("nulls")
    type_ = (
        F.when(values == 0, "STRING")
        .when(F.col("integers") == values, "BIGINT")
        .when(F.col("integers") + F.col("decimals") == values, "DOUBLE")
        .when(F.col("booleans") == values, "BOOLEAN")
        .otherwise("STRING")
    )
    return counts.select("name", type_.alias("type"), *COUNTS, (F.lit(total) - F.col("present")).alias("missing"))


def column_names(names: list[str]) -> dict[str, str]:
    """A column name for each member; names that differ only by case, and the empty one, get a number."""
    taken: set[str] = set()
    chosen = {}
    for name in sorted(names):
        column, number = name or "_", 2
        while column.lower() in taken:
            column, number = f"{name}_{number}", number + 1
        taken.add(column.lower())
        chosen[name] = column
    return chosen


def load_inferred(feed: DataFrame, target: str, overwrite: bool = False, body: str = "body") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the records of a feed as a table with inferred columns, and return ``(table, schema, rejected)``.

    ``schema`` is the report of ``infer_schema``; ``rejected`` holds the lines
    that are no JSON object. Columns are in order of their names. In a STRING
    column, values that are no texts stand as JSON. A target that exists is
    replaced only when asked, and never if it holds the feed.
    """
    records, rejected = split_records(feed, body)
    schema = materialize(infer_schema(records, body), "inferred-schema")
    types = dict(schema.select("name", "type").limit(MOST_COLUMNS + 1).collect())
    if len(types) > MOST_COLUMNS:
        raise ValueError(f"the records have more than {MOST_COLUMNS} different names")
    named = column_names(list(types))
    values = _members(records, body, "string")
    columns = [F.try_element_at("values", F.lit(name)).cast(types[name]).alias(column) for name, column in named.items()]
    table = replace_table(values.select(*columns or [F.lit(None).cast("string").alias("_")]), target, overwrite)
    return table, schema, rejected
