"""Loading employee records from JSON text.

Two layouts are read: a feed table of lines (``file_name``, ``line_no``,
``body``), where each body should be one JSON object, and files that each hold
one JSON array of records. Every field is first read as text with a fixed
schema, so a value of the wrong JSON type is kept for inspection instead of
being silently nulled; each record is then checked and typed with built-in
column expressions, and records that fail are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.functions.values import DECIMAL_NUMBER, WHOLE_NUMBER
from staffbook.schema import EMPLOYEE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from staffbook.workspace import materialize

CORRUPT = "_corrupt_record"
MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"

# Every employee field as text, so the checks below see what the record held.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EMPLOYEE_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType(), True)]
)
# Strict JSON: no single quotes, NaN or Infinity, unquoted names or comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

_NO_CORRUPT = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space, newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def single_object(text: Column) -> Column:
    """True when ``text`` (already stripped) is exactly one JSON object.

    The text is parsed as the only element of an array, and as a field with
    another one after it, so neither trailing text nor a second object passes.
    """
    beside = F.from_json(F.concat(F.lit('{"r":'), text, F.lit(',"e":true}')), "r string, e boolean", _NO_CORRUPT)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    return (
        text.startswith("{")
        & text.endswith("}")
        & F.coalesce(F.size(wrapped) == F.lit(1), F.lit(False))
        & F.coalesce(beside["e"], F.lit(False))
    )


def typed_record(raw: str = "raw") -> list[Column]:
    """The nine typed employee columns from a struct of text fields."""
    r = F.col(raw)
    return [
        r["id"].try_cast("long").alias("id"),
        *[r[c].alias(c) for c in TEXT_COLUMNS],
        *[r[c].try_cast("double").alias(c) for c in NUMERIC_COLUMNS],
    ]


def readable_id(body: str) -> Column:
    """The id of a line that is one JSON object with a whole number as id, else NULL; other values may be faulty."""
    text = strip_blanks(F.col(body))
    id_ = F.from_json(text, RAW_RECORD_SCHEMA, STRICT_JSON)["id"]
    return F.when(single_object(text) & id_.rlike(WHOLE_NUMBER), id_.try_cast("long"))


def record_problem(raw: str = "raw") -> Column:
    """NULL for a loadable record, else 'missing_id' or 'bad_value'."""
    r = F.col(raw)
    id_ok = r["id"].rlike(WHOLE_NUMBER) & r["id"].try_cast("long").isNotNull()
    nums_ok = None
    for c in NUMERIC_COLUMNS:
        ok = r[c].isNull() | (r[c].rlike(DECIMAL_NUMBER) & r[c].try_cast("double").isNotNull())
        nums_ok = ok if nums_ok is None else nums_ok & ok
    return F.when(r["id"].isNull(), F.lit(MISSING_ID)).when(~(id_ok & nums_ok), F.lit(BAD_VALUE))


def check_lines(feed: DataFrame, body: str = "body") -> DataFrame:
    """Add ``raw`` (text fields) and ``reason`` (NULL when loadable) to each line."""
    text = strip_blanks(F.col(body))
    parsed = feed.withColumn("_text", text).withColumn(
        "raw", F.from_json(F.col("_text"), RAW_RECORD_SCHEMA, STRICT_JSON)
    )
    well_formed = single_object(F.col("_text")) & F.col(f"raw.{CORRUPT}").isNull() & F.col("raw").isNotNull()
    return parsed.withColumn(
        "reason", F.when(~well_formed, F.lit(MALFORMED)).otherwise(record_problem("raw"))
    ).drop("_text")


def load_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed of JSON lines into (typed employees, rejected lines).

    Rejected lines keep ``file_name``, ``line_no`` and ``body`` unchanged and
    carry ``reason``: 'malformed', 'missing_id' or 'bad_value', checked in that
    order. Every input line lands in exactly one of the two.
    """
    checked = check_lines(feed)
    loaded = checked.where(F.col("reason").isNull()).select(*typed_record("raw"))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "body")
    return loaded, rejected


def file_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of text files: ``file_name``, ``line_no``, ``body``.

    ``lines`` is a line-per-row text read (``value`` and ``_metadata``), so
    large files are read in parallel splits. Each line is tagged
    with its split, its task and its index in that task; the lines of one
    split are contiguous in one task, so a small table of per-split counts,
    summed over the earlier splits of the same file, turns the index into the
    line number. The tags are written once so both passes agree. Blank lines
    count too. The file name is a ``file_name=<name>`` folder when
    the files are laid out that way, else the file's own name.
    """
    path = F.col("_metadata.file_path")
    tagged = (
        lines.select(
            path.alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("body"),
        )
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "file_lines")
    splits = tagged.groupBy("_path", "_block", "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = tagged.join(splits, ["_path", "_block", "_part"], "inner")
    folder = F.regexp_extract(F.col("_path"), r"file_name=([^/]+)/[^/]*$", 1)
    name = F.when(folder != F.lit(""), F.url_decode(folder)).otherwise(
        F.regexp_extract(F.col("_path"), r"([^/]+)$", 1)
    )
    return numbered.select(
        name.alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "body",
    )


def load_json(spark: SparkSession, path: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load JSON files: JSON Lines by default, or one array document per file.

    JSON Lines files are read in parallel splits and every rejected line keeps
    its file name and line number; an array document is read whole.
    """
    if multi_line:
        return load_array_documents(spark, path)
    return load_lines(file_lines(spark.read.text(path).select("value", "_metadata")))


def read_array_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of records, one row per element.

    A document cannot be split by line, so each file is read whole (one task
    per file, many files in parallel). Rows carry ``body``, the element's text,
    and ``file_path``. A file that is not a JSON array gives one row with its
    whole text; an empty array gives none.
    """
    elements = F.from_json(F.col("value"), T.ArrayType(T.StringType()), _NO_CORRUPT)
    docs = spark.read.text(path, wholetext=True)
    each = F.explode(F.coalesce(elements, F.array("value")))
    return docs.select(each.alias("body"), F.col("_metadata.file_path").alias("file_path")).withColumn(
        "body", F.coalesce("body", F.lit("null"))
    )


def load_array_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed employees from array documents, and the elements set aside, each with its reason and text."""
    checked = check_lines(read_array_documents(spark, path))
    loaded = checked.where(F.col("reason").isNull()).select(*typed_record("raw"))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_path", "reason", F.col("body").alias("record"))
    return loaded, rejected


# Reference answers in DuckDB SQL over a view ``employee_json``.
_CHECKED_FEED_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, body, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS txt
  FROM employee_json
), o AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t
), f AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.id') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.id') END AS id_t,
    json_type(obj, '$.id') AS id_k,
    CASE WHEN json_type(obj, '$.salary') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.salary') END AS sal_t,
    json_type(obj, '$.salary') AS sal_k,
    CASE WHEN json_type(obj, '$.years_of_experience') = 'NULL' THEN NULL
         ELSE json_extract_string(obj, '$.years_of_experience') END AS yoe_t,
    json_type(obj, '$.years_of_experience') AS yoe_k
  FROM o
), c AS (
  SELECT *,
    CASE
      WHEN obj IS NULL THEN 'malformed'
      WHEN id_t IS NULL THEN 'missing_id'
      WHEN NOT ((id_k IN ('BIGINT', 'UBIGINT') OR (id_k = 'VARCHAR' AND regexp_full_match(id_t, '-?[0-9]+')))
                AND TRY_CAST(id_t AS BIGINT) IS NOT NULL)
        OR NOT (sal_t IS NULL OR sal_k IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (sal_k = 'VARCHAR' AND regexp_full_match(sal_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
        OR NOT (yoe_t IS NULL OR yoe_k IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (yoe_k = 'VARCHAR' AND regexp_full_match(yoe_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
        THEN 'bad_value'
    END AS reason
  FROM f
)
"""

LOAD_EMPLOYEES_JSON_SQL = _CHECKED_FEED_SQL + """
SELECT CAST(id_t AS BIGINT) AS id,
       CASE WHEN json_type(obj, '$.first_name') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.first_name') END AS first_name,
       CASE WHEN json_type(obj, '$.last_name') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.last_name') END AS last_name,
       CASE WHEN json_type(obj, '$.email') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.email') END AS email,
       CASE WHEN json_type(obj, '$.gender') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.gender') END AS gender,
       CASE WHEN json_type(obj, '$.date_of_birth') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.date_of_birth') END AS date_of_birth,
       CASE WHEN json_type(obj, '$.industry') = 'NULL' THEN NULL ELSE json_extract_string(obj, '$.industry') END AS industry,
       CAST(sal_t AS DOUBLE) AS salary,
       CAST(yoe_t AS DOUBLE) AS years_of_experience
FROM c WHERE reason IS NULL
"""

REJECTED_EMPLOYEE_JSON_SQL = _CHECKED_FEED_SQL + """
SELECT file_name, line_no, reason, body FROM c WHERE reason IS NOT NULL
"""
