"""The employee record and the change request, as Spark schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine employee columns, in table order.
EMPLOYEE_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "date_of_birth",
    "industry",
    "salary",
    "years_of_experience",
)
TEXT_COLUMNS = ("first_name", "last_name", "email", "gender", "date_of_birth", "industry")
NUMERIC_COLUMNS = ("salary", "years_of_experience")
# The eight columns a change request may set; id is the key and never changes.
VALUE_COLUMNS = EMPLOYEE_COLUMNS[1:]

EMPLOYEE_TYPES = {
    "id": T.LongType(),
    **{c: T.StringType() for c in TEXT_COLUMNS},
    **{c: T.DoubleType() for c in NUMERIC_COLUMNS},
}

EMPLOYEE_SCHEMA = T.StructType([T.StructField(c, EMPLOYEE_TYPES[c], True) for c in EMPLOYEE_COLUMNS])

CHANGE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("op", T.StringType(), True)]
    + list(EMPLOYEE_SCHEMA.fields)
    + [T.StructField("requested_at", T.TimestampType(), True)]
)

UPDATE = "update"
DELETE = "delete"


def employee_columns(prefix: str | None = None) -> list[Column]:
    """The nine columns in table order, optionally taken from a struct or alias."""
    if prefix is None:
        return [F.col(c) for c in EMPLOYEE_COLUMNS]
    return [F.col(f"{prefix}.{c}").alias(c) for c in EMPLOYEE_COLUMNS]


def as_employees(df: DataFrame) -> DataFrame:
    """Project a frame to the nine employee columns with their declared types."""
    return df.select(*[F.col(c).cast(EMPLOYEE_TYPES[c]).alias(c) for c in EMPLOYEE_COLUMNS])


def conform(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring any input to the nine typed columns; set aside rows that do not fit.

    Returns ``(valid, rejected)``. A row is rejected, with ``reason``
    'missing_id' or 'bad_value', when id is NULL or a present value cannot be
    cast to its column's type. Missing columns are NULL in ``valid``, which drops
    extra ones; ``rejected`` keeps all columns of the input as they are. If the
    input has a column ``reason`` already, the new one is ``_reason``.
    """
    present = set(df.columns)
    raw = {c: F.col(c) if c in present else F.lit(None) for c in EMPLOYEE_COLUMNS}
    typed = {c: raw[c].try_cast(EMPLOYEE_TYPES[c]) for c in EMPLOYEE_COLUMNS}
    bad = None
    for c in EMPLOYEE_COLUMNS:
        term = raw[c].isNotNull() & typed[c].isNull()
        if c == "id":  # a cast to a whole number would drop a fraction
            term = term | (raw[c].try_cast("decimal(38,10)") != typed[c].cast("decimal(38,10)"))
        bad = term if bad is None else bad | term
    reason = F.when(raw["id"].isNull(), F.lit("missing_id")).when(bad, F.lit("bad_value"))
    checked = df.select(*[typed[c].alias(c) for c in EMPLOYEE_COLUMNS], reason.alias("reason"))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    name = "reason"
    while name in {c.lower() for c in df.columns}:
        name = f"_{name}"
    rejected = df.select("*", reason.alias(name)).where(F.col(name).isNotNull())
    return valid, rejected
