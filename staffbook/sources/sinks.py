"""Writing tables: replacing a target safely, and JSON record exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.schema import EMPLOYEE_COLUMNS


def _full_path(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The path as its file system names it: scheme, host and absolute folder, spaces as spaces.

    ``encoded`` paths are URIs, as Spark lists input files.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hpath).toString().rstrip("/")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def replace_table(
    df: DataFrame,
    target: str,
    overwrite: bool = False,
    format: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Write ``df`` to ``target`` and return the target read back.

    Refuses, before writing anything, a target that is one of the frame's
    input files or a folder holding any of them, since overwriting would
    delete the input mid-read; and refuses an existing target unless
    ``overwrite`` is asked for. No index column is added. With
    ``format="jdbc"`` the target is a table name and ``options`` carry the
    connection (``url``, ``driver``, ...).
    """
    spark = df.sparkSession
    if format == "jdbc":
        return _replace_jdbc(df, target, overwrite, **options)
    dest = _full_path(spark, target)
    for f in df.inputFiles():
        src = _full_path(spark, f, encoded=True)
        if src == dest or src.startswith(dest + "/"):
            raise ValueError(f"target {target} holds input file {f}; write to another target")
    if not overwrite and _path_exists(spark, target):
        raise ValueError(f"target {target} exists; pass overwrite=True to replace it")
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").format(format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return spark.read.format(format).options(**options).load(target)


def _replace_jdbc(df: DataFrame, table: str, overwrite: bool, **options: str) -> DataFrame:
    """Replace a database table; the database refuses to create one that exists.

    Refuses a frame that reads a table of that name, in whichever database.
    """
    plan = df._jdf.queryExecution().analyzed().toString()
    name = re.escape(table.split(".")[-1].strip('"`'))
    if re.search(rf"(?i)JDBCRelation\(.*\b{name}\b", plan):
        raise ValueError(f"table {table} is read by this frame; write to another table")
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.format("jdbc").mode(mode).options(dbtable=table, **options).save()
    return df.sparkSession.read.format("jdbc").options(dbtable=table, **options).load()


def records_json(df: DataFrame, columns: tuple[str, ...] = EMPLOYEE_COLUMNS) -> DataFrame:
    """One JSON object per row with every column, NULL kept as JSON null."""
    return df.select(
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record")
    )


def export_records(df: DataFrame, folder: str, columns: tuple[str, ...] = EMPLOYEE_COLUMNS) -> DataFrame:
    """Write JSON lines (one object per row, nulls kept) and return the written records."""
    records_json(df, columns).write.mode("errorifexists").text(folder)
    return df.sparkSession.read.text(folder).select(F.col("value").alias("record"))
