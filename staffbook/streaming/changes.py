"""Streaming the change log: validation, the maintained table, live reports.

The change log arrives as files in a landing folder, in batches of any size
and order. Each micro-batch is handled in ``foreachBatch`` with batch-keyed,
idempotent writes, and progress lives in the streaming checkpoint, so a
restart re-runs at most the last unfinished batch and re-running it writes
the same output again.

The maintained table is stored in buckets by a hash of the id. Next to each
value stands the seq of the update that set it, so a late update with a lower
seq never replaces a newer value, whatever the order of arrival. A batch only
writes its own folded patch. Every ``merge_every`` batches the patches are
merged into the buckets they touch, and those alone are written anew; until
then readers apply the pending patches. A manifest names the current parts, so
readers always see the last complete batch.

For the live reports each bucket also keeps its totals by industry. They are
counted anew from a bucket's rows, never adjusted by differences, so sums stay
as exact as those of a single pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffbook.operators import changes as ch
from staffbook.schema import CHANGE_SCHEMA, EMPLOYEE_TYPES, VALUE_COLUMNS
from staffbook.streaming.versions import CommitLog

# Buckets of a new maintained table; aim for some hundred MB in each.
BUCKETS = 64
# The batch number under which the starting table is stored.
_START = -1

_LONG = T.LongType()
_VALUES = [
    T.StructField(c, T.StructType([T.StructField("seq", _LONG), T.StructField("v", EMPLOYEE_TYPES[c])]))
    for c in VALUE_COLUMNS
]
_PLACE = [T.StructField("batch", _LONG), T.StructField("bucket", T.IntegerType())]
_ROWS = T.StructType([T.StructField("id", _LONG), *_VALUES, *_PLACE])
_PATCH = T.StructType([T.StructField("id", _LONG), *_VALUES, T.StructField("deleted", T.BooleanType())])


def read_change_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The change log as a stream of Parquet files with the fixed change schema."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def validated_stream(stream: DataFrame) -> DataFrame:
    """``(seq, op, id, status)`` plus the request, once per seq across all batches.

    De-duplication keeps one state entry per seq in the checkpointed state
    store, so a copy redelivered in a later batch or after a restart is dropped.
    """
    return stream.dropDuplicates(["seq"]).withColumn("status", ch.status())


def _overwrite_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def start_validation(
    stream: DataFrame, out: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Write every distinct request's status to ``out/validated`` and non-ok ones to ``out/quarantine``."""
    labelled = validated_stream(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The stateful batch is computed once; both outputs are cut from what it wrote.
        _overwrite_batch(batch.select(*ch.CHANGE_COLUMNS, "status"), f"{out}/labelled", batch_id)
        stored = batch.sparkSession.read.parquet(f"{out}/labelled/batch={batch_id}")
        _overwrite_batch(stored.select("seq", "op", "id", "status"), f"{out}/validated", batch_id)
        rejected = stored.where(F.col("status") != F.lit(ch.OK)).withColumnRenamed("status", "reason")
        _overwrite_batch(rejected, f"{out}/quarantine", batch_id)

    return _start(labelled, handle, checkpoint, trigger_once)


def _start(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _merge_patches(patches: DataFrame) -> DataFrame:
    """One patch per id: per column the later seq wins; deletes stick."""
    return patches.groupBy("id").agg(*[F.max(c).alias(c) for c in VALUE_COLUMNS], F.max("deleted").alias("deleted"))


def _patched(rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Stored rows with patches applied; a deleted id loses its rows."""
    new = _merge_patches(patches).select(
        F.col("id").alias("_id"), "deleted", *[F.col(c).alias(f"_{c}") for c in VALUE_COLUMNS]
    )
    joined = rows.join(new, F.col("id") == F.col("_id"), "left").where(~F.coalesce("deleted", F.lit(False)))
    return joined.select("id", *[F.greatest(c, f"_{c}").alias(c) for c in VALUE_COLUMNS], "bucket")


def _current_parts(parts: DataFrame, state: dict, buckets: list[int] | None = None) -> DataFrame:
    """Of stored parts, those that make up the current version of (some) buckets."""
    versions = F.lit(state["versions"])
    current = F.element_at(versions, F.col("bucket") + 1) == F.col("batch")
    return parts.where(current if buckets is None else current & F.col("bucket").isin(buckets)).drop("batch")


def _current_rows(spark: SparkSession, root: str, state: dict, buckets: list[int] | None = None) -> DataFrame:
    """The stored rows with all pending patches applied."""
    rows = _current_parts(spark.read.schema(_ROWS).parquet(f"{root}/rows"), state, buckets)
    if not state["patches"]:
        return rows
    return _patched(rows, spark.read.schema(_PATCH).parquet(*[f"{root}/patches/batch={b}" for b in state["patches"]]))


def _store_buckets(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write rows by bucket, and the totals of each bucket by industry."""
    path = f"{root}/rows/batch={batch_id}"
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    stored = rows.sparkSession.read.schema(_ROWS).parquet(path)
    industry_totals(stored, "bucket").write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")


def start_maintained_table(
    employees: DataFrame,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    trigger_once: bool = True,
    merge_every: int = 8,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keep ``root`` holding the employee table with every streamed request applied.

    The first run stores ``employees`` in ``buckets`` parts; later runs go on
    from there and keep the stored number of parts. Per batch, invalid requests
    go to ``root/quarantine`` (one copy per batch) and the valid ones are folded
    into a patch. ``read_maintained`` gives the table and the industry totals as
    of the last complete batch, at any time.

    Replaced parts stay in ``root`` for readers that began earlier; parts that
    the newest manifest does not name can be expired by age.
    """
    if merge_every < 1 or buckets < 1:
        raise ValueError("merge_every and buckets must be positive integers")
    spark = employees.sparkSession
    log = CommitLog(spark, root)

    def begin() -> tuple[int, dict]:
        unset = [F.struct(F.lit(None).cast("long").alias("seq"), F.col(c).alias("v")).alias(c) for c in VALUE_COLUMNS]
        _store_buckets(employees.select("id", *unset, _bucket(buckets).alias("bucket")), root, _START)
        state = {"versions": [_START] * buckets, "patches": [], "touched": []}
        log.commit(_START, state)
        return _START, state

    def handle(batch: DataFrame, batch_id: int) -> None:
        last, state = log.latest() or begin()
        if last >= batch_id:
            return  # committed before a restart; its output is already current
        labelled = batch.withColumn("reason", ch.status())
        rejected = labelled.where(F.col("reason") != F.lit(ch.OK)).select(*ch.CHANGE_COLUMNS, "reason")
        _overwrite_batch(ch.distinct_requests(rejected), f"{root}/quarantine", batch_id)
        _overwrite_batch(ch.net_changes(labelled.where(F.col("reason") == F.lit(ch.OK))), f"{root}/patches", batch_id)
        patch = spark.read.schema(_PATCH).parquet(f"{root}/patches/batch={batch_id}")
        touched = [r[0] for r in patch.select(_bucket(len(state["versions"]))).distinct().collect()]
        state["patches"].append(batch_id)
        state["touched"] = sorted({*state["touched"], *touched})
        if len(state["patches"]) >= merge_every:
            _store_buckets(_current_rows(spark, root, state, state["touched"]), root, batch_id)
            for bucket in state["touched"]:
                state["versions"][bucket] = batch_id
            state["patches"], state["touched"] = [], []
        log.commit(batch_id, state)

    return _start(stream, handle, checkpoint, trigger_once)


def industry_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Of stored rows, per industry (and ``keys``): rows, non-NULL salaries and their sum."""
    return rows.groupBy(*keys, F.col("industry.v").alias("industry")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary.v").alias("salary_count"),
        F.sum("salary.v").alias("salary_sum"),
    )


def live_headcount(totals: DataFrame) -> DataFrame:
    return totals.select("industry", "headcount")


def live_avg_salary(totals: DataFrame) -> DataFrame:
    average = F.when(F.col("salary_count") > 0, F.col("salary_sum") / F.col("salary_count"))
    return totals.select("industry", average.alias("avg_salary"))


def read_maintained(spark: SparkSession, root: str, name: str = "table") -> DataFrame:
    """The maintained ``table``, or its ``industry_totals``, as of the last complete batch.

    Totals of buckets with pending patches are counted from their rows; those
    of all other buckets are read as stored.
    """
    latest = CommitLog(spark, root).latest()
    if latest is None:
        raise ValueError(f"{root} has no committed batch yet")
    state = latest[1]
    if name == "table":
        return _current_rows(spark, root, state).select("id", *[F.col(f"{c}.v").alias(c) for c in VALUE_COLUMNS])
    if name != "industry_totals":
        raise ValueError(f"name must be 'table' or 'industry_totals'; got {name!r}")
    untouched = sorted(set(range(len(state["versions"]))) - set(state["touched"]))
    totals = _current_parts(spark.read.parquet(f"{root}/totals"), state, untouched).drop("bucket")
    if state["touched"]:
        totals = totals.unionByName(industry_totals(_current_rows(spark, root, state, state["touched"])))
    return totals.groupBy("industry").agg(*[F.sum(c).alias(c) for c in ("headcount", "salary_count", "salary_sum")])
