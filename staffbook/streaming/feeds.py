"""Streaming sources other than the change log: lookups and landed JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffbook.operators.browse import lookup_requests
from staffbook.sources import json_feed

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("employee_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)


# Largest batch of requests broadcast to the tasks scanning the employee
# table; a larger batch is joined by shuffling both sides on id.
BROADCAST_REQUESTS = 1_000_000


def start_lookup_answers(
    spark: SparkSession,
    employees: DataFrame,
    landing: str,
    out: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Answer lookup requests landing as Parquet files against a fixed employee table.

    Each micro-batch is counted first: a batch of at most
    ``BROADCAST_REQUESTS`` requests is broadcast, so the employee table is
    scanned in place and never shuffled; a larger one falls back to a shuffled
    equi-join on id. Answers are written under ``out/batch=<id>``, replaced
    whole if a batch is replayed, and progress is kept in the checkpoint, so
    every request is answered exactly once across restarts.
    """
    reader = spark.readStream.schema(LOOKUP_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    requests = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("request_id", "employee_id")
        if asked.count() <= BROADCAST_REQUESTS:
            asked = F.broadcast(asked)
        answers = lookup_requests(employees, asked)
        answers.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_json_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Load JSON Lines files as they land: append loadable rows, quarantine the rest.

    Files are read line by line in parallel splits and each batch numbers its
    lines within their files; the file source records every file it has taken
    in the checkpoint, so a file is loaded once across restarts. Batch outputs
    are keyed by batch id.
    """
    feed = spark.readStream.format("text").load(landing).select("value", "_metadata")

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded, rejected = json_feed.load_lines(json_feed.file_lines(batch))
        loaded.write.mode("overwrite").parquet(f"{out}/employees/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()
