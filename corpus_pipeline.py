"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard the documents.

Each stage takes all documents that the one before it kept and returns a
DataFrame. ``run`` writes it as Parquet and reads it again for the next stage,
so a lost executor or a stopped run never repeats more than one stage. All
stages but the last return the columns of ``documents``.

Stages that read texts in Python limit the session's Arrow batches to
``BATCH_BYTES``. Spark's default of 64 MB is held several times over by every
running task, in the executor and in its Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffbook.llm import decontaminate, mixing, near_duplicates, sharding, toxicity
from staffbook.workspace import materialize

#: Size at which Spark closes a batch of texts for a Python worker; a longer text is a batch of its own.
BATCH_BYTES = "4m"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    _limit_batches(spark)
    return toxicity.drop_toxic(docs, _table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    _limit_batches(spark)
    return decontaminate.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    _limit_batches(spark)
    return mixing.mix(docs)


def make_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mixed documents into shards of bounded size."""
    return sharding.gather_shards(sharding.assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", make_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the sharded corpus."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
