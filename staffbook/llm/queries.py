"""Each operation of this package, applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffbook.llm import (
    decontaminate,
    fill_in_middle,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    sharding,
    toxicity,
    vector_search,
    warc,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of which, and the one to keep of each group."""
    return near_duplicates.link_documents(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold exact or edited passages of the benchmark, and where."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, so that sources meet their targets."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt into shards of bounded size, each shard in one place."""
    return sharding.gather_shards(sharding.assign_shards(_table(spark, folder, "documents")))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in the documents, with their places."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is well written text."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The web pages after a round trip through WARC archives."""
    return warc.archive_report(_table(spark, folder, "pages"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings most similar to every fiftieth one."""
    return vector_search.nearest_embeddings(_table(spark, folder, "embeddings"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in the documents, with their places."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents had their middle moved to the end, and where they were cut."""
    return fill_in_middle.rearrangement_report(_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings projected on their eight strongest components, each with variance one."""
    return whitening.whitening_report(_table(spark, folder, "embeddings"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in earlier documents already."""
    return repeated_text.removal_report(_table(spark, folder, "documents"))
