"""Shards of bounded size by extendible hashing.

A document's shard is a prefix of the bits of its id's hash. The directory
starts with one bucket for all documents; a bucket over the byte limit splits
on the next bit, the others stay as they are. All levels of one stretch of
bits are summed together, from counts per prefix, so a directory of a million
shards takes one or two passes over ids and sizes, not one pass for each bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize

SHARD_BYTES = 64 * 2**20
#: Directories up to this many shards are broadcast (32 MB); larger ones are joined by a shuffle.
BROADCAST_SHARDS = 1_000_000


def _prefix(hashed: str, bits: Column | str) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    bits = F.col(bits) if isinstance(bits, str) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col(hashed), (64 - bits).cast("int")))


def _directory(rows: DataFrame, limit: int) -> DataFrame:
    """The buckets that hold ``rows`` (``hashed``, ``bytes``, ``n``): ``depth``, ``prefix``, ``bytes``, ``n``.

    Every bucket fits the limit, except those whose rows all have one hash.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    start, end = 0, min(64, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4)
    buckets = None
    while True:
        cells = rows.groupBy(_prefix("hashed", F.lit(end)).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        shift = (end - F.col("depth")).cast("int")
        up = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("cell"), shift))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end)))).withColumn("prefix", up)
        nodes = materialize(levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")), "sharding")
        fits = (F.col("bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == 64)
        split = nodes.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parent = F.call_function("shiftrightunsigned", F.col("prefix"), F.lit(1))
        below = nodes.withColumn("parent", parent).join(split, ["depth", "parent"], "left_semi").drop("parent")
        new = nodes.where(F.col("depth") == start).unionByName(below).where(fits)
        buckets = new if buckets is None else buckets.unionByName(new)
        over = nodes.where(~fits & (F.col("depth") == end)).select(F.col("prefix").alias("full"))
        if end == 64 or over.isEmpty():
            return materialize(buckets, "sharding")
        rows = rows.join(over, _prefix("hashed", F.lit(end)) == F.col("full"), "left_semi")
        start, end = end + 1, min(64, end + 12)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``shard``: "s" and the hash bits that the documents of one shard share.

    The texts of a shard hold at most ``limit`` bytes of UTF-8, unless a single
    document is larger; it then is a shard of its own. Null texts count 0 bytes.
    Null ids share one hash. If the rows of one id alone exceed the limit, they
    are numbered and split by the hash of their numbers ("s<bits>-<bits>").
    All rows and columns stay; an existing column ``shard`` is replaced.
    """
    return _assigned(docs.drop("shard"), limit, F.xxhash64(F.col(id_column).cast("string")), text_column)


def _assigned(docs: DataFrame, limit: int, hashed: Column, text_column: str) -> DataFrame:
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    rows = docs.select(hashed.alias("hashed"), size.alias("bytes")).groupBy("hashed").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    directory = _directory(materialize(rows, "sharding"), limit)
    least = directory.agg(F.min("depth")).first()[0] or 0
    bits = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.lpad(F.bin("prefix"), 64, "0").substr(65 - F.col("depth"), F.col("depth")))
    at_least = F.call_function("shiftrightunsigned", F.col("prefix"), (F.col("depth") - least).cast("int"))
    entries = directory.select(
        F.when(F.lit(least) == 0, F.lit(0).cast("long")).otherwise(at_least).alias("_entry"),
        F.col("depth").alias("_depth"),
        F.col("prefix").alias("_prefix"),
        F.concat(F.lit("s"), bits).alias("shard"),
        ((F.col("depth") == 64) & (F.col("n") > 1) & (F.col("bytes") > limit)).alias("_crowded"),
    )
    crowded = not entries.where("_crowded").isEmpty()
    if directory.count() <= BROADCAST_SHARDS:
        entries = F.broadcast(entries)
    found = (_prefix("_hashed", F.lit(least)) == F.col("_entry")) & (_prefix("_hashed", "_depth") == F.col("_prefix"))
    placed = docs.withColumn("_hashed", hashed).join(entries, found).drop("_hashed", "_entry", "_depth", "_prefix")
    if not crowded:
        return placed.drop("_crowded")
    again = placed.where("_crowded").drop("_crowded").withColumnRenamed("shard", "_outer").withColumn("_number", F.monotonically_increasing_id())
    inner = _assigned(materialize(again, "sharding"), limit, F.xxhash64("_number"), text_column)
    inner = inner.withColumn("shard", F.concat("_outer", F.lit("-"), F.substring("shard", 2, 64))).drop("_outer", "_number")
    return placed.where("not _crowded").drop("_crowded").unionByName(inner)


def gather_shards(sharded: DataFrame) -> DataFrame:
    """The same rows, those of each shard together in one partition."""
    return sharded.repartition("shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=...`` of Parquet files under a new ``path``."""
    gather_shards(sharded).write.partitionBy("shard").parquet(path)
