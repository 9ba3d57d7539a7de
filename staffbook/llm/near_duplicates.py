"""Near-duplicate documents: one-permutation MinHash, banded buckets, star edges.

Each text becomes the set of its distinct word shingles. One hash per shingle
is dealt into bins; the smallest hash of each bin is the signature, and an
empty bin borrows from the first filled bin in an order of its own (optimal
densification). Runs of bins form bucket keys. Documents that share a bucket
are not paired with each other but with one centre of the bucket, so a bucket
of n documents gives n - 1 candidates. A pair that meets in several buckets is
confirmed on the full shingle sets. All buckets choose their centre by one order
of the documents, so that near copies agree on it; a second turn takes another
order, for buckets that still hold several components.

Documents that then still share a bucket across components are compared each
with each, in blocks of bounded size, so no link depends on the centres drawn.

Documents with equal shingle sets are one node of the graph from the start, so
thousands of copies cost one signature in the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.llm.components import connected_components, relabel
from staffbook.workspace import materialize

BINS = 320
#: Largest chance of a link at the threshold sharing no bucket.
MISS = 1e-6
#: Node ids up to this many are broadcast (8 MB); more are joined by a shuffle.
BROADCAST_NODES = 1_000_000
#: Size of a block of documents compared each with each: shingles, and so many more for each document.
BLOCK_SHINGLES = 1_000_000
DOCUMENT_SHINGLES = 1_000
#: Texts that one task turns into shingles at a time.
BATCH = 1_000
#: Passes over the buckets with one centre each, before the rest is compared in full.
TURNS = 2
#: Shingles in more documents of a block than this are counted by a dense product.
COMMON = 16

_rng = np.random.default_rng(20240607)
_ODD = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BORROW = np.argsort(_rng.random((BINS, BINS)), axis=1).astype(np.int16)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Remembers the hash of each word seen; emptied when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; fewer words are one run."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    run = min(width, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total += _mixed(each[i : len(words) - run + 1 + i]) * _ODD[i]
    return np.unique(_mixed(total))


def band_rows(threshold: float) -> int:
    """The most bins per bucket key at which links at the threshold are still found."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (BINS // r) <= MISS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; empty bins borrow. ``shingles``: sorted, not empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = bins[first].astype(np.int64)
    out = np.zeros(BINS, np.uint64)
    out[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        order = _BORROW[empty][:, filled]
        out[empty] = shingles[first][order.argmin(axis=1)]
    return out


def bucket_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` bins."""
    bands = BINS // rows
    values = _mixed(signature(shingles)[: bands * rows]).reshape(bands, rows)
    keys = (values * _ODD[:rows]).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
    return _mixed(keys)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), BATCH):
            yield batch.iloc[low : low + BATCH]


def _fingerprints(docs: DataFrame, width: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in _slices(batches):
            n, nodes, keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, width, hashes)
                n.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                keys.append(bucket_keys(shingles, rows).view(np.int64) if len(shingles) else None)
            yield pd.DataFrame({"id": batch["id"], "code": batch["code"], "n": n, "node": pd.array(nodes, "Int64"), "keys": keys})

    long = T.LongType()
    made = {"code": long, "n": long, "node": long, "keys": T.ArrayType(long)}
    return docs.mapInPandas(run, T.StructType([docs.schema["id"], *(T.StructField(k, v) for k, v in made.items())]))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in _slices(batches):
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_set(t, width, hashes).view(np.int64) for t in batch["text"]]})

    return docs.select("node", "text").mapInPandas(run, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")).join(pairs.select("b").distinct(), "b", "left_semi")
    common = F.size(F.array_intersect("x", "y")).cast("long")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _candidates(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Members paired with the centre of their bucket, where both lie in different components and meet more than once.

    Unlike documents seldom share two buckets, documents at the threshold nearly always do.
    """
    salt = F.xxhash64(F.lit(turn))
    order = F.col("node").bitwiseXOR(salt)
    centres = members.groupBy("key").agg(F.min(order).bitwiseXOR(salt).alias("centre"), F.min_by("n", order).alias("m"), F.min_by("part", order).alias("other"))
    alike = F.least("m", "n") * 100 >= F.greatest("m", "n") * percent
    pairs = members.join(centres, "key").where(alike & (F.col("part") != F.col("other")))
    ends = F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    return pairs.groupBy(*ends).count().where("count > 1").select("a", "b")


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """The entries of buckets that hold more than one component."""
    mixed = members.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("key")
    return members.join(mixed, "key", "left_semi")


def _neighbourhoods(members: DataFrame) -> DataFrame:
    """Nodes that a chain of shared buckets connects, dealt into numbered blocks: ``node``, ``part``, ``hood``, ``block``, ``blocks``."""
    lowest = members.groupBy("key").agg(F.min("node").alias("b"))
    chains = connected_components(members.join(lowest, "key").select(F.col("node").alias("a"), "b"))
    nodes = relabel(members.select("node", "n", "part").distinct().withColumn("hood", F.col("node")), "hood", chains)
    weight = F.sum(F.col("n") + DOCUMENT_SHINGLES)
    sizes = nodes.groupBy("hood").agg(F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return nodes.join(sizes, "hood").select("node", "part", "hood", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "blocks")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sizes = [len(s) for s in (*left, *right)]
    _, token, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.zeros((len(left), len(right)), np.float32)
    often = np.flatnonzero(count > COMMON)
    place = np.full(len(count), -1)
    place[often] = np.arange(len(often))
    for low in range(0, len(often), 4096):
        here = (place[token] >= low) & (place[token] < low + 4096)
        table = np.zeros((len(sizes), min(4096, len(often) - low)), np.float32)
        table[row[here], place[token[here]] - low] = 1
        shared += table[: len(left)] @ table[len(left) :].T
    seldom = (count[token] <= COMMON) & (count[token] > 1)
    order = np.argsort(token[seldom], kind="stable")
    token, row = token[seldom][order], row[seldom][order]
    for lag in range(1, COMMON):
        a, b = row[:-lag], row[lag:]
        met = (token[:-lag] == token[lag:]) & (a < len(left)) & (b >= len(left))
        np.add.at(shared, (a[met], b[met] - len(left)), 1)
    return shared


def _block_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between documents of two blocks, one for each pair of components."""
    left, right = group[group["block"] == group["low"]], group[group["block"] == group["high"]]
    x, y = left["shingles"].tolist(), right["shingles"].tolist()
    common = common_shingles(x, y).astype(np.int64)
    total = np.add.outer([len(s) for s in x], [len(s) for s in y])
    parts, others = left["part"].to_numpy(), right["part"].to_numpy()
    i, j = np.nonzero((common * 100 >= (total - common) * percent) & (parts[:, None] != others))
    return pd.DataFrame({"a": np.minimum(parts[i], others[j]), "b": np.maximum(parts[i], others[j])}).drop_duplicates()


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different components whose documents share a bucket, as pairs of components."""
    nodes = materialize(_neighbourhoods(members), "near-duplicates")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = nodes.join(sets, "node").select("part", "hood", "block", "shingles", other)
    blocks = dealt.select("part", "hood", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return blocks.groupBy("hood", "low", "high").applyInPandas(lambda group: _block_links(group, percent), "a long, b long")


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Returns one row per row of ``docs``: the id, ``n_shingles``
    (the size of its set), ``component_id`` (the smallest id among the documents
    reachable over links, itself included) and ``kept`` (whether the id is that
    smallest id). A text that is null, empty or blank has no shingles and no
    links. Rows that repeat an id are kept as rows; a null id is never the
    smallest id unless its whole group lacks ids, and then ``component_id`` is
    null and ``kept`` true. An empty table gives an empty result. Other columns
    are ignored, whatever their names.
    """
    return _marked(docs, id_column, text_column, percent, width).drop("_code")


def _marked(docs: DataFrame, id_column: str, text_column: str, percent: int, width: int = 5) -> DataFrame:
    """The rows of ``link_documents``, with the hash of each text as ``_code``."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("code", F.xxhash64("text"))
    prints = materialize(_fingerprints(docs, width, band_rows(percent / 100)), "near-duplicates")
    nodes = materialize(
        prints.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("low"), *(F.first(c).alias(c) for c in ("id", "code", "n", "keys"))),
        "near-duplicates",
    )
    entries = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    members = materialize(entries.join(shared, "key").withColumn("part", F.col("node")), "near-duplicates")
    sets = materialize(_sets(_owners_texts(docs, nodes, members), width), "near-duplicates")

    parts = None
    for turn in range(TURNS):
        pairs = materialize(_candidates(members, turn, percent), "near-duplicates")
        links = materialize(_confirmed(pairs, sets, percent), "near-duplicates")
        parts = connected_components(links, parts)
        members = materialize(_mixed_buckets(_placed(members, parts)), "near-duplicates")
    rest = materialize(_remaining_links(members, sets, percent), "near-duplicates")
    if not rest.isEmpty():
        parts = connected_components(rest, parts)
    placed = _placed(nodes.select("node", "low"), parts)
    lowest = placed.groupBy("part").agg(F.min("low").alias("component_id"))
    labelled = prints.join(placed.select("node", "part").join(lowest, "part"), "node", "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"), F.col("code").alias("_code")
    )


def _placed(nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """Set ``part``: the component of each node."""
    return relabel(nodes.withColumn("part", F.col("node")), "part", parts)


def _owners_texts(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each node that shares a bucket."""
    owners = nodes.join(members.select("node").distinct(), "node").select("node", F.col("id").alias("owner"), F.col("code").alias("owned"))
    if owners.count() <= BROADCAST_NODES:
        owners = F.broadcast(owners)
    texts = docs.join(owners, docs["id"].eqNullSafe(owners["owner"]) & (docs["code"] == owners["owned"]))
    return texts.groupBy("node").agg(F.first("text").alias("text"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows come back whole, with all columns of ``docs``. Documents without words
    or without an id have no group and all stay; of rows that repeat both id and text one stays.
    """
    marks = _marked(docs, id_column, text_column, percent)
    gone = materialize(marks.where("not kept").select(id_column, "_code").distinct(), "near-duplicates")
    alone = F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())
    kept = docs.withColumn("_code", F.xxhash64(text_column)).join(gone, [id_column, "_code"], "left_anti").select("*", alone.alias("_alone"))
    return kept.dropDuplicates([id_column, "_alone", "_code"]).select(*docs.columns)
