"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet
the targets, the one closest to "take every document once" (in relative
entropy, with at most ``MOST`` copies) tilts each document exponentially by its
size: rate = min(MOST, exp(tilt of its source * size)). The tilts solve a convex
dual problem, one number per source, found by Newton steps. Each step is a
distributed sum over a table of document counts per source and size, which is
far smaller than the documents.

Rates become whole copies from the largest sizes to the smallest; what rounding
leaves over at one size is passed on to the next, so that a source ends within
about a small document of its target. Which of several documents of equal size
get the extra copy is decided by a hash of their ids, so reruns agree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.workspace import materialize

#: Most copies of a document, and so most of a source's target.
MOST = 2
STEPS = 60
#: Groups of source and size up to this many are broadcast (32 MB); more are joined by a shuffle.
BROADCAST_GROUPS = 500_000


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Runs of characters other than ASCII white space; 0 for null."""
    return pd.Series([len(t.encode("utf-8", "replace").split()) if t else 0 for t in texts], dtype="int64")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No source gets more than ``MOST`` times what it
    has; the excess goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, active = share * sum(sizes.values()), order
    while active:
        unit = left / sum(weight[s] for s in active)
        full = [s for s in active if unit * weight[s] > MOST * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in active}
        targets |= {s: float(MOST * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        active = [s for s in active if s not in targets]
    return targets


def _solve(groups: DataFrame, sizes: dict, targets: dict) -> dict[str | None, float]:
    """The tilt of each source: Newton steps on the dual, kept inside a shrinking bracket."""
    spark = groups.sparkSession
    low, high = {s: -math.inf for s in sizes}, {s: math.inf for s in sizes}
    tilt = {s: math.inf if targets[s] >= MOST * sizes[s] else 0.0 for s in sizes}
    open_ = {s for s in sizes if sizes[s] and math.isfinite(tilt[s])}
    for _ in range(STEPS):
        if not open_:
            break
        now = spark.createDataFrame([(s, tilt[s]) for s in open_], "source string, tilt double")
        rate = F.least(F.exp("x"), F.lit(float(MOST)))
        slope = F.when(F.exp("x") < MOST, F.exp("x")).otherwise(0.0)
        sums = (
            groups.join(F.broadcast(now.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("x", F.least(F.col("tilt") * F.col("size"), F.lit(50.0)))
            .groupBy("source")
            .agg(F.sum(rate * F.col("size") * F.col("n")).alias("words"), F.sum(slope * F.col("size") * F.col("size") * F.col("n")).alias("slope"))
        )
        for source, words, bend in sums.collect():
            gap = words - targets[source]
            if abs(gap) <= 1e-6 * max(targets[source], 1):
                open_.discard(source)
                continue
            (high if gap > 0 else low)[source] = tilt[source]
            step = tilt[source] - gap / bend if bend else math.nan
            if not low[source] < step < high[source]:  # also when step is not a number
                a, b = low[source], high[source]
                step = (a + b) / 2 if math.isfinite(a + b) else (2 * a + 1e-4 if math.isfinite(a) else 2 * b - 1e-4)
            tilt[source] = step
    return tilt


def _rounded(groups: DataFrame, tilt: dict, targets: dict, sizes: dict) -> DataFrame:
    """Copies that all documents of a source and size get (``base``), and how many of them get one more."""
    named = {s: (tilt[s], sizes[s], targets[s]) for s in tilt}

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        slope, source_size, target = named[None if pd.isna(key[0]) else key[0]]
        rows = rows.sort_values("size", ascending=False)
        size, n = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        rates = np.full(len(size), float(MOST)) if math.isinf(slope) else np.minimum(MOST, np.exp(np.minimum(slope * size, 50)))
        base = np.where(size > 0, np.floor(rates), 1).astype(np.int64)
        extra, over = np.zeros(len(size), np.int64), 0.0
        for i in np.flatnonzero((size > 0) & (base < MOST)):
            over += (rates[i] - base[i]) * n[i] * size[i]
            extra[i] = min(n[i], max(0, round(over / size[i])))
            over -= float(extra[i] * size[i])
        return rows.assign(base=base, extra=extra, source_size=source_size, target=target)

    return groups.groupBy("source").applyInPandas(run, "source string, size long, n long, base long, extra long, source_size long, target double")


def _by_group(left: DataFrame, right: DataFrame, how: str = "inner", also: Column | None = None) -> DataFrame:
    """Join on equal source, null included, and equal size."""
    right = right.withColumnsRenamed({"source": "_source", "size": "_size"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return left.join(right, same if also is None else same & also, how).drop("_source", "_size")


def _last_turns(sized: DataFrame, counts: DataFrame) -> DataFrame:
    """The turn of the last document that gets an extra copy, for groups where only some do.

    Documents are counted in slices of the turn's range first; only the slice
    that holds the last one is ranked, so no task ranks a large group.
    """
    some = counts.where("extra > 0 and extra < n").select("source", "size", "extra", F.ceil(F.col("n") / 10_000).alias("slices"))
    slot = F.floor((F.col("turn") / 2.0**64 + 0.5) * F.col("slices"))
    members = _by_group(sized, some).select("source", "size", "turn", "extra", slot.alias("slot"))
    upto = Window.partitionBy("source", "size").orderBy("slot")
    slots = members.groupBy("source", "size", "extra", "slot").agg(F.count("*").alias("has")).withColumn("upto", F.sum("has").over(upto))
    last = slots.where("upto >= extra and upto - has < extra").select("source", "size", F.col("slot").alias("last"), (F.col("extra") - F.col("upto") + F.col("has")).alias("need"))
    edge = _by_group(members, last, also=F.col("slot") == F.col("last")).select("source", "size", "turn", "need")
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy("turn"))
    return edge.withColumn("rank", rank).where("rank = need").select("source", "size", F.col("turn").alias("last"))


def with_copies(docs: DataFrame, id_column: str = "doc_id", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Add ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (of the source) and ``mix_copies``.

    ``docs`` has the id, ``text`` and ``source``; a null source is a source of
    its own, and a null text has size 0. Documents of size 0 count once. Rows
    that repeat both id and size get equal copies. The sources are the components of the mixture:
    a few numbers for each pass through the calling process.
    """
    turn = F.xxhash64(F.col(id_column).cast("string"))
    sized = materialize(docs.select("source", word_count("text").alias("size"), turn.alias("turn")), "mixing")
    groups = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing")
    sizes = {r[0]: r[1] for r in groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = source_targets(sizes, weights, share)
    counts = materialize(_rounded(groups, _solve(groups, sizes, targets), targets, sizes), "mixing")
    last = _last_turns(sized, counts)
    plan = _by_group(counts, last, "left").select(
        F.col("source").alias("_source"),
        F.col("size").alias("_size"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.col("base").alias("_base"),
        F.when(F.col("extra") == F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("last")).alias("_last"),
    )
    plan = materialize(plan, "mixing")
    if plan.count() <= BROADCAST_GROUPS:
        plan = F.broadcast(plan)
    rest = docs.withColumn("mix_size", word_count("text")).withColumn("_turn", turn)
    both = rest.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("mix_size") == F.col("_size")))
    copies = F.col("_base") + F.coalesce(F.col("_turn") <= F.col("_last"), F.lit(False)).cast("long")
    return both.withColumn("mix_copies", copies).drop("_source", "_size", "_turn", "_base", "_last")


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, in words."""
    planned = with_copies(docs.select("doc_id", "source", "text"))
    taken = F.col("mix_size") * F.col("mix_copies")
    return planned.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), taken.alias("taken")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns as they are, whatever their names."""
    own = {c: c if c in ("doc_id", "source", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    planned = with_copies(docs.toDF(*own.values()))
    times = F.explode(F.array_repeat(F.lit(0), F.col("mix_copies").cast("int"))).alias("_time")
    return planned.select(*own.values(), times).drop("_time").toDF(*own)
