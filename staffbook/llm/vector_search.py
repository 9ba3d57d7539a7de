"""Exact top-k search by inner product with a metric tree (M-tree).

Vectors are compared as integers. One more coordinate gives all of them the
same length, so that the largest inner product is the smallest distance and the
triangle inequality holds. The tree has two levels: routing vectors, and pages
of rows that lie nearest to the same routing vector. Rows are stored in order of
their distance to it (the parent distance), so each page covers a thin ring.

A query's distance to the routing vector and a page's ring bound all scores in
the page. Pages are searched best bound first, and skipped once the bound falls
below the query's k-th best score so far; most scores are never computed.

Routing vectors come from a bounded sample; the rows of a popular one, such as
thousands of equal vectors, spread over as many pages and tasks as they need.
Queries are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.workspace import materialize

#: Rows sampled to choose routing vectors and to start the search, and routing vectors chosen.
SAMPLE, ROUTES = 4_096, 128
PAGE_ROWS = 512
#: Queries that one pass over the tree answers.
QUERY_BLOCK = 20_000


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; ``largest`` bounds their size. Those beyond 64 bits stop at its limits."""
    if largest < 2**52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -(2**63), 2**63 - 1).astype(np.int64)


def _distances(a: np.ndarray, routes: np.ndarray, length: float, query: bool) -> np.ndarray:
    """Distances to the routing vectors after all rows are lifted to ``length`` (squared); queries are not lifted."""
    a, routes = a.astype(np.float64), routes.astype(np.float64)
    own = (a**2).sum(axis=1)
    lifts = np.sqrt(np.maximum(length - (routes**2).sum(axis=1), 0))
    mine = np.zeros(len(a)) if query else np.sqrt(np.maximum(length - own, 0))
    square = (own if query else length)[..., None] if query else np.full((len(a), 1), length)
    return np.sqrt(np.maximum(square + length - 2 * (a @ routes.T + np.outer(mine, lifts)), 0))


def _spread(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those chosen before."""
    points = rows.astype(np.float64)
    chosen, far = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if far.max() <= 0:
            break
        chosen.append(int(far.argmax()))
    return rows[chosen]


class Best:
    """The k best rows of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), -(2**63), np.int64)
        self.ids = np.full((len(queries), k), 2**63 - 1, np.int64)
        self.known = np.zeros((len(queries), k), bool)

    def floor(self) -> np.ndarray:
        """The score that a new row must reach."""
        return np.where(self.known[:, -1], self.scores[:, -1], -(2**63))

    def add(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        valid = ids[None, :] != self.queries[which][:, None]
        useful = (valid & (scores >= self.floor()[which][:, None])).any(axis=0)
        if not useful.any():
            return
        scores, ids, valid = scores[:, useful], ids[useful], valid[:, useful]
        s = np.hstack([self.scores[which], scores])
        i = np.hstack([self.ids[which], np.broadcast_to(ids, scores.shape)])
        v = np.hstack([self.known[which], valid])
        order = np.lexsort((i, ~s, ~v), axis=1)[:, : self.k]  # ~s falls as s rises, without overflow
        self.scores[which], self.ids[which], self.known[which] = (np.take_along_axis(x, order, axis=1) for x in (s, i, v))


def build_tree(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Store ``id`` and ``vector`` (whole numbers) as pages of a metric tree; returns the rows and the routing level."""
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    width, length = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    some = _matrix(sample["vector"], width or 0)
    top = {"width": width or 0, "length": (length or 0.0) * (1 + 1e-9) + 1, "routes": _spread(some, ROUTES) if len(some) else some, "sample": some, "sample_ids": sample["id"].to_numpy(np.int64)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = _distances(_matrix(batch["vector"], top["width"]), top["routes"], top["length"], query=False)
            near = far.argmin(axis=1) if len(far) else np.empty(0, np.int64)
            yield batch.assign(route=near, parent=far[np.arange(len(far)), near])

    placed = vectors.mapInPandas(run, "id long, vector array<long>, route long, parent double")
    return materialize(placed.repartitionByRange("route", "parent", "id").sortWithinPartitions("route", "parent"), "metric-tree"), top


def _pages(batch: pd.DataFrame) -> Iterator[slice]:
    """Runs of rows with one routing vector, of bounded length."""
    route = batch["route"].to_numpy()
    cuts = np.flatnonzero(np.r_[True, route[1:] != route[:-1], True])
    for a, b in zip(cuts, cuts[1:]):
        for start in range(a, b, PAGE_ROWS):
            yield slice(start, min(b, start + PAGE_ROWS))


def _search_block(tree: DataFrame, top: dict, queries: pd.DataFrame, k: int) -> DataFrame:
    ids, asked = queries["id"].to_numpy(np.int64), _matrix(queries["vector"], top["width"])
    largest = top["length"]
    start = Best(ids, k)
    for i in range(0, len(ids), 1_000):
        part = np.arange(i, min(len(ids), i + 1_000))
        start.add(part, _products(asked[part], top["sample"], largest), top["sample_ids"])
    shared = tree.sparkSession.sparkContext.broadcast(
        (ids, asked, start.floor(), _distances(asked, top["routes"], largest, query=True), (asked.astype(np.float64) ** 2).sum(axis=1))
    )
    width = top["width"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked, floors, far, own = shared.value
        best = Best(ids, k)
        for batch in batches:
            rows, names, parent, route = _matrix(batch["vector"], width), batch["id"].to_numpy(np.int64), batch["parent"].to_numpy(), batch["route"].to_numpy()
            pages = list(_pages(batch))
            low, high = (np.array([f(parent[p]) for p in pages]) for f in (np.min, np.max))
            away = far[:, [route[p.start] for p in pages]]
            gap = np.maximum(np.maximum(away - high, low - away), 0)
            bound = (own[:, None] + largest - gap**2) / 2 + 1e-6 * largest + 1
            for j in np.argsort(-bound.max(axis=0)):
                which = np.flatnonzero(bound[:, j] >= np.maximum(floors, best.floor()))
                for i in range(0, len(which), 2_000):
                    part = which[i : i + 2_000]
                    best.add(part, _products(asked[part], rows[pages[j]], largest), names[pages[j]])
        found = np.nonzero(best.known & (best.scores >= floors[:, None]))
        yield pd.DataFrame({"query_id": ids[found[0]], "vec_id": best.ids[found], "score": best.scores[found]})

    return tree.mapInPandas(run, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``asked`` holds.

    ``vectors`` has ``id`` and ``vector`` (whole numbers); rows without either
    take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a row is never its own match.
    Shorter vectors count as if they ended in zeros. With fewer than ``k`` other
    rows, all are returned.
    """
    vectors = materialize(vectors.select("id", "vector").where("id is not null and vector is not null"), "vectors")
    queries = vectors.where(asked)
    tree, top = build_tree(vectors)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas()
        part = materialize(_search_block(tree, top, block, k), "matches")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The five best matches of every fiftieth embedding (``vec_id``, ``embedding``)."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("id") % 50 == 0)
