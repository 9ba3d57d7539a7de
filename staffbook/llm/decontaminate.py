"""Benchmark decontamination: word pair seeds, then local alignment.

The benchmark's items are the query set. Passages are aligned with them by
Smith-Waterman over words: +1 for an equal word, -1 for a replaced, missing or
added one. A copy with a quarter of its words replaced scores 0.5 of the item's
length, which is the threshold.

Only stretches that can reach the threshold are aligned. Each edit breaks at
most one run of equal words, so a copy that scores s keeps at least s - 1 of the
item's pairs of neighbouring words. An item therefore needs as many seeds as it
has pairs, less those that a copy may not lose, plus one: whichever pairs the
edits hit, one seed is left. A first pass over the documents counts the pairs,
so that each item's rarest become its seeds; a second pass looks them up.

Items are read in blocks of bounded size, so a large benchmark means more
passes over the documents, never a larger broadcast.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Items with fewer words match only a text that equals them.
LEAST_WORDS = 3
THRESHOLD = 0.5
#: Characters of benchmark text that one pass looks for.
BLOCK_CHARS = 32_000_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words, without punctuation."""
    return _WORD.findall(text.lower()) if text else []


def _pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    return zip(words, words[1:])


def _least_score(item: list[str], threshold: float) -> int:
    """The lowest score at which a passage counts as a copy of the item."""
    return math.ceil(threshold * len(item))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two coded word sequences, and where it ends in ``passage``."""
    places = np.arange(1, len(item) + 1)
    row, best, end = np.zeros(len(item) + 1, np.int64), 0, 0
    for i, word in enumerate(passage):
        new = np.maximum(row[:-1] + np.where(item == word, 1, -1), row[1:] - 1)
        new = np.maximum(np.maximum.accumulate(new + places) - places, 0)  # gaps in the passage
        row[1:] = new
        top = int(new.max())
        if top > best:
            best, end = top, i + 1
    return best, end


def _pair_counts(docs: DataFrame, pairs: set) -> Counter:
    """How often each pair occurs in the texts; the result is as small as the benchmark block."""
    known = docs.sparkSession.sparkContext.broadcast({g: i for i, g in enumerate(pairs)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, seen = known.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(index[g] for g in _pairs(words_of(text)) if g in index)
        yield pd.DataFrame({"pair": list(seen), "n": list(seen.values())}, dtype="int64")

    counts = docs.mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    by_index = dict(zip(counts["pair"], counts["n"]))
    return Counter({g: int(by_index.get(i, 0)) for g, i in known.value.items()})


def _seeds(items: list[list[str]], counts: Counter, threshold: float) -> dict:
    """Seed -> (item, place) pairs: each item's rarest, so many that every copy holds one."""
    seeds = defaultdict(list)
    for k, words in enumerate(items):
        pairs = sorted(enumerate(_pairs(words)), key=lambda x: (counts[x[1]], x[0]))
        for place, pair in pairs[: len(words) - _least_score(words, threshold) + 1]:
            seeds[pair].append((k, place))
    return dict(seeds)


def _stretches(words: list[str], seeds: dict, items: list[list[str]], threshold: float) -> dict[int, list[list[int]]]:
    """By item, the merged stretches of the text that its seeds point to, with room for all words that a copy may add."""
    found: dict[int, list[list[int]]] = defaultdict(list)
    for at, pair in enumerate(_pairs(words)):
        for k, place in seeds.get(pair, ()):
            slack = len(items[k]) - _least_score(items[k], threshold)
            low, high = max(0, at - place - slack), at - place + len(items[k]) + slack
            if found[k] and low <= found[k][-1][1]:
                found[k][-1] = [min(low, found[k][-1][0]), max(high, found[k][-1][1])]
            else:
                found[k].append([low, high])
    return found


def find_leaks(text: str | None, seeds: dict, items: list[list[str]], whole: dict, threshold: float) -> list[tuple[int, float, int, int]]:
    """(item, score, first word, word after the last) of each item that the text holds, at its best place."""
    words = words_of(text)
    leaks = [(k, 1.0, 0, len(words)) for k in whole.get(tuple(words), ())]
    for k, places in _stretches(words, seeds, items, threshold).items():
        item = items[k]
        codes = {w: c for c, w in enumerate(dict.fromkeys(item))}
        coded = np.array([codes[w] for w in item])
        least, have, best = _least_score(item, threshold), Counter(_pairs(item)), (0, 0, 0)
        for low, high in places:
            part = words[low:high]
            if sum((Counter(p for p in _pairs(part) if p in have) & have).values()) < least - 1:
                continue  # too few common pairs for any alignment to reach the threshold
            passage = np.array([codes.get(w, -1) for w in part])
            score, end = align(coded, passage)
            if score > best[0]:
                _, length = align(coded[::-1], passage[:end][::-1])
                best = (score, low + end - length, low + end)
        if best[0] >= least:
            leaks.append((k, best[0] / len(item), best[1], best[2]))
    return sorted(leaks)


def _matcher(docs: DataFrame, block: pd.DataFrame, item_type: T.DataType, threshold: float) -> Callable[[Column], Column]:
    """A column function from a text to its leaks from one block of items."""
    texts = [words_of(t) for t in block["text"]]
    items = [w if len(w) >= LEAST_WORDS else [] for w in texts]
    whole = defaultdict(list)
    for k, words in enumerate(texts):
        if 0 < len(words) < LEAST_WORDS:
            whole[tuple(words)].append(k)
    counts = _pair_counts(docs, {p for w in items for p in _pairs(w)})
    shared = docs.sparkSession.sparkContext.broadcast((_seeds(items, counts, threshold), items, dict(whole), block["item_id"].tolist()))
    leak = T.StructType(
        [
            T.StructField("item_id", item_type),
            T.StructField("score", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("end_word", T.LongType()),
        ]
    )

    @F.pandas_udf(T.ArrayType(leak))
    def leaks(texts: pd.Series) -> pd.Series:
        seeds, items, whole, ids = shared.value
        names = leak.fieldNames()
        return pd.Series([[dict(zip(names, (ids[k], *rest))) for k, *rest in find_leaks(t, seeds, items, whole, threshold)] for t in texts])

    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, text_column: str = "text", name: str = "leaks") -> DataFrame:
    """Add ``name``: the benchmark items that each document holds, as an array.

    Each entry has ``item_id``, ``score`` (1.0 for an exact copy), and the range
    of words, as counted by ``words_of``, that the copy spans. A null or empty
    text, or an item without words, matches nothing. Repeated items are reported
    each. ``benchmark`` has columns ``item_id`` and ``text``. An existing column
    ``name`` is replaced.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    texts = docs.select(F.col(text_column).alias("text"))
    found = [
        _matcher(texts, items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == b).toPandas(), benchmark.schema["item_id"].dataType, threshold)(F.col(text_column))
        for b in range(blocks)
    ]
    return docs.withColumn(name, F.concat(*found) if len(found) > 1 else found[0])


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id") -> DataFrame:
    """One row for each document and each benchmark item that it holds."""
    return with_leaks(docs.select(id_column, "text"), benchmark, threshold).select(id_column, F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return with_leaks(docs, benchmark, threshold, name="_leaks").where(F.size("_leaks") == 0).select(*docs.columns)
