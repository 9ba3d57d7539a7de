"""Remove passages that an earlier document holds already, byte by byte.

A string of ``length`` bytes is repeated if it also starts in a document with a
smaller id. Repeats are found with a Burrows-Wheeler transform: suffixes that
share their first bytes form intervals, and a breadth-first search extends all
intervals backward by one byte at a time. It meets common prefixes in order of
their length and stops at ``length``: what no boundary has split by then is
repeated.

One transform over everything would not fit a machine, so text is dealt such
that equal strings meet in the same heap:

1. Documents are dealt into groups of bounded size. Every string of ``length``
   bytes is known by an anchor, the part of it with the smallest hash; as
   neighbours mostly share it, a text becomes a short list of anchors.
2. Anchors meet by hash. One that occurs once in the whole corpus cannot lie in
   a repeat, and its text stays where it is.
3. Around the other anchors each group cuts its distinct snippets. They meet by
   anchor and are searched with the transform.
4. The groups learn which of their strings an earlier document holds, and remove
   the bytes that these cover.

A group sends a snippet once, however many of its documents hold it, so copies
cost little. An anchor that occurs very often, such as a common line in ever
different surroundings, is replaced by the strings themselves as anchors, which
spreads it over all heaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in one group of documents, and in one transform, in bytes.
GROUP_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
#: Occurrences beyond which an anchor is replaced by the strings around it.
OFTEN = 10_000
#: Stands between texts; no byte of UTF-8 has this value.
GAP = 255
_STEP = 1 << 16
_LAST_ID = np.iinfo(np.int64).max

_rng = np.random.default_rng(20250113)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = _rng.integers(0, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fold(x: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """Join every ``width`` values in a row into one, by doubling; the last two parts may overlap."""
    size = 1
    while size * 2 <= width:
        x = join(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return join(x[:-rest], x[rest:]) if rest else x


def _hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * _ODD[0] + b
    return (mixed ^ (mixed >> np.uint64(31))) * _ODD[1]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` numbers, for all starts in turn."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Snippets(NamedTuple):
    """Places in a text that share an anchor: its code, a hash of their text, where the first string starts, how many do."""

    codes: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def _codes(hashes: np.ndarray, heaps: int) -> np.ndarray:
    """The heap (upper half) and a key in it (lower half) of each anchor."""
    heap = (hashes & np.uint64(0xFFFFFF)) % np.uint64(heaps)
    return heap << np.uint64(32) | (hashes >> np.uint64(24)) & np.uint64(0xFFFFFFFF)


def cut(text: np.ndarray, length: int, heaps: int) -> Snippets:
    """All strings of ``length`` bytes, in runs of neighbours with the same anchor."""
    part, width = length // 2, _STEP + length - 1
    rising, falling = _powers(int(_ODD[0]), width), _powers(pow(int(_ODD[0]), -1, 2**64), width)
    found = []
    for low in range(0, len(text) - length + 1, _STEP):
        piece = text[low : low + width]
        values = _BYTE[piece]
        anchors = fold(fold(values, part, _hashed), length - part + 1, np.minimum)
        whole = ~fold(piece == GAP, length, np.logical_or)
        first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])])
        count = np.diff(np.r_[first, len(anchors)])
        first, count = first[whole[first]], count[whole[first]]
        sums = np.r_[np.uint64(0), np.cumsum(values * rising[: len(piece)])]
        hashes = (sums[first + count + length - 1] - sums[first]) * falling[first]
        found.append(Snippets(_codes(anchors[first], heaps), hashes, first + low, count))
    none = Snippets(*(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)))
    return Snippets(*map(np.concatenate, zip(none, *found)))


def one_by_one(text: np.ndarray, runs: Snippets, length: int, heaps: int) -> Snippets:
    """The strings of ``runs``, each as an anchor of its own."""
    places = _each(runs.places, runs.counts)
    rising = _powers(int(_ODD[0]), length)
    hashes = [(_BYTE[text[some[:, None] + np.arange(length)]] * rising).sum(axis=1, dtype=np.uint64) for some in np.array_split(places, len(places) // 10_000 + 1)]
    own = np.concatenate(hashes)
    return Snippets(_codes(_hashed(own, own >> np.uint64(32)), heaps), own, places, np.ones(len(places), np.int64))


class _Group:
    """Documents of one group, in a fixed order: their ids, and their texts in one buffer."""

    def __init__(self, rows: pd.DataFrame, length: int, heaps: int):
        order = sorted(range(len(rows)), key=list(zip(rows["id"], rows["text"])).__getitem__)
        self.rows = rows.iloc[order]
        self.length, self.heaps = length, heaps
        self.starts = np.cumsum([0, *(len(t) + 1 for t in self.rows["text"])])[:-1]
        self.text = np.frombuffer(bytes([GAP]).join(self.rows["text"]), np.uint8)
        self.runs = cut(self.text, length, heaps)

    def compare(self, states: np.ndarray) -> None:
        """Keep what surrounds anchors found elsewhere; ``states``: 0 alone, 1 shared, 2 often, for each distinct anchor.

        ``which`` numbers the distinct snippets by code and hash; ``shown`` is one
        place for each of them, in the document with the smallest id.
        """
        state = states[np.unique(self.runs.codes, return_inverse=True)[1]] if len(states) else np.empty(0)
        shared, often = (Snippets(*(column[state == s] for column in self.runs)) for s in (1, 2))
        self.runs = Snippets(*map(np.concatenate, zip(shared, one_by_one(self.text, often, self.length, self.heaps))))
        self.ids = self.rows["id"].to_numpy()[np.searchsorted(self.starts, self.runs.places, "right") - 1]
        self.shown, self.which = distinct(self.ids, self.runs.hashes, self.runs.codes)


def distinct(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct combination of keys, in order of the last, the row with the smallest id; and each row's combination."""
    order = np.lexsort((ids, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _by_heap(codes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The heaps that sorted codes belong to."""
    heaps, first = np.unique(codes >> np.uint64(32), return_index=True)
    for heap, start, stop in zip(heaps.tolist(), first, [*first[1:], len(codes)]):
        yield heap, slice(start, stop)


def backward_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``text`` and number the groups that share their first ``length`` bytes.

    Returns the places in order and the number of each one's group.
    """
    n = len(text)
    padded = np.r_[text, np.full(8, GAP, np.uint8)]
    key = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(key)
        if size >= length:
            break
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
        key = rank << np.uint64(32)
        key[:-size] |= rank[size:]
        size *= 2

    before = text[order - 1]
    extended = np.argsort(before, kind="stable").astype(np.int32)
    first = before[extended]
    split = np.r_[True, first[1:] != first[:-1]]
    joined = np.flatnonzero(~split).astype(np.int32)
    above, below = extended[joined - 1], extended[joined]
    for _ in range(1, length):
        group = np.cumsum(split, dtype=np.int32)
        apart = group[above] != group[below]
        split[joined[apart]] = True
        joined, above, below = joined[~apart], above[~apart], below[~apart]
        if not len(joined):
            break
    return order, np.cumsum(split) - 1


def earliest_holders(text: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """The smallest id that holds each string of ``length`` bytes, for all strings of all snippets in turn.

    ``text`` holds the snippets with a gap after each, ``sizes`` their sizes with the gap.
    """
    order, group = backward_groups(text, length)
    owner = np.repeat(ids, sizes)
    lowest = np.minimum.reduceat(owner[order], np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
    holder = np.empty(len(text), np.int64)
    holder[order] = lowest[group]
    return holder[_each(np.cumsum(sizes) - sizes, sizes - length)]


def _search(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each group's snippets in one heap: which strings does a document before the snippet's own hold?"""
    parts = [[np.frombuffer(value, kind) for value in rows[name]] for name, kind in (("keys", np.uint32), ("hashes", np.uint64), ("ids", np.int64), ("counts", np.uint32))]
    keys, hashes, ids, counts = map(np.concatenate, parts)
    text, sizes = np.frombuffer(b"".join(rows["text"]), np.uint8), counts.astype(np.int64) + length
    starts = np.cumsum(sizes) - sizes
    shown, which = distinct(ids, hashes, keys)
    # Blocks end where a new anchor begins.
    block = np.cumsum(sizes[shown]) // BLOCK_BYTES
    same = np.r_[False, keys[shown][1:] == keys[shown][:-1]]
    edges = np.flatnonzero(np.r_[True, (block[1:] != block[:-1])])
    edges = np.unique([e + np.argmin(np.r_[same[e:], False]) for e in edges])
    holders = []
    for some in np.split(shown, edges[1:]):
        holders.append(earliest_holders(text[_each(starts[some], sizes[some])], sizes[some], ids[some], length))
    holder, counts = np.concatenate(holders), counts.astype(np.int64)
    begins = (np.cumsum(counts[shown]) - counts[shown])[which]
    told, low = [], 0
    for part in parts[0]:
        own = slice(low, low := low + len(part))
        told.append((holder[_each(begins[own], counts[own])] < np.repeat(ids[own], counts[own])).tobytes())
    return pd.DataFrame({"group": rows["group"], "heap": rows["heap"], "step": 2, "told": told})


def _told(replies: pd.DataFrame, step: int) -> np.ndarray:
    """What all heaps told a group in one step, in the order of its codes."""
    rows = replies[replies["step"] == step].sort_values("heap")
    return np.frombuffer(b"".join(rows["told"]), np.uint8)


_REPLY = "group int, heap int, step int, told binary"


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts in a document with a smaller id.

    Texts count as UTF-8 bytes. Strings are judged on the texts as given, not on
    what is left of them. Returns one row per row of ``docs``: the id,
    ``n_bytes``, ``n_removed``, ``spans`` (start and end of each removed run) and
    ``kept`` (the remaining bytes; a cut may fall inside a character). A null text
    counts as empty, and texts shorter than ``length`` stay whole. Ids are whole
    numbers; rows that share an id never shorten each other, and a null id comes
    after all others. An empty table gives an empty result; other columns are
    ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID))
    texts = docs.select(F.col(id_column).cast("string").alias("name"), order.alias("id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    result = ["name", "n_bytes", "n_removed", "spans", "kept"]
    heaps = groups = total // GROUP_BYTES + 1
    dealt = texts.select(F.pmod(F.xxhash64("id", F.xxhash64("text")), F.lit(groups)).cast("int").alias("group"), "name", "id", "text")

    def list_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        codes, counts = np.unique(_Group(rows, length, heaps).runs.codes, return_counts=True)
        keys, counts = codes.astype(np.uint32), np.minimum(counts, OFTEN + 1).astype(np.uint32)
        made = [(rows["group"].iloc[0], heap, keys[at].tobytes(), counts[at].tobytes()) for heap, at in _by_heap(codes)]
        return pd.DataFrame(made, columns=["group", "heap", "keys", "counts"])

    def count_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint32) for k in rows["keys"]]
        distinct_keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]]), len(distinct_keys))
        state = ((counts > 1).astype(np.uint8) + (counts > OFTEN))[place]
        stops = np.cumsum([len(k) for k in keys])
        return pd.DataFrame({"group": rows["group"], "heap": rows["heap"], "step": 1, "told": [s.tobytes() for s in np.split(state, stops[:-1])]})

    def cut_snippets(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(rows):
            group = _Group(rows, length, heaps)
            group.compare(_told(replies, 1))
            codes, hashes, places, counts = (column[group.shown] for column in group.runs)
            ids = group.ids[group.shown]
            for heap, at in _by_heap(codes):
                sizes = counts[at] + length
                text = group.text.take(_each(places[at], sizes), mode="clip")
                text[np.cumsum(sizes) - 1] = GAP
                columns = codes[at].astype(np.uint32), hashes[at], ids[at], counts[at].astype(np.uint32), text
                made.append((rows["group"].iloc[0], heap, *(column.tobytes() for column in columns)))
        return pd.DataFrame(made, columns=["group", "heap", "keys", "hashes", "ids", "counts", "text"])

    def remove(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(rows):
            group, told = _Group(rows, length, heaps), _told(replies, 2).astype(bool)
            group.compare(_told(replies, 1))
            places, counts = group.runs.places, group.runs.counts
            later = group.ids > group.ids[group.shown][group.which]
            repeated = np.zeros(len(group.text) + length, bool)
            repeated[_each(places[later], counts[later]) + length - 1] = True
            shown = counts[group.shown]
            begins = (np.cumsum(shown) - shown)[group.which]
            repeated[_each(places[~later], counts[~later]) + length - 1] = told[_each(begins[~later], counts[~later])]
            covered = fold(repeated, length, np.logical_or)
            for name, text, start in zip(group.rows["name"], group.rows["text"], group.starts):
                gone = covered[start : start + len(text)]
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(edges) else text
                made.append((name, len(text), len(text) - len(kept), edges.reshape(-1, 2).tolist(), kept))
        return pd.DataFrame(made, columns=result)

    anchors = dealt.groupBy("group").applyInPandas(list_anchors, "group int, heap int, keys binary, counts binary")
    known = anchors.groupBy("heap").applyInPandas(count_anchors, _REPLY)
    snippets = dealt.groupBy("group").cogroup(known.groupBy("group")).applyInPandas(cut_snippets, "group int, heap int, keys binary, hashes binary, ids binary, counts binary, text binary")
    repeats = snippets.groupBy("heap").applyInPandas(lambda rows: _search(rows, length), _REPLY)
    answers = known.unionByName(repeats).groupBy("group")
    done = dealt.groupBy("group").cogroup(answers).applyInPandas(remove, "name string, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
    return done.select(F.col("name").cast(id_type).alias(id_column), *result[1:])


def removal_report(docs: DataFrame) -> DataFrame:
    """How much of each document earlier ones hold already, with a hash of what is left."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
