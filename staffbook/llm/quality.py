"""Document quality from a conditional random field over lines.

A linear chain labels every line of a text good or bad, from what the line, the
one before and the one after look like, and from its neighbours' labels. The
forward-backward marginals of the lines, weighted by their length, give the
document's share of good text, and a logistic curve turns it into a score.

Only documents carry labels, so training finds the lines' labels itself: lines
of good documents are good; those of bad ones start as bad and are labelled
anew after each fit, but the worst line of a bad document stays bad. Training
reads at most ``SAMPLE`` labelled documents of each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize

SAMPLE = 3_000
#: Lines of one document that training looks at; scoring reads all.
TRAINED_LINES = 200
_OWN = 9
_FENCES = "|{}<>[]\\_=~^"
_MARKS = "%$#&*@+!?"


def line_features(line: str) -> tuple[float, ...]:
    """How a line looks: numbers from 0 to about 1."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (_OWN - 1)
    n, size = len(words), len(line)
    return (
        0.0,
        min(1.0, 3 * sum(map(line.count, _MARKS)) / n),
        min(1.0, 3 * sum(map(line.count, _FENCES)) / n),
        sum(map(str.isupper, words)) / n,
        1 - len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        min(1.0, size / n / 20),
        min(1.0, n / 40),
        sum(map(str.isdigit, words)) / n,
    )


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours, and the lines' lengths."""
    lines = (text or "").split("\n")
    own = np.array([line_features(x) for x in lines])
    seen: dict[str, int] = {}
    for x in lines:
        seen[x] = seen.get(x, 0) + 1
    repeated = np.array([[float(seen[x] > 1 and bool(x.strip()))] for x in lines])
    own = np.hstack([own, own[:, 1:6] > 0.2, repeated])
    edge = np.zeros((1, own.shape[1]))
    wide = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))])
    return wide, np.array([len(x) + 1.0 for x in lines])


def marginals(lean: list[np.ndarray], links: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Chance of "good" for every line, and how often each pair of labels is expected in a row.

    ``lean``: log odds of each line by itself, one array for each document;
    ``links``: 2 x 2 log weights of neighbouring labels. All documents move on
    together, line by line; short ones drop out early.
    """
    order = sorted(range(len(lean)), key=lambda i: -len(lean[i]))
    sizes = np.array([len(lean[i]) for i in order])
    longest = int(sizes[0]) if len(sizes) else 0
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    flat = np.concatenate([lean[i] for i in order]) if len(order) else np.empty(0)
    unary = np.stack([np.zeros_like(flat), flat], axis=1)
    unary = np.exp(unary - unary.max(axis=1, keepdims=True))
    step, ahead, behind = np.exp(links - links.max()), np.ones_like(unary), np.ones_like(unary)
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(longest)]  # documents with more than t lines
    for t in range(longest):
        at = starts[: active[t]] + t
        now = unary[at] if t == 0 else (ahead[at - 1] @ step) * unary[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        after = unary[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * step * after[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = after @ step.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(axis=1) if len(both) else flat
    out: list[np.ndarray] = [good] * len(lean)
    for place, i in enumerate(order):
        out[i] = good[starts[place] : starts[place] + sizes[place]]
    return out, pairs


@dataclass
class Model:
    weights: np.ndarray
    links: np.ndarray
    slope: float
    bias: float

    def good_share(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The good part of each document's length."""
        good, _ = marginals([x @ self.weights for x, _ in docs], self.links)
        return np.array([float(g @ size / size.sum()) for g, (_, size) in zip(good, docs)])

    def score(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return _logistic(self.slope * self.good_share(docs) + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_chain(docs: list, labels: list[np.ndarray], weight: np.ndarray, weights: np.ndarray, links: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the lines' labels, by gradient steps scaled for each weight (Adam)."""
    features = np.vstack([x for x, _ in docs])
    per_line = np.concatenate([np.full(len(y), w) for y, w in zip(labels, weight)])
    target = np.concatenate(labels)
    seen = np.zeros((2, 2))
    for y in labels:
        np.add.at(seen, (y[:-1].astype(int), y[1:].astype(int)), 1)
    params = np.concatenate([weights, links.ravel()])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, steps + 1):
        weights, links = params[:-4], params[-4:].reshape(2, 2)
        good, pairs = marginals([x @ weights for x, _ in docs], links)
        slope = np.concatenate([features.T @ ((target - np.concatenate(good)) * per_line) / per_line.sum(), ((seen - pairs) / max(seen.sum(), 1)).ravel()]) - 1e-4 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return params[:-4], params[-4:].reshape(2, 2)


def fit(texts: list[str | None], good: np.ndarray) -> Model:
    """Train on labelled texts; ``good`` holds 1 or 0 for each."""
    docs = [tuple(part[:TRAINED_LINES] for part in document_lines(t)) for t in texts]
    width = document_lines("")[0].shape[1]
    weights, links = np.zeros(width), np.zeros((2, 2))
    if not 0 < good.sum() < len(good):
        return Model(weights, links, 0.0, 2.0 if len(good) == 0 or good.sum() else -2.0)
    labels = [np.full(len(x), float(y)) for (x, _), y in zip(docs, good)]
    balance = np.where(good == 1, 0.5 / good.sum(), 0.5 / (1 - good).sum()) * len(good)
    for _ in range(3):
        weights, links = _fit_chain(docs, labels, balance, weights, links, 60)
        chance, _ = marginals([x @ weights for x, _ in docs], links)
        for i in np.flatnonzero(good == 0):
            labels[i] = (chance[i] > 0.5).astype(float)
            labels[i][chance[i].argmin()] = 0.0
    share = Model(weights, links, 0.0, 0.0).good_share(docs)
    slope, bias = 1.0, 0.0
    for _ in range(50):  # Newton steps for a logistic curve, held back a little
        p = _logistic(slope * share + bias)
        x = np.stack([share, np.ones_like(share)], axis=1)
        bend = (x * (p * (1 - p) * balance)[:, None]).T @ x + np.eye(2) * 0.05
        slope, bias = np.array([slope, bias]) + np.linalg.solve(bend, x.T @ ((good - p) * balance) - 0.05 * np.array([slope, bias]))
    return Model(weights, links, float(slope), float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample: ``labels`` has ``doc_id`` and ``quality`` (1, 0 or null)."""
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    picked = marks.where("quality = 1").orderBy(order).limit(SAMPLE).unionAll(marks.where("quality = 0").orderBy(order).limit(SAMPLE))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text"), "quality").toPandas()
    return fit([t if isinstance(t, str) else None for t in sample["text"]], sample["quality"].to_numpy(np.float64))


def quality(model: Model, text: Column) -> Column:
    """Score of each text from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score([document_lines(t) for t in texts[i : i + 500]]) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from 0.5 on).

    One row per row of ``docs``, repeated ids included. Labels of the held-out
    third are never read.
    """
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    model = train(docs, labels.where(~fold))
    rows = docs.select("doc_id", fold.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
