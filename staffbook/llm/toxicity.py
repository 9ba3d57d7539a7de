"""Toxicity scores by weak supervision.

Many voters look at a text: words of a lexicon, words and word beginnings that
toxic samples use far more often than clean ones, and a few patterns of style.
Each votes "toxic" or abstains. A generative label model estimates from the
votes how accurate each voter is and which voters repeat each other, and gives
every sampled text a posterior label. A linear classifier over a wider set of
words and word beginnings is trained on these labels and scores every document.

Training reads at most ``TOXIC_SAMPLE`` + ``CLEAN_SAMPLE`` labelled documents,
chosen by a hash of their ids. Scoring reads whole texts, one pass, no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize

TOXIC_SAMPLE, CLEAN_SAMPLE = 4_000, 12_000
#: Most voters and most classifier features taken from the samples.
VOTERS, FEATURES = 120, 600
#: Lengths of the word beginnings that may become features, written as "begi*".
BEGINNINGS = (3, 4, 5, 6, 7)
#: Insults that vote from the start, whatever the samples hold.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers scum trash clown worthless pathetic disgusting "
    "imbecile vermin filth retard bastard bitch asshole fuck fucking shit whore slut"
).split()
#: Patterns of style that may or may not go with toxicity; the label model finds out.
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}(?:\W+[A-Z]{2,}){4}"),
    "exclaiming": re.compile(r"!{3,}"),
    "addressing": re.compile(r"(?i)\byou(?: are|'re)? (?:an? )?(?:\w+ )?(?:%s)\b" % "|".join(INSULTS)),
}
_WORD = re.compile(r"[^\W\d_]+")


class Lookup(dict):
    """Word -> numbers of the features it shows; emptied when it has grown large."""

    def __init__(self, features: Iterable[str]):
        self.numbers = {f: i for i, f in enumerate(features)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 200_000:
            self.clear()
        names = (word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n))
        value = self[word] = tuple(self.numbers[x] for x in names if x in self.numbers)
        return value


def shown(text: str | None, lookup: Lookup) -> set[int]:
    """Numbers of the features that a text shows."""
    if not text:
        return set()
    found = {i for word in set(_WORD.findall(text.lower())) for i in lookup[word]}
    return found | {lookup.numbers[k] for k, p in PATTERNS.items() if k in lookup.numbers and p.search(text)}


def _all_features(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}


@dataclass
class Model:
    """A linear score over features: logistic(bias + the sum of the shown features' weights)."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: str | None, lookup: Lookup) -> float:
        total = self.bias + sum(self.weights[i] for i in shown(text, lookup))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _counts(sample: DataFrame, least: int, only: list[str] | None = None) -> pd.Series:
    """In how many texts each feature occurs, for those in ``least`` texts or more, or those given."""
    wanted = None if only is None else frozenset(only)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = _all_features(text)
                seen.update(found if wanted is None else found & wanted)
        names = np.array(list(seen), object)
        sizes = np.fromiter(seen.values(), np.int64, len(seen))
        for i in range(0, len(names), 50_000):
            yield pd.DataFrame({"feature": pd.Series(names[i : i + 50_000], dtype=object), "n": sizes[i : i + 50_000]})

    counted = sample.select("text").mapInPandas(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).toPandas().set_index("feature")["n"]


def _matrix(sample: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features shown by each sampled text, and its given label."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = Lookup(features)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "shown": [sorted(shown(t, lookup)) for t in batch["text"]]})

    rows = sample.select("toxic", "text").mapInPandas(run, "toxic int, shown array<int>").toPandas()
    votes = np.zeros((len(rows), len(features)), np.float32)
    for i, found in enumerate(rows["shown"]):
        votes[i, found] = 1
    return votes, rows["toxic"].to_numpy(np.float64)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of "toxic" for each row of votes.

    Expectation maximisation over each voter's rate of voting among toxic and
    among clean texts, from the labels in ``start``. The person who gave the
    labels is a voter too, whose accuracy is estimated like the others', and a
    row on which the rest are silent counts as a vote of its own. Voters that
    agree within a class beyond chance share one voice: each counts by one over
    the sum of its squared correlations.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0, start, 1 - start]).astype(np.float64)
    share = np.clip(start.mean(), 0.01, 0.99)
    toxic = start.copy()
    for _ in range(rounds):
        rate1 = (toxic @ votes + 0.5 * votes.mean(axis=0)) / (toxic.sum() + 0.5)
        rate0 = ((1 - toxic) @ votes + 0.5 * votes.mean(axis=0)) / ((1 - toxic).sum() + 0.5)
        rest = votes - np.outer(toxic, rate1) - np.outer(1 - toxic, rate0)
        cover = rest.T @ rest
        spread = np.sqrt(np.maximum(np.diag(cover), 1e-9))
        voice = 1 / np.maximum(((cover / np.outer(spread, spread)).clip(0) ** 2).sum(axis=1), 1)
        weight = voice * np.log((rate1 + 1e-6) / (rate0 + 1e-6))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + votes @ weight, -30, 30)))
    return toxic


def fit_linear(shown: np.ndarray, target: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps with momentum."""
    weights, bias = np.zeros(shown.shape[1], np.float32), 0.0
    speed, lift = np.zeros_like(weights), 0.0
    half = 0.5 / max(target.sum(), 1) * target + 0.5 / max((1 - target).sum(), 1) * (1 - target)  # classes weigh alike
    for _ in range(steps):
        gap = ((1 / (1 + np.exp(-np.clip(shown @ weights + bias, -30, 30))) - target) * half).astype(np.float32)
        speed = 0.9 * speed - 2 * (shown.T @ gap + ridge * weights)
        lift = 0.9 * lift - 2 * float(gap.sum())
        weights, bias = weights + speed, bias + lift
    return weights, bias


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the voters, the label model and the classifier.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``
    (0, 1 or null), and should hold the rows to learn from only. Without a
    single toxic label the model scores by the fixed insults alone.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    picked = marks.where("toxic = 1").orderBy(order).limit(TOXIC_SAMPLE).unionAll(marks.where("toxic = 0").orderBy(order).limit(CLEAN_SAMPLE))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text"), "toxicity")
    bad, fine = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_bad, n_fine = bad.count(), fine.count()
    fixed = [*INSULTS, *PATTERNS]
    if not n_bad or not n_fine:
        return Model(fixed, np.array([4.0] * len(INSULTS) + [0.0] * len(PATTERNS)), -2.0)

    in_bad = _counts(bad, max(3, n_bad // 400))
    in_fine = _counts(fine, 1, list(in_bad.index)).reindex(in_bad.index).fillna(0)
    often_bad, often_fine = (in_bad + 0.1) / (n_bad + 1), (in_fine + 0.1) / (n_fine + 1)
    lean = np.log(often_bad / often_fine)
    worth = (lean * often_bad).where(lean > np.log(5)).dropna().sort_values(ascending=False, kind="stable")
    features = list(dict.fromkeys([*fixed, *worth.index[:FEATURES]]))
    matrix, given = _matrix(sample, features)
    votes = matrix[:, : len(fixed) + VOTERS]
    weights, bias = fit_linear(matrix, label_model(votes, given))
    return Model(features, weights.astype(np.float64), bias)


def toxicity(model: Model, text: Column) -> Column:
    """Score of each text from 0 to 1; a null or empty text shows no feature and scores the same low value."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lookup = Lookup(model.features)
        return pd.Series([model.score(t, lookup) for t in texts], dtype="float64")

    return score(text)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold that training must not read."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def learnable(labels: DataFrame, parts: int = 5, part: int = 0) -> DataFrame:
    """Labels outside the held-out fold."""
    return labels.where(~held_out(F.col("doc_id"), parts, part))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from 0.5 on).

    One row per row of ``docs``, repeated ids included. Only labels outside the
    held-out fold are read.
    """
    score = toxicity(train(docs, learnable(labels)), F.col("text"))
    rows = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    model = train(docs, learnable(labels))
    return docs.withColumn("_toxicity", toxicity(model, F.col("text"))).where("_toxicity < 0.5").select(*docs.columns)
