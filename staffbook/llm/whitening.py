"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

The spectrum of the covariance is built incrementally. Each task starts from
nothing and adds its vectors one by one: a vector, centred on the running mean,
changes the scatter matrix by a rank-one term, and the new eigenvalues are the
roots of a secular equation between the old ones. Directions that the term does
not touch, or that share an eigenvalue, are deflated first. The spectra of tasks
are combined in the same way, one eigenvector after the other, a few spectra at
a time on the executors.

Errors of hundreds of thousands of updates add up, so a last pass over all
vectors refines the result: the covariance is measured in the basis found
(Rayleigh-Ritz) and that nearly diagonal matrix is diagonalised.

What travels is one spectrum for each task; its size depends on the dimensions
alone, never on the number of vectors.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize

#: Spectra that one task combines at a time.
FAN_IN = 16
#: Halvings of the interval that holds a new eigenvalue; the last pass refines the rest.
HALVINGS = 26
#: Eigenvalues nearer to each other than this share of the largest count as equal.
TINY = 1e-13


class Spectrum(NamedTuple):
    """Eigenvalues (rising) and eigenvectors (columns) of the scatter of ``count`` vectors around ``mean``."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def _deflated(values: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn eigenvectors with equal eigenvalues so that only the last of them has a weight."""
    close = np.flatnonzero(np.diff(values) <= TINY * abs(values[-1]))
    if len(close):
        vectors, weights = vectors.copy(), weights.copy()
        for i in close:
            length = np.hypot(weights[i], weights[i + 1])
            if length:
                c, s = weights[i + 1] / length, weights[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                weights[i], weights[i + 1] = 0, length
    return vectors, weights


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Distances ``root[i] - poles[j]``, for the roots of 1 + sum(squares / (poles - x)) = 0 in rising order."""
    apart = poles[:, None] - poles[None, :]
    low, high = np.zeros(len(poles)), np.append(np.diff(poles), squares.sum())
    for _ in range(HALVINGS):
        step = (low + high) / 2
        left = (squares / (apart + step[:, None])).sum(axis=1) > 1
        low, high = np.where(left, step, low), np.where(left, high, step)
    return apart + ((low + high) / 2)[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding ``x x'`` to the matrix."""
    vectors, weights = _deflated(values, vectors, vectors.T @ x)
    moved = np.flatnonzero(np.abs(weights) > TINY * (np.linalg.norm(x) + 1e-300))
    if not len(moved):
        return values, vectors
    poles, weights = values[moved], weights[moved]
    gaps = _secular_roots(poles, weights**2)
    # The weights for which these roots are exact keep the eigenvectors orthogonal.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0))) * np.sign(weights)
    turn = exact[None, :] / gaps
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles + np.diagonal(gaps)
    vectors[:, moved] = vectors[:, moved] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def add_vector(old: Spectrum, x: np.ndarray) -> Spectrum:
    """Take one more vector into a spectrum."""
    count, away = old.count + 1, x - old.mean
    values, vectors = add_rank_one(old.values, old.vectors, away * np.sqrt(old.count / count))
    return Spectrum(count, old.mean + away / count, values, vectors)


def combine(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    count, away = a.count + b.count, b.mean - a.mean
    values, vectors = add_rank_one(a.values, a.vectors, away * np.sqrt(a.count * b.count / count))
    for value, vector in zip(b.values, b.vectors.T):
        if value > 0:
            values, vectors = add_rank_one(values, vectors, vector * np.sqrt(value))
    return Spectrum(count, a.mean + away * (b.count / count), values, vectors)


_SPECTRUM = "count long, mean array<double>, values array<double>, vectors array<double>"


def _packed(spectra: list[Spectrum]) -> pd.DataFrame:
    return pd.DataFrame([(s.count, s.mean, s.values, s.vectors.ravel()) for s in spectra], columns=list(Spectrum._fields))


def _unpacked(rows: pd.DataFrame) -> list[Spectrum]:
    return [Spectrum(int(c), np.array(m), np.array(e), np.array(v).reshape(len(m), len(m))) for c, m, e, v in zip(*(rows[f] for f in Spectrum._fields))]


def _matrix(vectors: pd.Series, width: int, fill: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up."""
    out = np.full((len(vectors), width), fill, np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _totals(vectors: DataFrame, measure: Callable[[pd.Series], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of what ``measure`` returns for each; it has a fixed length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(batch["x"]) for batch in batches if len(batch))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    sums = vectors.mapInPandas(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).orderBy("place")
    return sums.toPandas()["part"].to_numpy()


def incremental_spectrum(vectors: DataFrame, width: int, fill: int = 0) -> Spectrum:
    """The spectrum of a table with one column ``x`` of whole numbers; it may not be empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))
        for batch in batches:
            for x in _matrix(batch["x"], width, fill).astype(float):
                found = add_vector(found, x)
        if found.count:
            yield _packed([found])

    spectra = materialize(vectors.mapInPandas(run, _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        dealt = spectra.withColumn("heap", F.pmod(F.xxhash64("mean", "count"), F.lit(-(-left // FAN_IN))))
        merged = dealt.groupBy("heap").applyInPandas(lambda rows: _packed([reduce(combine, _unpacked(rows))]), _SPECTRUM)
        spectra = materialize(merged, "spectra")
    return _unpacked(spectra.toPandas())[0]


def whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """floor(scale * c) + shift of each component; null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift))


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Project vectors on the strongest components of their covariance, each scaled to variance one.

    Components of the vectors are first made whole numbers, which keeps their
    sums exact. Rows whose vector is null or has a null or non-finite entry are
    left out; shorter vectors end in zeros. Returns one row for each other row:
    the id, ``n`` (vectors in all), ``deviation`` (the exact squared distance
    from the mean, times n squared, as decimal), ``whitened`` (one value per
    component, strongest first), ``explained`` (each component's share of the
    variance) and ``identity_error`` (how far the covariance of all whitened
    values is from the identity at most). Directions without variance are no
    components, so equal vectors have none. Repeated rows and ids stay as they
    are; an empty table gives an empty result. Other columns are ignored.
    """
    kept = table.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), scale, shift).alias("x")).where("x is not null")
    vectors = kept.select("x")
    width, n = kept.agg(F.max(F.size("x")), F.count("*")).first()
    id_type = kept.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if not width:
        return kept.select("id", *(F.lit(None).cast(t).alias(c) for c, t in (f.split() for f in schema.split(", ")[1:]))).limit(0).withColumnRenamed("id", id_column)

    sums = _totals(vectors, lambda x: _matrix(x, width, shift).sum(axis=0), "long")
    basis = incremental_spectrum(vectors, width, shift).vectors
    basis = np.linalg.qr(basis)[0]

    def centred(x: pd.Series) -> np.ndarray:
        """Distances from the exact mean; whole and fractional parts of the mean are taken off one after the other."""
        return (_matrix(x, width, shift) - sums // n) - (sums % n) / n

    def scatter(onto: np.ndarray) -> np.ndarray:
        def measure(x: pd.Series) -> np.ndarray:
            y = centred(x) @ onto
            return (y.T @ y).ravel()

        return _totals(vectors, measure, "double").reshape(onto.shape[1], -1) / n

    inner = scatter(basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    strongest = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * values.sum()]
    onto = basis @ turn[:, strongest] / np.sqrt(values[strongest])
    explained = values[strongest] / values.sum() if strongest else np.zeros(0)
    error = float(np.abs(scatter(onto) - np.eye(len(strongest))).max()) if strongest else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _matrix(batch["x"], width, shift) * n - sums if n < 2**40 else _matrix(batch["x"], width, shift).astype(object) * n - sums
            fits = float(np.abs(away).max(initial=0)) ** 2 * width < 2**62
            squares = ((away if fits else away.astype(object)) ** 2).sum(axis=1)
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n": n,
                    "deviation": [decimal.Decimal(int(s)) for s in squares],
                    "whitened": list(centred(batch["x"]) @ onto),
                    "explained": [explained] * len(batch),
                    "identity_error": error,
                }
            )

    return kept.mapInPandas(run, schema).withColumnRenamed("id", id_column)


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """The whitened embeddings, one row for each vector and component."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    rows = whiten(embeddings).select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", each)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
