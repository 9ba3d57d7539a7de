"""Whitened embeddings, against a decomposition of the whole covariance at once."""

import numpy as np
import pytest

from staffbook.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def made_up_vectors(count, width, seed=3):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, width)) * np.linspace(0.2, 2, width) @ rng.normal(size=(width, width)) / 4 + 0.3).astype(np.float32)


def test_updates_follow_the_matrix():
    rng = np.random.default_rng(1)
    rows = np.round(rng.normal(size=(60, 7)) * 5)
    rows[10:20] = rows[10]
    rows[:, 3] = 2
    found = w.Spectrum(0, np.zeros(7), np.zeros(7), np.eye(7))
    halves = [found, found]
    for i, x in enumerate(rows):
        found = w.add_vector(found, x)
        halves[i % 2] = w.add_vector(halves[i % 2], x)
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    for spectrum in (found, w.combine(*halves)):
        assert np.allclose(spectrum.mean, rows.mean(0))
        assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(7), atol=1e-9)
        assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter, atol=1e-4 * np.abs(scatter).max())


@pytest.mark.parametrize("width", [3, 12])
def test_equals_one_decomposition(spark, monkeypatch, width):
    monkeypatch.setattr(w, "FAN_IN", 2)
    vectors = made_up_vectors(300, width)
    rows = [(i, v.tolist(), "other", None) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), None, None)] * 40
    odd = [(900, None, None, None), (901, [1.0, None], None, None), (902, [float("nan")] * width, None, None), (903, [float("inf")], None, None)]
    found = w.whitening_report(spark.createDataFrame(rows + odd, SCHEMA).repartition(7)).collect()

    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n, mean = len(x), x.mean(0)
    values, turn = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    assert len(found) == n * min(width, 8)
    exact = {r[0]: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for r, v in zip(rows, x)}
    place = {r[0]: v for r, v in zip(rows, x)}
    for r in found:
        assert (r.n, r.deviation) == (n, exact[r.vec_id])
        wanted = (place[r.vec_id] - mean) @ turn[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(wanted), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_little_variance(spark):
    def run(vectors):
        return w.whiten(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert run([]) == [] and run([None]) == []
    assert [r.whitened for r in run([[0.5, 1.0]] * 3)] == [[]] * 3
    assert run([[]] * 2) == []
    ragged = run([[1.0], [0.0, 0.0], [1.0, 0.0]])
    assert [len(r.whitened) for r in ragged] == [1, 1, 1]
    assert ragged[0].whitened == ragged[2].whitened
