"""Whitened embeddings against numpy on all rows at once."""

import numpy as np
import pytest

from gleaner.llm import whitening

VECTORS = "vec_id long, embedding array<double>, row string, components string"


def made_up(spark, rows):
    """Vectors with extra columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(rows)], VECTORS)


@pytest.mark.parametrize("block", [1 << 19, 64])
def test_components_match_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000
    x = np.concatenate([x, x[:20]])
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found = whitening.whiten(made_up(spark, [*x.tolist(), *odd]), components=4)
    assert found.count == len(x) and found.identity_error < 1e-9
    assert found.sums == pytest.approx(x.sum(axis=0))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    want = (x - x.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    rows = sorted(found.rows.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(len(x))) and rows[0].row == "x"
    got = np.array([r["components"] for r in rows])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert np.abs(np.sign(got * want).sum(axis=0)).min() == len(x)
    assert found.explained == pytest.approx(values[order] / values.sum())


def test_vectors_without_variance(spark):
    assert whitening.whiten(made_up(spark, [])).rows.collect() == []
    assert whitening.whiten(made_up(spark, [[1.0, 2.0]])).rows.collect() == []
    assert whitening.whiten(made_up(spark, [[1.0, 2.0]] * 5)).rows.collect() == []
    flat = whitening.whiten(made_up(spark, [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]))
    assert [len(r["components"]) for r in flat.rows.collect()] == [1, 1, 1]
