"""Whitening and hard negatives against dense computations in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives
from reelrank.llm.hard_negatives import mine_hard_negatives
from reelrank.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string, x string, row string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "a", "b", "c") for i, v, label in rows], SCHEMA)


def whole(vector, width):
    return [math.floor(256 * float(np.float32(c))) for c in vector] + [0] * (width - len(vector))


def check_whitening(spark, vectors, components=4):
    """Compare with the eigenvectors of the covariance matrix; returns the number of components."""
    result = whiten(table(spark, [(i, v, 0) for i, v in enumerate(vectors)]), components).toPandas()
    x = np.array([whole(v, max(map(len, vectors))) for v in vectors])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    spread = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    expected = int((spread[:components] > 1e-9 * max(spread[0], 1e-9)).sum())
    assert len(result) == expected * len(vectors)
    if expected:
        result = result.sort_values(["vec_id", "component"])
        assert result["explained"][: expected].tolist() == pytest.approx((spread[:expected] / spread.sum()).tolist(), rel=1e-9)
        assert result["identity_error"].max() < 1e-9
        assert (result["n"] == n).all()
        assert result["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(1), expected).tolist()
        white = result["whitened"].to_numpy().reshape(len(vectors), expected)
        first = {tuple(row): place for place, row in enumerate(x.tolist())}
        fitted = white[[first[tuple(row)] for row in distinct.tolist()]]
        assert np.allclose(fitted.T @ fitted / n, np.eye(expected), atol=1e-9)
    return expected


def test_whitening_of_random_vectors_with_copies(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 12)) * np.linspace(1, 2, 12)
    assert check_whitening(spark, [*vectors.tolist(), *vectors[:50].tolist(), [1.0, 2.0]]) == 4


def test_whitening_finds_equal_deviations(spark):
    """Points on the axes: every direction has the same deviation."""
    assert check_whitening(spark, [*np.eye(6).tolist(), *(-np.eye(6)).tolist()]) == 4


def test_whitening_of_few_directions(spark):
    assert check_whitening(spark, [[a, 2.0 * a, 1.0] for a in (1.0, 2.0, 3.0)]) == 1
    assert check_whitening(spark, [[1.0, 2.0]] * 3) == 0


def test_whitening_leaves_out_unusable_rows(spark):
    rows = [(1, None, 0), (2, [1.0, None], 0), (3, [math.nan, 1.0], 0), (4, [math.inf, 1.0], 0)]
    assert whiten(table(spark, rows)).count() == 0
    assert whiten(table(spark, [])).count() == 0
    usable = [(None, [1.0, 0.0], 0), (9_007_199_254_740_993, [0.0, 1.0], 0), (7, [0.0, 0.0], 0), (7, [0.0, 0.0], 0)]
    found = whiten(table(spark, rows + usable), 1).collect()
    assert sorted(str(row["vec_id"]) for row in found) == ["7", "7", "9007199254740993", "None"]


def plain_negatives(rows):
    """All scores of an anchor at once."""
    usable = [r for r in rows if None not in (*r[:3], *(r[1] or [None])) and np.isfinite(r[1]).all()]
    width = max((len(v) for _, v, _ in usable), default=0)
    chosen = {}
    for vec_id, vector, label in usable:
        row = (label, whole(vector, width))
        chosen[vec_id] = min(chosen.get(vec_id, row), row)
    ids = sorted(chosen)
    out = []
    for anchor in (i for i in ids if i % 10 == 0):
        own, x = chosen[anchor]
        scores = {i: sum(a * b for a, b in zip(x, chosen[i][1])) for i in ids}
        best = sorted(ids, key=lambda i: (-scores[i], i))
        for positive in [i for i in best if i != anchor and chosen[i][0] == own][:5]:
            p = scores[positive]
            hard = [i for i in best if chosen[i][0] != own and 30 * p <= 100 * scores[i] <= 90 * p][:10]
            out += [(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(hard, 1)]
    return sorted(out)


def check_negatives(spark, rows):
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    return found.count()


def test_hard_negatives_of_random_vectors(spark, monkeypatch):
    """Small blocks, so that anchors meet rows of several, and many equal scores."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 8 * 20 * 90)
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 20))
    labels = random.integers(0, 4, 400)
    vectors = np.round(centres[labels] + random.normal(size=(400, 20)), 1)
    vectors[200:260] = vectors[200]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    assert check_negatives(spark, rows) > 500


def test_hard_negatives_of_odd_rows(spark):
    rows = [
        (0, [1.0, 1.0, 0.0], 1),
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [0.5, 0.5, 9.0], 2),
        (3, [0.5, 0.5, -9.0], 2),
        (4, [0.5, 0.5, 0.0], None),
        (5, None, 2),
        (6, [0.5, None, 0.0], 2),
        (7, [math.nan, 0.5, 0.0], 2),
        (None, [0.5, 0.5, 0.0], 2),
        (8, [0.5, 0.5], 1),
        (8, [0.5, 0.5], 3),
        (10, [-1.0, 0.0, 0.0], 3),
        (20, [0.0, 0.0, 0.0], 1),
    ]
    assert check_negatives(spark, rows) > 0
    assert check_negatives(spark, []) == 0
    assert check_negatives(spark, [(10, [1.0], 1)]) == 0
