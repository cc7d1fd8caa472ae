"""Biases and new users' factors against dense solutions of the same least squares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelrank.operators.biases import rating_biases
from reelrank.plans import title_jobs
from reelrank.plans.context import current_ratings

RATINGS = "user_id long, title string, rating double"


def fair_ratings(rows):
    """Exact fair ratings by user and by title, from the normal equations."""
    names = [*{("user", u) for u, _, _ in rows}, *{("title", t) for _, t, _ in rows}]
    place = {name: n for n, name in enumerate(names)}
    mean = np.mean([r for *_, r in rows])
    system, right = np.zeros((len(names),) * 2), np.zeros(len(names))
    for user, title, rating in rows:
        both = [place["user", user], place["title", title]]
        system[np.ix_(both, both)] += 1 + 0.01 * np.eye(2)
        right[both] += rating - mean
    return dict(zip(names, mean + np.linalg.solve(system, right)))


def found_biases(table):
    return {(r.side, r.title if r.side == "title" else r.user_id): r for r in table.collect()}


def test_biases_of_separate_circles_and_a_user_who_rated_everything(spark):
    draw = random.Random(5)
    rows = [(u, f"t{u % 2}{draw.randrange(8)}", draw.randrange(1, 11) / 2) for u in range(40) for _ in range(4)]
    # A second circle shares neither users nor titles with the first and is rated far higher.
    rows += [(100, "x", 5.0), (100, "X", 5.0), (101, "x", 5.0)] + [(7, f"t1{n}", 0.5) for n in range(8)]
    want = fair_ratings(rows)
    found = found_biases(rating_biases(spark.createDataFrame([*rows, (None, "x", 1.0), (1, "x", None)], RATINGS)))
    assert found.keys() == want.keys()
    for name, row in found.items():
        own = [r for u, t, r in rows if name in (("user", u), ("title", t))]
        assert row.n_ratings == len(own) and row.mean_rating == pytest.approx(np.mean(own))
        assert row.fair_rating == pytest.approx(want[name], abs=2e-4)


def test_biases_without_ratings_and_without_differences(spark):
    assert rating_biases(spark.createDataFrame([], RATINGS)).count() == 0
    same = rating_biases(spark.createDataFrame([(1, "a", 4.0), (2, "a", 4.0)], RATINGS)).collect()
    assert [r.fair_rating for r in same] == [4.0] * 3


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_biases_of_current_ratings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in current_ratings(spark, data_dir).select("user_id", "title", "rating").collect()]
    want, found = fair_ratings(rows), found_biases(title_jobs.rating_biases_job(spark, data_dir))
    assert found.keys() == want.keys()
    assert max(abs(row.fair_rating - want[name]) for name, row in found.items()) < 2e-4


def cost(vector, factors, ratings):
    return ((ratings - factors @ vector) ** 2).sum() + 0.01 * len(ratings) * (vector**2).sum()


def assert_best(vector, factors, ratings):
    """No direction that keeps all entries non-negative makes the cost smaller."""
    slope = 2 * (factors.T @ (factors @ vector - ratings) + 0.01 * len(ratings) * vector)
    assert (vector >= 0).all()
    # A bound on the excess, from the least curvature of the cost.
    wrong = np.where(vector > 0, slope, np.minimum(slope, 0))
    assert (wrong**2).sum() / (4 * 0.01 * len(ratings)) <= max(1e-6, 1e-3 * cost(vector, factors, ratings))
