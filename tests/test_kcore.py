"""K-core rounds against a naive peel, on fixed and random graphs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelrank.operators.kcore import kcore_filter, kcore_sweep
from reelrank.storage import join_path, new_run_folder

CASCADE = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13)]


def naive_kcore(rows, k, max_rounds=100):
    """The rounds as written: user pass, item pass, until the item pass removes nothing."""
    current = list(rows)
    for rnd in range(1, max_rounds + 2):
        users = Counter(u for u, _ in current)
        after_users = [r for r in current if users[r[0]] > k]
        items = Counter(i for _, i in after_users)
        after_items = [r for r in after_users if items[r[1]] > k]
        if len(after_items) == len(after_users):
            return after_items, rnd
        current = after_items
    raise ValueError("did not converge")


def _df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long")


@pytest.mark.parametrize("k,expected_rows,expected_rounds", [(0, 8, 1), (1, 4, 3), (2, 0, 1)])
def test_cascade(spark, k, expected_rows, expected_rounds):
    result = kcore_filter(_df(spark, CASCADE), k)
    assert result.rows.count() == expected_rows
    assert result.rounds == expected_rounds


def test_random_multigraphs_match_naive_peel(spark):
    rng = random.Random(3)
    for trial in range(4):
        rows = [(rng.randrange(30), rng.randrange(20)) for _ in range(rng.randrange(150, 400))]
        rows += rows[: 20]  # repeated pairs count repeatedly
        for k in (2, 4, 7):
            want, want_rounds = naive_kcore(rows, k)
            got = kcore_filter(_df(spark, rows), k)
            assert sorted(map(tuple, got.rows.collect())) == sorted(want), (trial, k)
            assert got.rounds == want_rounds, (trial, k)


def test_filter_is_idempotent_and_nested(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(40), rng.randrange(25)) for _ in range(600)]
    core3 = kcore_filter(_df(spark, rows), 3).rows
    again = kcore_filter(core3, 3)
    assert sorted(core3.collect()) == sorted(again.rows.collect())
    core5 = {tuple(r) for r in kcore_filter(_df(spark, rows), 5).rows.collect()}
    assert core5 <= {tuple(r) for r in core3.collect()}


def test_too_many_rounds_fail_clearly(spark):
    # A long chain peels one user per round.
    rows = [(u, u) for u in range(12)] + [(u, u + 1) for u in range(11)]
    with pytest.raises(ValueError, match="round"):
        kcore_filter(_df(spark, rows), 1, max_rounds=2)


def test_interrupted_run_resumes_from_last_round(spark):
    rows = CASCADE * 1
    state = join_path(new_run_folder(spark, "kcore-resume"), "state")
    with pytest.raises(ValueError):
        kcore_filter(_df(spark, rows), 1, max_rounds=1, state_dir=state)
    resumed = kcore_filter(_df(spark, rows), 1, state_dir=state)
    assert resumed.rounds == 3
    assert sorted(map(tuple, resumed.rows.collect())) == [(1, 10), (1, 11), (2, 10), (2, 11)]


def test_sweep_reports_sizes_and_rounds(spark):
    out = {r["k"]: r for r in kcore_sweep(_df(spark, CASCADE), [0, 1, 2]).collect()}
    assert (out[0]["n_rows"], out[0]["rounds"]) == (8, 1)
    assert (out[1]["n_rows"], out[1]["n_users"], out[1]["n_items"], out[1]["rounds"]) == (4, 2, 2, 3)
    assert (out[2]["n_rows"], out[2]["rounds"]) == (0, 1)
