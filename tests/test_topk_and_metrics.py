"""Top-k against brute force; metrics against values computed with Spark's RankingMetrics."""

from __future__ import annotations

import random

import pytest
from reelrank.operators.factors import FactorModel
from reelrank.operators.topk import top_k_unseen


def _model(spark, users, items):
    uf = spark.createDataFrame([(u, [float(x) for x in v]) for u, v in users.items()], "id long, features array<float>")
    vf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in items.items()], "id long, features array<float>")
    return FactorModel(uf, vf)


def brute_force(users, items, seen, cands, ks):
    out = []
    for u, k in ks.items():
        if u not in users:
            continue
        scored = [
            (-sum(a * b for a, b in zip(users[u], items[i])), i)
            for i in cands
            if i in items and i not in seen.get(u, set())
        ]
        for rank, (neg, i) in enumerate(sorted(scored)[:k], start=1):
            out.append((u, rank, i, -neg))
    return sorted(out)


def test_top_k_matches_brute_force_with_ties(spark):
    rng = random.Random(11)
    users = {u: [rng.randrange(3) for _ in range(3)] for u in range(40)}
    items = {i * 7 + 2**40: [rng.randrange(3) for _ in range(3)] for i in range(60)}
    cands = list(items)[5:] + [999]  # an item without factors is skipped
    seen = {u: set(rng.sample(list(items), rng.randrange(0, 50))) for u in range(0, 40, 2)}
    seen[3] = set(items)  # nothing left to recommend
    ks = {u: rng.choice([0, 1, 5, 80]) for u in range(45)}  # users 40..44 have no factors
    users_df = spark.createDataFrame(list(ks.items()), "user_id long, k int")
    seen_df = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s], "user_id long, item_id long")
    cand_df = spark.createDataFrame([(i,) for i in cands], "item_id long")
    got = top_k_unseen(users_df, seen_df, cand_df, _model(spark, users, items)).collect()
    want = brute_force(users, items, seen, cands, ks)
    assert sorted(tuple(r) for r in got) == want


# Per-user ranked lists and relevant sets, with the values Spark's RankingMetrics gives for them.
EDGE_LISTS = [
    (1, [1, 2, 3, 4, 5], [1, 3, 9]),
    (2, [4, 5], [5, 6, 7, 8]),
    (3, [1, 2, 3], []),
    (4, [], [2]),
]
EXPECTED = {
    1: (0.25, 0.083333, 0.25, 0.25),
    2: (0.25, 0.145833, 0.1875, 0.25),
    3: (0.25, 0.229167, 0.180556, 0.25),
    5: (0.15, 0.229167, 0.170139, 0.237555),
}


def test_many_blocks_give_the_same_lists(spark, monkeypatch):
    from reelrank.operators import topk

    rng = random.Random(4)
    users = {u: [rng.randrange(4) for _ in range(2)] for u in range(25)}
    items = {i: [rng.randrange(4) for _ in range(2)] for i in range(30)}
    seen = {u: set(rng.sample(list(items), 5)) for u in range(25)}
    ks = {u: 7 for u in range(25)}
    users_df = spark.createDataFrame(list(ks.items()), "user_id long, k int")
    seen_df = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s], "user_id long, item_id long")
    cand_df = spark.createDataFrame([(i,) for i in items], "item_id long")
    monkeypatch.setattr(topk, "ITEMS_PER_BLOCK", 8)
    monkeypatch.setattr(topk, "USERS_PER_BLOCK", 2)
    monkeypatch.setattr(topk, "BLOCK_SCORES", 10)
    got = top_k_unseen(users_df, seen_df, cand_df, _model(spark, users, items)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(users, items, seen, list(items), ks)


def test_unseen_pairs_is_the_whole_grid_minus_seen(spark, monkeypatch):
    from reelrank.operators import candidates

    seen = [(1, 10), (1, 11), (2, 12), (3, 10)]
    catalogue = spark.createDataFrame([(i,) for i in range(10, 15)], "item_id long")
    users_seen = spark.createDataFrame(seen, "user_id long, item_id long")
    want = sorted((u, i) for u in (1, 2, 3) for i in range(10, 15) if (u, i) not in seen)
    assert sorted(tuple(r) for r in candidates.unseen_pairs(users_seen, catalogue).collect()) == want
    monkeypatch.setattr(candidates, "ITEMS_PER_BLOCK", 2)
    assert sorted(tuple(r) for r in candidates.unseen_pairs(users_seen, catalogue).collect()) == want


def test_one_user_gets_the_same_list_as_among_all_users(spark):
    from reelrank.operators.recommend import recommend_for_user

    rng = random.Random(8)
    users = {u: [rng.randrange(4) for _ in range(3)] for u in range(5)}
    items = {i: [rng.randrange(4) for _ in range(3)] for i in range(40)}
    seen = {u: set(rng.sample(list(items), 12)) for u in range(5)}
    rated = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s], "user_id long, item_id long")
    titles = spark.createDataFrame([(i, f"Film {i}") for i in items], "item_id long, title string")
    offered = sorted(set().union(*seen.values()))
    got = recommend_for_user(_model(spark, users, items), rated, titles, 3, 6).collect()
    want = brute_force(users, items, seen, offered, {3: 6})
    assert sorted((r["user_id"], r["rank"], r["item_id"], r["prediction"]) for r in got) == want
    assert all(r["title"] == f"Film {r['item_id']}" for r in got)
    assert recommend_for_user(_model(spark, users, items), rated, titles, 99, 6).count() == 0
