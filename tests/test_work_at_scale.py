"""What operators hold, copy or keep must not grow with the product of users and titles."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import biases, similarity, topk
from reelrank.operators.factors import train_als
from reelrank.operators.history import rating_sessions
from reelrank.operators.kcore import kcore_filter
from reelrank.operators.landing import drop_redelivered_rows
from reelrank.operators.splitting import split_user_holdout
from reelrank.operators.standing import ratings_at_requests
from reelrank.plans.context import current_ratings
from reelrank.streaming.activity import current_activity, start_daily_activity_stream

NOON = datetime(2024, 5, 1, 12)


def test_best_items_beyond_the_first_ones():
    """Most items are only compared with what the first ones reach; equal scores go to the smallest id."""
    draw = np.random.default_rng(4)
    factors = {"items": draw.integers(0, 4, (90, 3)).astype("float32"), "users": draw.integers(0, 4, (25, 3)).astype("float32")}
    items = pd.DataFrame({"item_id": draw.permutation(90) + 7, "features": list(factors["items"])})
    seen = [None if n % 2 else draw.choice(120, 60, replace=False) for n in range(25)]
    users = pd.DataFrame({"user_id": range(25), "k": [1 + n % 2 for n in range(25)], "features": list(factors["users"]), "seen": seen})
    want = []
    for user, k, vector, hidden in zip(users["user_id"], users["k"], factors["users"], seen):
        scored = [(-float(vector @ f), i) for i, f in zip(items["item_id"], factors["items"]) if hidden is None or i not in hidden]
        want += [(user, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    assert list(topk._scorer(500, 4)(users, items).itertuples(index=False, name=None)) == want


def test_two_blocks_of_titles_return_only_the_best_neighbours():
    width, batches = 50, []
    for _ in range(3):
        places, ratings = np.arange(width), np.random.default_rng(1).integers(1, 11, width) / 2
        own = {"places": [places] * 4, "ratings": [ratings] * 4}
        batches.append(pd.DataFrame({**own, "other_places": own["places"], "other_ratings": own["ratings"], "is_total": False}))
    found = pd.concat(similarity._best_neighbours(2, width, 3, 1_000)((0, 1), iter(batches)))
    assert len(found) == 2 * width * 3
    assert set(found["n_common"]) == {12}


def test_training_does_not_keep_what_all_iterations_moved(spark):
    def shuffles() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_(\d+)_", disk.getAllFiles().toString()))

    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(30) for i in range(12)]
    before = shuffles()
    train_als(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), rank=2, max_iter=9)
    assert len(shuffles() - before) < 9


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def broadcast_below(spark):
    """Sets the size up to which Spark itself sends a table to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_rows_are_shuffled_once_to_pick_some_of_each_group(spark, capsys, broadcast_below):
    broadcast_below(-1)
    rows = spark.range(100).selectExpr("id % 7 AS user_id", "'f' AS file_name", "CAST(id AS int) AS line_no")
    flagged = split_user_holdout(rows, 0.8, 42)
    assert flagged.where("split = 'test'").count() == 21
    assert "SortMergeJoin" not in _plan(flagged, capsys)


def test_rows_are_not_shuffled_to_meet_few_core_ids(spark, capsys, broadcast_below):
    broadcast_below(30_000)
    rows = spark.range(90_000).selectExpr("id % 300 AS user_id", "id DIV 300 AS item_id", "'x' AS title")
    core = kcore_filter(rows, 10).rows
    assert core.count() == 90_000
    assert "SortMergeJoin" not in _plan(core, capsys)


def test_ratings_are_dealt_out_by_user_once_to_find_biases(spark, capsys, monkeypatch):
    plans = []

    def keep(df, label, materialise=biases.materialise):
        if label == "title-biases":
            df.collect()
            # Spark first plans to shuffle, and sees how the ratings lie when it runs the plan.
            plans.append(_plan(df, capsys).split("\n+- == Initial Plan ==")[0])
        return materialise(df, label)

    monkeypatch.setattr(biases, "materialise", keep)
    ratings = spark.range(40).selectExpr("id % 8 AS user_id", "concat('t', id % 5) AS title", "CAST(id % 3 + 1 AS double) AS rating")
    assert biases.rating_biases(ratings).count() == 13
    # What was planned for the kept ratings themselves comes with each plan.
    shuffles = [line for plan in plans for line in plan.splitlines() if "hashpartitioning(user_id" in line]
    assert len(plans) > 2 and shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_lines_are_not_sorted_before_they_are_dealt_out_to_find_copies(spark, capsys):
    lines = spark.range(40).selectExpr("'f' AS file_name", "CAST(id % 20 AS int) AS line_no", "concat('t', id % 20) AS title")
    once = drop_redelivered_rows(lines)
    assert sorted(r.line_no for r in once.collect()) == list(range(20))
    below = _plan(once, capsys).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in below and "Sort" not in below


def test_lines_are_worked_out_once_to_find_sittings(spark, capsys):
    lines = spark.range(6).selectExpr(
        "1L AS user_id", "concat('t', id) AS title", "4.0D AS rating", "timestamp_seconds(id * 1500 + id DIV 3 * 9000) AS rated_at",
        "'f' AS file_name", "CAST(id AS int) AS line_no",
    )
    sittings = rating_sessions(lines)
    assert sorted(r.n_ratings for r in sittings.collect()) == [3, 3]
    assert "Range (" in _plan(lines, capsys) and "Range (" not in _plan(sittings, capsys)


def test_activity_stream_keeps_its_state_on_disk(spark, tmp_path):
    schema = "user_ref string, title string, rating string, rated_at timestamp, file_name string, line_no int, ingested_at timestamp"
    settings = spark.conf.getAll
    lines = [("1", "a", "4", NOON, "f", 1, NOON), ("1", "b", "4", NOON, "f", 2, NOON), ("1", "b", "4", NOON, "f", 2, NOON)]
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/landing")
    start_daily_activity_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert [r.n for r in current_activity(spark, f"{tmp_path}/table").collect()] == [2]
    assert {".changelog", ".zip"} & {path.suffix for path in Path(tmp_path, "checkpoint", "state").rglob("*")}
    assert spark.conf.getAll == settings
