"""Exact per-group selection, splitters and samplers on built data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.functions.draws import hash32
from reelrank.operators import sampling, splitting
from reelrank.operators.selection import flag_smallest_per_group


def _lines(spark, sizes, copies=()):
    """Rows (user_id, item_id, file_name, line_no, rating, rated_at) per user size."""
    rows = []
    for user, n in sizes.items():
        for j in range(n):
            rows.append((user, j % 7, f"f{user % 3}.csv", user * 1000 + j, 3.0, None))
    for idx in copies:
        rows.append(rows[idx])
    return spark.createDataFrame(rows, "user_id long, item_id long, file_name string, line_no int, rating double, rated_at timestamp")


@pytest.mark.parametrize(
    "split,cases",
    [
        (0.8, {1: 0, 2: 0, 3: 1, 7: 1, 8: 2, 13: 3}),
        (0.75, {2: 0, 6: 2, 10: 2, 14: 4}),
        (0.9, {5: 0, 15: 1}),
    ],
)
def test_user_holdout_rounds_half_to_even(spark, split, cases):
    sizes = {i: n for i, n in enumerate(cases)}
    df = _lines(spark, {i: n for i, n in zip(range(len(cases)), cases)})
    out = splitting.split_user_holdout(df, split, 42)
    counts = {r["user_id"]: r["n"] for r in out.where("split = 'test'").groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    for user, n in sizes.items():
        assert counts.get(user, 0) == cases[n], (split, n)
    assert out.count() == df.count()


def test_small_cells_change_nothing_for_hot_and_missing_groups(spark):
    df = _lines(spark, {1: 5000, 2: 37, 3: 1, 4: 260}, copies=[3, 3, 10])
    df = df.withColumn("user_id", F.when(F.col("user_id") != 4, F.col("user_id")))
    key = hash32(42, "within_user", ["file_name", "line_no"])

    def take(n):
        return F.rint(n * F.lit(0.8))

    whole, cut = (
        flag_smallest_per_group(df, "user_id", key, ["file_name", "line_no"], take, "keep", cell_rows=rows)
        for rows in (1_000_000, 50)
    )
    assert cut.columns == [*df.columns, "keep"]
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, cut.collect()), key=str)
    kept = {r["user_id"]: r["count"] for r in cut.where("keep").groupBy("user_id").count().collect()}
    assert kept == {1: 4002, 2: 30, 3: 1, None: 208}  # 5003 rows with the three copies


def test_splitters_conserve_rows_under_any_partitioning(spark):
    df = _lines(spark, {1: 40, 2: 9, 3: 1}, copies=[0, 5])
    for fn in (
        lambda d: splitting.split_holdout(d, 0.8, 1),
        lambda d: splitting.split_user_holdout(d, 0.8, 1),
        lambda d: splitting.split_leave_one_out(d, 1),
    ):
        a = sorted(map(tuple, fn(df).collect()), key=str)
        b = sorted(map(tuple, fn(df.repartition(7)).collect()), key=str)
        assert a == b
        assert len(a) == df.count()


def test_leave_one_out_holds_out_every_row_of_the_pair(spark):
    rows = [(1, 5, "a", 1, 4.0), (1, 5, "a", 2, 2.0), (1, 6, "a", 3, 3.0), (2, 9, "b", 1, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, file_name string, line_no int, rating double")
    out = splitting.split_leave_one_out(df, 42).collect()
    for user in (1, 2):
        test_items = {r["item_id"] for r in out if r["user_id"] == user and r["split"] == "test"}
        assert len(test_items) == 1
        item = test_items.pop()
        assert all(r["split"] == "test" for r in out if r["user_id"] == user and r["item_id"] == item)
    assert [r["split"] for r in out if r["user_id"] == 2] == ["test"]


def test_temporal_leave_one_out_picks_latest_and_breaks_ties_by_item(spark):
    rows = [
        (1, 5, "2024-01-01 00:00:00"),
        (1, 3, "2024-01-02 00:00:00"),
        (1, 4, "2024-01-02 00:00:00"),
        (1, 3, None),
        (2, 8, None),
    ]
    df = spark.createDataFrame(rows, "user_id long, item_id long, ts string").withColumn(
        "rated_at", F.to_timestamp("ts")
    )
    out = splitting.split_temporal_leave_one_out(df).collect()
    tests = sorted((r["user_id"], r["item_id"]) for r in out if r["split"] == "test")
    assert tests == [(1, 3), (1, 3)]


def test_whole_entity_samplers_keep_all_rows_of_kept_entities(spark):
    df = _lines(spark, {u: 6 for u in range(60)})
    kept = sampling.sample_users(df, 0.5, 9)
    per_user = {r["user_id"]: r["count"] for r in kept.groupBy("user_id").count().collect()}
    assert per_user and all(n == 6 for n in per_user.values())
    assert 15 < len(per_user) < 45
