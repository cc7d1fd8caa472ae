"""Tables that change by key: current ratings, recommendation lists, and models judged on later rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reelrank.operators.recommend import replace_lists
from reelrank.operators.tables import merge_into
from reelrank.plans.context import current_ratings
from reelrank.storage import WORK_DIR

LISTS = "user_id long, rank int, title string, prediction double"


def rows(table):
    return sorted(map(tuple, table.collect()))


def test_lists_are_replaced_and_removed(spark, tmp_path):
    path = str(tmp_path / "lists")

    def run(lists):
        return rows(replace_lists(path, spark.createDataFrame(lists, LISTS)))

    first = [(u, r, f"t{r}", 1.0 / r) for u in range(100) for r in (1, 2)]
    assert run(first) == first and run(first) == first
    # One user's list gets shorter, one is new, and all others have no rating left.
    second = [(3, 1, "other", 0.5), (500, 1, "t", 0.1)]
    assert run(second) == second
    assert run([]) == []
    assert run(first) == first


def test_merge_leaves_other_keys_alone(spark, tmp_path):
    def add(stored, incoming):
        return stored.unionByName(incoming).groupBy("key").agg(F.sum("n").alias("n"))

    path = str(tmp_path / "sums")
    for batch in ([("a", 1), ("b", 2), (None, 9)], [("b", 3)], [("c", 4), ("a", 5)]):
        found = merge_into(path, spark.createDataFrame(batch, "key string, n long"), add, buckets=3)
    assert rows(found) == [("a", 6), ("b", 5), ("c", 4)]


@pytest.fixture
def work_dir(spark, tmp_path):
    spark.conf.set(WORK_DIR, str(tmp_path / "work"))
    yield tmp_path
    spark.conf.unset(WORK_DIR)


def test_current_ratings_take_up_new_events(spark, tmp_path, work_dir):
    """The second run has only new events, and finds what the first one stored."""
    at = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    lines = [("1", "A", "3", at, "f", 2, at), ("1", "B", "4", at, "f", 3, at), ("2", "A", "5", at, "f", 4, at)]
    later = at + datetime.timedelta(days=1)
    data = str(tmp_path / "data")
    schema = "user_ref string, title string, rating string, rated_at timestamp, file_name string, line_no int, ingested_at timestamp"
    spark.createDataFrame([(10, "A"), (11, "B")], "movie_id long, title string").write.parquet(f"{data}/movies.parquet")

    def run(lines, changes):
        spark.createDataFrame(lines, schema).write.mode("overwrite").parquet(f"{data}/rating_rows.parquet")
        changes = spark.createDataFrame(changes, "change_id long, user_id long, movie_id long, op string, rating double, changed_at timestamp")
        changes.write.mode("overwrite").parquet(f"{data}/rating_changes.parquet")
        return [r[:3] for r in rows(current_ratings(spark, data))]

    assert run(lines, []) == [(1, "A", 3.0), (1, "B", 4.0), (2, "A", 5.0)]
    changes = [(1, 1, 10, "delete", None, later), (2, 2, 11, "upsert", 2.0, later)]
    for _ in range(2):
        assert run([], changes) == [(1, "B", 4.0), (2, "A", 5.0), (2, "B", 2.0)]
    assert run(lines, []) == [(1, "B", 4.0), (2, "A", 5.0), (2, "B", 2.0)]
