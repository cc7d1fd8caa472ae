"""Landing batches without clean or rejected lines, and files that arrive late or hold quotes (all made up)."""

from __future__ import annotations

import datetime

from reelrank.operators.landing import ingest_lines
from reelrank.sources.tables import RATING_LINE_SCHEMA
from reelrank.streaming import activity, popularity


def line(number: int, user: str = "1", rating: str = "4", day: int = 1, title: str = "Film (2000)", file: str = "a"):
    at = datetime.datetime(2024, 3, day, 12)
    return (user, title, rating, at, file, number, at)


def test_batches_of_one_kind(spark, tmp_path):
    for name, good in (("clean", True), ("rejected", False)):
        rows = [line(n, user="1" if good else "junk") for n in (2, 3)]
        paths = [str(tmp_path / name / kind) for kind in ("ratings", "quarantine")]
        for _ in range(2):
            clean, rejected = ingest_lines(spark.createDataFrame(rows, RATING_LINE_SCHEMA), *paths)
            assert (clean.count(), rejected.count()) == ((2, 0) if good else (0, 2))


def test_streams_count_a_file_that_lands_weeks_late(spark, tmp_path):
    landing = str(tmp_path / "landing")
    tables = {name: str(tmp_path / name) for name in ("titles", "days")}
    starts = {"titles": popularity.start_popularity_stream, "days": activity.start_daily_activity_stream}
    for day, file in ((1, "a"), (28, "b"), (2, "late"), (28, "b")):
        spark.createDataFrame([line(2, day=day, file=file)], RATING_LINE_SCHEMA).write.mode("append").parquet(landing)
        for name, start in starts.items():
            start(spark, landing, tables[name], str(tmp_path / f"{name}-checkpoint")).awaitTermination()
    assert [r.n for r in popularity.current_popularity(spark, tables["titles"]).collect()] == [3]
    days = {r.day.day: (r.n, r.closed) for r in activity.current_activity(spark, tables["days"]).collect()}
    assert days == {1: (1, True), 2: (1, True), 28: (1, False)}


def test_added_rows_are_seen(spark, tmp_path):
    from reelrank.plans.loading_jobs import load_ratings_job

    for count in (1, 2):
        spark.createDataFrame([line(2, file=str(count))], RATING_LINE_SCHEMA).write.mode("append").parquet(str(tmp_path / "rating_rows.parquet"))
        assert load_ratings_job(spark, str(tmp_path)).count() == count
