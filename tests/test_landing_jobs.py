"""Landing jobs agree with their reference SQL; ingestion is idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import landing
from reelrank.plans import landing_jobs as jobs
from reelrank.sources.tables import read_rating_lines
from reelrank.storage import join_path, new_run_folder
from tests.oracle import assert_same

CASES = [
    (jobs.drop_redelivered_rows_job, jobs.DROP_REDELIVERED_ROWS_SQL),
    (jobs.ingest_rating_files_job, jobs.INGEST_RATING_FILES_SQL),
    (jobs.quarantine_bad_rows_job, jobs.QUARANTINE_BAD_ROWS_SQL),
    (jobs.landing_file_audit_job, jobs.LANDING_FILE_AUDIT_SQL),
    (jobs.upsert_current_ratings_job, jobs.UPSERT_CURRENT_RATINGS_SQL),
    (jobs.rating_drift_report_job, jobs.RATING_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_tiny(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), sql, tiny_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_reloading_the_same_files_adds_nothing(spark, odd_dir):
    run = new_run_folder(spark, "test-reload")
    lines = read_rating_lines(spark, odd_dir)
    ratings, quarantine = landing.ingest_lines(lines, join_path(run, "r"), join_path(run, "q"))
    first = (ratings.count(), quarantine.count())
    ratings, quarantine = landing.ingest_lines(lines, join_path(run, "r"), join_path(run, "q"))
    assert (ratings.count(), quarantine.count()) == first
    distinct_lines = lines.select("file_name", "line_no").distinct().count()
    assert first[0] + first[1] == distinct_lines


def test_loading_in_two_halves_equals_one_load(spark, odd_dir):
    lines = read_rating_lines(spark, odd_dir)
    split_at = lines.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    run = new_run_folder(spark, "test-halves")
    landing.ingest_lines(lines.where(F.col("ingested_at") <= split_at), join_path(run, "r"), join_path(run, "q"))
    both, _ = landing.ingest_lines(lines, join_path(run, "r"), join_path(run, "q"))
    once, _ = landing.ingest_lines(lines, join_path(new_run_folder(spark, "t"), "r"), join_path(run, "q2"))
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
