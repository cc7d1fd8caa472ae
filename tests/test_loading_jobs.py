"""Loading, encoding and profiling jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from reelrank.plans import loading_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.read_ratings_text_job, jobs.READ_RATINGS_TEXT_SQL),
    (jobs.cast_ratings_job, jobs.CAST_RATINGS_SQL),
    (jobs.load_ratings_job, jobs.LOAD_RATINGS_SQL),
    (jobs.fit_item_index_job, jobs.FIT_ITEM_INDEX_SQL),
    (jobs.encode_items_job, jobs.ENCODE_ITEMS_SQL),
    (jobs.decode_items_job, jobs.DECODE_ITEMS_SQL),
    (jobs.table_shape_job, jobs.TABLE_SHAPE_SQL),
    (jobs.most_active_users_job, jobs.MOST_ACTIVE_USERS_SQL),
    (jobs.least_active_users_job, jobs.LEAST_ACTIVE_USERS_SQL),
    (jobs.most_rated_titles_job, jobs.MOST_RATED_TITLES_SQL),
    (jobs.dataset_statistics_job, jobs.DATASET_STATISTICS_SQL),
    (jobs.degree_summary_job, jobs.DEGREE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_tiny(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), sql, tiny_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
