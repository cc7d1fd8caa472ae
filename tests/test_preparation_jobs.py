"""Sampling, k-core, splitting and candidate jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from reelrank.plans import preparation_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.sample_interactions_job, jobs.SAMPLE_INTERACTIONS_SQL),
    (jobs.sample_users_job, jobs.SAMPLE_USERS_SQL),
    (jobs.sample_items_job, jobs.SAMPLE_ITEMS_SQL),
    (jobs.sample_within_users_job, jobs.SAMPLE_WITHIN_USERS_SQL),
    (jobs.sample_within_items_job, jobs.SAMPLE_WITHIN_ITEMS_SQL),
    (jobs.kcore_users_pass_job, jobs.KCORE_USERS_PASS_SQL),
    (jobs.kcore_items_pass_job, jobs.KCORE_ITEMS_PASS_SQL),
    (jobs.kcore_filter_job, jobs.KCORE_FILTER_SQL),
    (jobs.kcore_sweep_job, jobs.KCORE_SWEEP_SQL),
    (jobs.split_holdout_job, jobs.SPLIT_HOLDOUT_SQL),
    (jobs.split_user_holdout_job, jobs.SPLIT_USER_HOLDOUT_SQL),
    (jobs.split_leave_one_out_job, jobs.SPLIT_LEAVE_ONE_OUT_SQL),
    (jobs.split_temporal_leave_one_out_job, jobs.SPLIT_TEMPORAL_LEAVE_ONE_OUT_SQL),
    (jobs.prepare_training_data_job, jobs.PREPARE_TRAINING_DATA_SQL),
    (jobs.distinct_items_job, jobs.DISTINCT_ITEMS_SQL),
    (jobs.distinct_users_job, jobs.DISTINCT_USERS_SQL),
    (jobs.seen_items_job, jobs.SEEN_ITEMS_SQL),
    (jobs.unseen_items_job, jobs.UNSEEN_ITEMS_SQL),
    (jobs.unseen_pairs_job, jobs.UNSEEN_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_tiny(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), sql, tiny_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


HOT_GROUP_CASES = [
    (jobs.split_user_holdout_job, jobs.SPLIT_USER_HOLDOUT_SQL),
    (jobs.sample_within_users_job, jobs.SAMPLE_WITHIN_USERS_SQL),
    (jobs.sample_within_items_job, jobs.SAMPLE_WITHIN_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", HOT_GROUP_CASES, ids=[c[0].__name__ for c in HOT_GROUP_CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_groups_ranked_in_cells_match_sql(spark, request, monkeypatch, folder, job, sql):
    from reelrank.operators import selection

    # With small cells most groups are ranked in several.
    monkeypatch.setattr(selection, "CELL_ROWS", 20)
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
