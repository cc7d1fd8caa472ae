"""Popularity baseline against SQL; coverage laws; coverage on built lists."""

from __future__ import annotations
from reelrank.plans import evaluation_jobs as jobs
from tests.oracle import assert_same


def test_popularity_baseline_matches_sql(spark, tiny_dir):
    assert_same(jobs.popularity_baseline_report_job(spark, tiny_dir), jobs.POPULARITY_BASELINE_REPORT_SQL, tiny_dir)


def test_popularity_baseline_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(jobs.popularity_baseline_report_job(spark, odd_dir), jobs.POPULARITY_BASELINE_REPORT_SQL, odd_dir)


def test_trained_coverage_never_decreases(spark, tiny_dir):
    rows = sorted(jobs.catalogue_coverage_job(spark, tiny_dir).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 101))
    covered = [r["covered"] for r in rows]
    assert covered == sorted(covered) and all(0 <= r["coverage"] <= 1 for r in rows)


def test_activity_segments_report(spark, tiny_dir):
    rows = jobs.user_activity_segments_job(spark, tiny_dir).collect()
    assert {r["k"] for r in rows} == {10, 50, 100}
    assert all(0 <= r[m] <= 1 for r in rows for m in ("ndcg", "precision", "recall", "map"))
    assert all(r["min_degree"] <= r["max_degree"] for r in rows)
