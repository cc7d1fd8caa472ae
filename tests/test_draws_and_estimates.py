"""Jobs without one right answer: random picks are rows of the input, and estimates are near the exact values."""

from __future__ import annotations

import pytest

from reelrank.plans import loading_jobs, preparation_jobs
from tests.oracle import duck, rows_of, spark_rows

USABLE = loading_jobs.RATINGS_PRELUDE + "SELECT {} FROM usable"


def test_previews_show_rows_of_the_table(spark, tiny_dir):
    table = duck("SELECT * FROM rating_rows", tiny_dir)
    known = set(rows_of(table, list(table.columns)))
    draws = []
    for job, most in ((loading_jobs.preview_head_job, 5), (loading_jobs.preview_random_job, 10), (loading_jobs.preview_random_job, 10)):
        found = spark_rows(job(spark, tiny_dir))
        draws.append(rows_of(found, list(table.columns)))
        assert 0 < len(found) <= most and set(draws[-1]) <= known
    assert draws[1] != draws[2]


def test_random_user_is_a_prepared_one(spark, small_dir):
    users = {r.user_id for r in preparation_jobs.distinct_users_job(spark, small_dir).collect()}
    picks = [preparation_jobs.random_user_job(spark, small_dir).collect() for _ in range(4)]
    assert all(len(pick) == 1 and pick[0].user_id in users for pick in picks)
    assert len({pick[0].user_id for pick in picks}) > 1


def test_estimates_are_near_exact_values(spark, small_dir):
    exact = duck(USABLE.format("count(DISTINCT user_id), count(DISTINCT title), (SELECT count(DISTINCT title) FROM rating_rows)"), small_dir)
    assert list(loading_jobs.approx_distinct_counts_job(spark, small_dir).first()) == pytest.approx(exact.iloc[0].tolist(), rel=0.05)
    degrees = duck(USABLE.format("user_id, count(*) AS n") + " GROUP BY user_id", small_dir)["n"].sort_values().tolist()
    for row in loading_jobs.approx_degree_quantiles_job(spark, small_dir).collect():
        place = int(row.q * len(degrees))
        assert degrees[max(place - 5, 0)] <= row.degree <= degrees[min(place + 5, len(degrees) - 1)]
    counts = duck("SELECT title, count(*) AS n, sum(count(*)) OVER () AS total FROM rating_rows GROUP BY title", small_dir)
    heavy = set(counts[counts["n"] >= 0.01 * counts["total"]]["title"])
    assert heavy and heavy <= {r.title for r in loading_jobs.approx_top_titles_job(spark, small_dir).collect()}
