"""Titles and rating times: reference SQL over the tables, and plain versions on rows built here."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelrank.operators import history
from reelrank.operators.running import LATEST, TOTAL, with_earlier
from reelrank.operators.similarity import similar_titles
from reelrank.operators.spelling import match_titles_to_catalogue
from reelrank.operators.standing import ratings_at_requests
from reelrank.plans import history_jobs, title_jobs
from tests.oracle import assert_same

CASES = [
    (history_jobs.rerating_intervals_job, history_jobs.RERATING_INTERVALS_SQL),
    (history_jobs.rating_sessions_job, history_jobs.RATING_SESSIONS_SQL),
    (history_jobs.rating_calendar_job, history_jobs.RATING_CALENDAR_SQL),
    (history_jobs.ratings_at_request_job, history_jobs.RATINGS_AT_REQUEST_SQL),
    (title_jobs.match_titles_to_catalogue_job, title_jobs.MATCH_TITLES_SQL),
    (title_jobs.genre_charts_job, title_jobs.GENRE_CHARTS_SQL),
    (title_jobs.similar_titles_job, title_jobs.SIMILAR_TITLES_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_similar_titles_in_blocks(spark):
    """Several blocks of titles and users, and one user who rated everything."""
    draw = random.Random(2)
    rows = [(0, f"t{t:02}", draw.randrange(1, 11) / 2) for t in range(40)]
    rows += [(u, f"t{t:02}", draw.randrange(1, 11) / 2) for u in range(1, 60) for t in draw.sample(range(40), draw.randrange(1, 9))]
    of = defaultdict(dict)
    for user, title, rating in rows:
        of[title][user] = rating
    want = []
    for title, mine in of.items():
        scored = []
        for other, theirs in of.items():
            common = mine.keys() & theirs.keys()
            if other != title and common:
                length = (sum(r * r for r in mine.values()) * sum(r * r for r in theirs.values())) ** 0.5
                scored.append((-round(sum(mine[u] * theirs[u] for u in common) / length, 9), other, len(common)))
        want += [(title, rank, other, -s, n) for rank, (s, other, n) in enumerate(sorted(scored)[:5], 1)]
    table = spark.createDataFrame(rows, "user_id long, title string, rating double")
    for blocks in ((7, 50), (100, 1000)):
        assert sorted(map(tuple, similar_titles(table, 5, *blocks).collect())) == sorted(want)
    assert similar_titles(table.limit(0)).count() == 0


def test_spellings_of_one_title(spark):
    composed, decomposed = "Le H\u00e9ros (1994)", "Le He\u0301ros (1994)"
    others = ["Le Heros (1994)", "Le H\u00e9ros  (1994)", "", "Le H\u00e8ros (1994)"]
    spellings = [composed, decomposed, f"\u00a0{composed.upper()} ", *others]
    lines = spark.createDataFrame([(t, "f", n) for n, t in enumerate([*spellings, composed])] + [(composed, "f", 0)], "title string, file_name string, line_no int")
    movies = spark.createDataFrame([(1, decomposed), (2, composed), (3, "Le Heros (1994)")], "movie_id long, title string")
    found = defaultdict(set)
    for row in match_titles_to_catalogue(lines, movies).collect():
        found[row.title].add((row.movie_id, row.n_lines))
    both = {1, 2}
    assert [{movie for movie, _ in found[t]} for t in spellings] == [both, both, both, {3}, {None}, {None}, {None}]
    assert {n for _, n in found[composed]} == {2}


def test_running_values_of_a_group_in_many_parts(spark):
    """One group holds most rows, and parts are few rows long."""
    draw = random.Random(4)
    rows = [("big" if draw.random() < 0.8 else f"g{draw.randrange(9)}", n, draw.choice([None, draw.randrange(-9, 9)])) for n in range(300)]
    table = spark.createDataFrame(rows, "g string, n int, v int")
    values = {"total": (TOTAL, F.col("v")), "before": (LATEST, F.struct("n", "v"))}
    for row in with_earlier(table, ["g"], ["n"], values, parts=40).collect():
        earlier = [r for r in rows if r[0] == row.g and r[1] < row.n]
        assert row.total == (sum(v for *_, v in earlier if v is not None) if any(v is not None for *_, v in earlier) else None)
        assert (tuple(row.before) if row.before else None) == (earlier[-1][1:] if earlier else None)


def test_sessions_end_after_more_than_half_an_hour(spark):
    start = datetime.datetime(2024, 2, 28, 23, 40, tzinfo=datetime.timezone.utc)
    minutes = [0, 0, 30, 60, 90.0001, 200]
    rows = [(1, f"t{n % 2}", start + datetime.timedelta(minutes=m), "f", n, float(n)) for n, m in enumerate(minutes)] + [(2, "t", None, "f", 9, 1.0)]
    lines = spark.createDataFrame(rows, "user_id long, title string, rated_at timestamp, file_name string, line_no int, rating double")
    found = history.rating_sessions(lines).orderBy("started_at").select("n_ratings", "n_titles", "mean_rating").collect()
    assert list(map(tuple, found)) == [(4, 2, 1.5), (1, 1, 4.0), (1, 1, 5.0)]
