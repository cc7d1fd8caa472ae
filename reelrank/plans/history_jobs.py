"""Jobs over the times at which users rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import history, standing
from reelrank.plans.context import clean_rating_lines, rating_events
from reelrank.plans.landing_jobs import CURRENT_PRELUDE, LINES_PRELUDE
from reelrank.sources.tables import read_table

TIMED_PRELUDE = (
    LINES_PRELUDE
    + """,
clean AS (SELECT * FROM checked WHERE reason IS NULL),
timed AS (SELECT * FROM clean WHERE rated_at IS NOT NULL)"""
)


def rerating_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between each rating and the same user's rating of that title before it."""
    return history.rerating_intervals(clean_rating_lines(spark, data_dir))


RERATING_INTERVALS_SQL = (
    TIMED_PRELUDE
    + """
SELECT user_id, title, file_name, line_no, previous_rated_at, rated_at,
       epoch_us(rated_at - previous_rated_at) / 1e6 AS gap_seconds, previous_rating, rating
FROM (SELECT *, lag(rated_at) OVER w AS previous_rated_at, lag(rating) OVER w AS previous_rating
      FROM timed WINDOW w AS (PARTITION BY user_id, title ORDER BY rated_at, file_name, line_no))
WHERE previous_rated_at IS NOT NULL"""
)


def rating_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings of each user, with pauses of at most half an hour."""
    return history.rating_sessions(clean_rating_lines(spark, data_dir))


RATING_SESSIONS_SQL = (
    TIMED_PRELUDE
    + """,
starts AS (
    SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE, true) AS is_start
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS sitting
    FROM starts
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT title) AS n_titles, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""
)


def rating_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and raters by year, month and stars, with all subtotals."""
    return history.rating_calendar(clean_rating_lines(spark, data_dir))


RATING_CALENDAR_SQL = (
    TIMED_PRELUDE
    + """,
dated AS (
    SELECT CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS year, CAST(month(timezone('UTC', rated_at)) AS INTEGER) AS month, rating, user_id
    FROM clean
),
levels AS (
    SELECT 'month_rating' AS level, year, month, rating, user_id FROM dated
    UNION ALL SELECT 'month', year, month, NULL, user_id FROM dated
    UNION ALL SELECT 'year_rating', year, NULL, rating, user_id FROM dated
    UNION ALL SELECT 'year', year, NULL, NULL, user_id FROM dated
    UNION ALL SELECT 'rating', NULL, NULL, rating, user_id FROM dated
    UNION ALL SELECT 'all', NULL, NULL, NULL, user_id FROM dated
)
SELECT level, year, month, rating, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM levels GROUP BY ALL"""
)


def ratings_at_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recommendation request's user had rated by then."""
    return standing.ratings_at_requests(read_table(spark, data_dir, "recommendation_requests"), rating_events(spark, data_dir))


RATINGS_AT_REQUEST_SQL = (
    CURRENT_PRELUDE
    + """,
requests AS (SELECT DISTINCT ON (request_id) request_id, user_id, requested_at FROM recommendation_requests),
latest AS (
    SELECT r.request_id, e.title, e.rating, e.event_at, e.op
    FROM requests r JOIN events e ON r.user_id = e.user_id AND (e.has_time = 0 OR e.t <= r.requested_at)
    QUALIFY row_number() OVER (PARTITION BY r.request_id, e.title
                               ORDER BY has_time DESC, t DESC NULLS LAST, is_change DESC, change_id DESC, file_name DESC, line_no DESC) = 1
),
standing AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY event_at DESC NULLS LAST, title) AS place
    FROM latest WHERE op <> 'delete'
)
SELECT r.request_id, r.user_id, r.requested_at, count(s.title) AS n_rated, avg(s.rating) AS mean_rating,
       max(s.title) FILTER (WHERE place = 1) AS last_title, max(s.rating) FILTER (WHERE place = 1) AS last_rating,
       max(s.event_at) FILTER (WHERE place = 1) AS last_rated_at
FROM requests r LEFT JOIN standing s ON r.request_id = s.request_id GROUP BY ALL"""
)
