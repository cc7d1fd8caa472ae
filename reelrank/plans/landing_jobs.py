"""Jobs over landing lines: de-duplication, ingestion, quarantine, audit, merge.

Each job takes ``(spark, data_dir)``; ``rating_rows`` stands for the landing
files.  Ingestion and the current ratings add to their tables in the session's
lasting work folder, if it names one.  All other tables go to a fresh run
folder in the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import landing, profile
from reelrank.operators.tables import overwrite
from reelrank.plans.context import clean_rating_lines, current_ratings
from reelrank.plans.sql_common import RATINGS_PRELUDE
from reelrank.sources.tables import read_rating_lines
from reelrank.storage import join_path, new_run_folder, work_folder


def drop_redelivered_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct landing line, all columns unchanged."""
    return landing.drop_redelivered_rows(read_rating_lines(spark, data_dir))


def _ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    run_dir = work_folder(spark, "ingest", data_dir.rstrip("/"))
    return landing.ingest_lines(
        read_rating_lines(spark, data_dir), join_path(run_dir, "ratings"), join_path(run_dir, "quarantine")
    )


def ingest_rating_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated ratings table after loading every landing line once."""
    return _ingest(spark, data_dir)[0]


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: rejected lines with raw text and reason."""
    return _ingest(spark, data_dir)[1]


def landing_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of rows, lines, clean and rejected lines, and time range."""
    needed = ["user_ref", "rating", "rated_at", "file_name", "line_no", "ingested_at"]
    audit = landing.landing_file_audit(read_rating_lines(spark, data_dir, needed))
    return overwrite(audit, join_path(new_run_folder(spark, "landing-audit"), "audit"))


def upsert_current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, title) from clean lines and the change feed."""
    return current_ratings(spark, data_dir)


def rating_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month: clean lines, users, rating mean and spread, re-rating share."""
    report = profile.rating_drift(clean_rating_lines(spark, data_dir))
    return overwrite(report, join_path(new_run_folder(spark, "rating-drift"), "drift"))


# Reference queries (DuckDB SQL over one view per input table).

DROP_REDELIVERED_ROWS_SQL = "SELECT DISTINCT ON (file_name, line_no) * FROM rating_rows"

LINES_PRELUDE = (
    RATINGS_PRELUDE
    + """,
lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM typed),
checked AS (
    SELECT *,
           CASE WHEN user_id IS NULL THEN 'bad_user'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN rating < 0.5 OR rating > 5 THEN 'rating_out_of_range'
           END AS reason
    FROM lines
)"""
)

INGEST_RATING_FILES_SQL = (
    LINES_PRELUDE
    + """
SELECT user_id, title, rating, rated_at, file_name, line_no, ingested_at FROM checked WHERE reason IS NULL"""
)

QUARANTINE_BAD_ROWS_SQL = (
    LINES_PRELUDE
    + """
SELECT file_name, line_no, user_ref, rating_text, reason FROM checked WHERE reason IS NOT NULL"""
)

LANDING_FILE_AUDIT_SQL = (
    LINES_PRELUDE
    + """,
stored AS (
    SELECT file_name, count(*) AS n_rows, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
           max(ingested_at) AS ingested_at
    FROM rating_rows GROUP BY file_name
),
per_file AS (
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (WHERE reason IS NULL) AS n_clean,
           count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
    FROM checked GROUP BY file_name
)
SELECT s.file_name, CAST(s.n_rows AS BIGINT) AS n_rows, CAST(p.n_lines AS BIGINT) AS n_lines,
       CAST(p.n_clean AS BIGINT) AS n_clean, CAST(p.n_rejected AS BIGINT) AS n_rejected,
       s.first_rated_at, s.last_rated_at, s.ingested_at
FROM stored s JOIN per_file p ON s.file_name = p.file_name"""
)

CURRENT_PRELUDE = (
    LINES_PRELUDE
    + """,
changes AS (SELECT DISTINCT ON (change_id) * FROM rating_changes),
events AS (
    SELECT user_id, title, rating, rated_at AS event_at, 'upsert' AS op,
           CASE WHEN rated_at IS NULL THEN 0 ELSE 1 END AS has_time, rated_at AS t, 0 AS is_change,
           -1 AS change_id, file_name, line_no
    FROM checked WHERE reason IS NULL
    UNION ALL
    SELECT c.user_id, m.title, c.rating, c.changed_at AS event_at, c.op,
           1 AS has_time, c.changed_at AS t, 1 AS is_change, c.change_id, '' AS file_name, -1 AS line_no
    FROM changes c JOIN movies m ON c.movie_id = m.movie_id
    WHERE c.op = 'delete' OR (c.op = 'upsert' AND c.rating IS NOT NULL AND c.rating BETWEEN 0.5 AND 5)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, title
                                 ORDER BY has_time DESC, t DESC NULLS LAST, is_change DESC, change_id DESC,
                                          file_name DESC, line_no DESC) AS rn
    FROM events
),
current_ratings AS (
    SELECT user_id, title, rating, event_at AS updated_at FROM ranked WHERE rn = 1 AND op <> 'delete'
)"""
)

UPSERT_CURRENT_RATINGS_SQL = CURRENT_PRELUDE + "SELECT * FROM current_ratings"

RATING_DRIFT_REPORT_SQL = (
    LINES_PRELUDE
    + """,
clean AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, title ORDER BY ingested_at, file_name, line_no) > 1 AS rerating,
           CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS month
    FROM checked WHERE reason IS NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       avg(CASE WHEN rerating THEN 1e0 ELSE 0e0 END) AS rerating_share
FROM clean GROUP BY month"""
)
