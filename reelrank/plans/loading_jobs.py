"""Jobs over raw landing lines: reading, typing, encoding and profiling.

Each job takes ``(spark, data_dir)``, reads the folder's ``rating_rows``
table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profile, sketches
from reelrank.operators.encoding import cast_ratings, decode_items, encode_items
from reelrank.operators.kcore import kcore_filter
from reelrank.plans.context import item_dictionary, rating_inputs
from reelrank.plans.sql_common import KCORE_ROUNDS, RATINGS_PRELUDE
from reelrank.sources.tables import read_rating_lines

KCORE_K = 10


def read_ratings_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines exactly as stored: every column unchanged."""
    return read_rating_lines(spark, data_dir)


def cast_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with ``user_id`` and ``rating`` parsed; malformed text is null."""
    return cast_ratings(read_rating_lines(spark, data_dir))


def load_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed interactions with the dense item index, one row per line."""
    return rating_inputs(spark, data_dir).interactions


def fit_item_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item dictionary ``(item_id, title, n)``."""
    return item_dictionary(spark, data_dir)


def encode_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user, title and rating text of every line plus its item id."""
    lines = read_rating_lines(spark, data_dir, ["user_ref", "title", "rating"])
    return encode_items(lines, item_dictionary(spark, data_dir)).select("user_ref", "title", "rating", "item_id")


def decode_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the item ids that survive the K=10 core of usable rows."""
    inputs = rating_inputs(spark, data_dir)
    core = kcore_filter(inputs.usable, KCORE_K)
    return decode_items(core.rows, inputs.dictionary)


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw lines."""
    return profile.table_shape(read_rating_lines(spark, data_dir))


def preview_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five raw lines."""
    return profile.preview_head(read_rating_lines(spark, data_dir), 5)


def preview_random_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw lines drawn uniformly at random, unseeded."""
    return profile.preview_random(read_rating_lines(spark, data_dir), 10)


def most_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten user texts with the most raw lines."""
    return profile.most_active_users(read_rating_lines(spark, data_dir, ["user_ref"]), 10)


def least_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten user texts with the fewest raw lines."""
    return profile.least_active_users(read_rating_lines(spark, data_dir, ["user_ref"]), 10)


def most_rated_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten exact titles with the most raw lines."""
    return profile.most_rated_titles(read_rating_lines(spark, data_dir, ["title"]), 10)


def dataset_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, density and rating spread of the usable interactions."""
    return profile.dataset_statistics(rating_inputs(spark, data_dir).usable)


def degree_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item degree distributions of the usable interactions."""
    return profile.degree_summary(rating_inputs(spark, data_dir).usable)


def approx_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, items and title spellings."""
    return sketches.approx_distinct_counts(cast_ratings(read_rating_lines(spark, data_dir, ["user_ref", "title", "rating"])))


def approx_degree_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of rows per user."""
    return sketches.approx_degree_quantiles(rating_inputs(spark, data_dir).usable)


def approx_top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least 1% of all raw lines."""
    return sketches.approx_top_titles(read_rating_lines(spark, data_dir, ["title"]), 0.01)


# Reference queries (DuckDB SQL over one view per input table) stating what
# each job above returns; the tests compare the jobs with them.

READ_RATINGS_TEXT_SQL = "SELECT * FROM rating_rows"

CAST_RATINGS_SQL = (
    RATINGS_PRELUDE
    + """
SELECT user_id, title, rating, rated_at, file_name, line_no, ingested_at FROM typed"""
)

LOAD_RATINGS_SQL = RATINGS_PRELUDE + "\nSELECT * FROM interactions"

FIT_ITEM_INDEX_SQL = RATINGS_PRELUDE + "\nSELECT item_id, title, n FROM dict"

ENCODE_ITEMS_SQL = (
    RATINGS_PRELUDE
    + """
SELECT r.user_ref, r.title, r.rating, d.item_id FROM rating_rows r JOIN dict d ON r.title = d.title"""
)

DECODE_ITEMS_SQL = (
    RATINGS_PRELUDE
    + """,
kcore_input AS (SELECT user_id, item_id FROM usable),
ks AS (SELECT 10 AS k)"""
    + KCORE_ROUNDS
    + """
SELECT DISTINCT f.item_id, d.title FROM kcore_final f JOIN dict d ON f.item_id = d.item_id"""
)

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS INTEGER) AS n_columns,
       ['user_ref', 'title', 'rating', 'rated_at', 'file_name', 'line_no', 'ingested_at'] AS column_names
FROM rating_rows"""

MOST_ACTIVE_USERS_SQL = """
SELECT user_ref, count(*) AS n FROM rating_rows GROUP BY user_ref
ORDER BY n DESC, user_ref ASC NULLS FIRST LIMIT 10"""

LEAST_ACTIVE_USERS_SQL = """
SELECT user_ref, count(*) AS n FROM rating_rows GROUP BY user_ref
ORDER BY n ASC, user_ref ASC NULLS FIRST LIMIT 10"""

MOST_RATED_TITLES_SQL = """
SELECT title, count(*) AS n FROM rating_rows GROUP BY title ORDER BY n DESC, title ASC LIMIT 10"""

DATASET_STATISTICS_SQL = (
    RATINGS_PRELUDE
    + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       CASE WHEN count(*) > 0 THEN count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id))::DOUBLE END
           AS density,
       avg(rating) AS mean_rating,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS stddev_rating
FROM usable"""
)

DEGREE_SUMMARY_SQL = (
    RATINGS_PRELUDE
    + """,
deg AS (
    SELECT 'user' AS side, count(*) AS d FROM usable GROUP BY user_id
    UNION ALL
    SELECT 'item' AS side, count(*) AS d FROM usable GROUP BY item_id
),
ranked AS (
    SELECT side, d, row_number() OVER (PARTITION BY side ORDER BY d) AS pos, count(*) OVER (PARTITION BY side) AS n
    FROM deg
)
SELECT side, CAST(max(n) AS BIGINT) AS n, CAST(min(d) AS BIGINT) AS min_degree,
       CAST(min(d) FILTER (WHERE pos * 2 >= n) AS BIGINT) AS median_degree, CAST(max(d) AS BIGINT) AS max_degree
FROM ranked GROUP BY side"""
)
