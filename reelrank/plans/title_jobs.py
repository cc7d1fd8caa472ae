"""Jobs over titles: neighbours, catalogue films and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import biases, similarity, spelling
from reelrank.operators.kcore import kcore_filter
from reelrank.plans.context import current_ratings
from reelrank.plans.landing_jobs import CURRENT_PRELUDE
from reelrank.plans.sql_common import KCORE_ROUNDS
from reelrank.sources.tables import read_rating_lines, read_table

# Users and titles need more current ratings than this to count for similarity.
LEAST_RATINGS = 10


def similar_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles most liked by the users of each title with enough ratings."""
    core = kcore_filter(current_ratings(spark, data_dir), LEAST_RATINGS, item_col="title").rows
    return similarity.similar_titles(core)


SIMILAR_TITLES_SQL = (
    CURRENT_PRELUDE
    + """,
kcore_input AS (SELECT user_id, title AS item_id FROM current_ratings),
ks AS (SELECT 10 AS k)"""
    + KCORE_ROUNDS
    + """,
core AS (
    SELECT c.user_id, c.title, c.rating
    FROM current_ratings c JOIN kcore_final f ON c.user_id = f.user_id AND c.title = f.item_id
),
squares AS (SELECT title, sum(rating * rating) AS total FROM core GROUP BY title),
products AS (
    SELECT a.title, b.title AS similar_title, sum(a.rating * b.rating) AS product, count(*) AS n_common
    FROM core a JOIN core b ON a.user_id = b.user_id AND a.title <> b.title
    GROUP BY a.title, b.title
),
scored AS (
    SELECT p.title, p.similar_title, round(p.product / sqrt(s.total * t.total), 9) AS similarity, p.n_common
    FROM products p JOIN squares s ON p.title = s.title JOIN squares t ON p.similar_title = t.title
)
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY similarity DESC, similar_title) AS INTEGER) AS rank,
       similar_title, similarity, n_common
FROM scored QUALIFY rank <= 10"""
)


def rating_biases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's and every title's mean current rating, and what it would be among average titles and users."""
    return biases.rating_biases(current_ratings(spark, data_dir))


def match_titles_to_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title spelling of the rating lines with the catalogue films it names."""
    lines = read_rating_lines(spark, data_dir, ["title", "file_name", "line_no"])
    return spelling.match_titles_to_catalogue(lines, read_table(spark, data_dir, "movies"))


# White space that titles are trimmed of, as character numbers.
_SPACES = ", ".join(map(str, [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]))
_KEY_SQL = f"lower(nfc_normalize(trim(title, (SELECT string_agg(chr(CAST(c AS INTEGER)), '') FROM unnest([{_SPACES}]) t(c)))))"

MATCH_TITLES_SQL = f"""
WITH films AS (SELECT {_KEY_SQL} AS key, movie_id, title AS catalogue_title FROM movies),
spellings AS (
    SELECT {_KEY_SQL} AS key, title, count(DISTINCT (file_name, line_no)) AS n_lines FROM rating_rows GROUP BY title
)
SELECT s.title, f.movie_id, f.catalogue_title, s.n_lines FROM spellings s LEFT JOIN films f ON s.key = f.key"""


def genre_charts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated films of every genre, for users without ratings."""
    return spelling.genre_charts(current_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


GENRE_CHARTS_SQL = (
    CURRENT_PRELUDE
    + f""",
films AS (SELECT {_KEY_SQL} AS key, movie_id, title, genres FROM movies),
rated AS (
    SELECT f.movie_id, count(*) AS n_ratings, round(avg(c.rating), 9) AS mean_rating
    FROM (SELECT {_KEY_SQL} AS key, rating FROM current_ratings) c JOIN films f ON c.key = f.key
    GROUP BY f.movie_id HAVING count(*) > 10
),
listed AS (SELECT DISTINCT movie_id, title, trim(unnest(string_split(genres, '|'))) AS genre FROM films)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, mean_rating
FROM listed JOIN rated USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)') QUALIFY rank <= 10"""
)
