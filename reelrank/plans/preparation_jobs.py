"""Jobs for sampling, k-core filtering, splitting and candidate sets.

Samplers, passes and splitters run on the usable interactions (typed lines
with a user id and a rating).  Candidate-set jobs run on the prepared split
of the 'full' preset: user sample 0.8, K = 10, per-user split 0.8, seed 42.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import candidates, kcore, sampling, splitting
from reelrank.operators.tables import overwrite
from reelrank.plans.context import kcore_state, prepared_split, preset, rating_inputs
from reelrank.plans.sql_common import KCORE_ROUNDS, RATINGS_PRELUDE, draw_sql, hash_sql
from reelrank.storage import join_path, new_run_folder

LOG = logging.getLogger(__name__)

P = 0.8
SEED = 42
K = 10
SPLIT = 0.8
SWEEP_KS = [5, 10, 20, 50]


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_inputs(spark, data_dir).usable


def sample_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable line kept with probability 0.8 (seed 42)."""
    return sampling.sample_interactions(_usable(spark, data_dir), P, SEED)


def sample_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user kept with probability 0.8 (seed 42), with all rows."""
    return sampling.sample_users(_usable(spark, data_dir), P, SEED)


def sample_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item kept with probability 0.8 (seed 42), with all rows."""
    return sampling.sample_items(_usable(spark, data_dir), P, SEED)


def sample_within_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly round_half_even(0.8 n) of each user's n rows."""
    return sampling.sample_within_users(_usable(spark, data_dir), P, SEED)


def sample_within_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly round_half_even(0.8 n) of each item's n rows."""
    return sampling.sample_within_items(_usable(spark, data_dir), P, SEED)


def kcore_users_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass keeping users with more than 10 rows."""
    return kcore.kcore_users_pass(_usable(spark, data_dir), K)


def kcore_items_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass keeping items with more than 10 rows."""
    return kcore.kcore_items_pass(_usable(spark, data_dir), K)


def kcore_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The K=10 core of the usable interactions; the number of rounds is logged."""
    core = kcore.kcore_filter(_usable(spark, data_dir), K, state_dir=kcore_state(spark, data_dir, K))
    LOG.info("k-core with K=%d took %d rounds", K, core.rounds)
    return core.rows


def kcore_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core size and rounds for K in 5, 10, 20 and 50."""
    return kcore.kcore_sweep(_usable(spark, data_dir), SWEEP_KS)


def split_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level 80/20 split (seed 42), written as one table."""
    return overwrite(splitting.split_holdout(_usable(spark, data_dir), SPLIT, SEED), join_path(new_run_folder(spark, "split-holdout"), "split"))


def split_user_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 80/20 split (seed 42)."""
    return splitting.split_user_holdout(_usable(spark, data_dir), SPLIT, SEED)


def split_leave_one_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One random held-out item per user (seed 42)."""
    return splitting.split_leave_one_out(_usable(spark, data_dir), SEED)


def split_temporal_leave_one_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest item held out."""
    return splitting.split_temporal_leave_one_out(_usable(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared split of the 'full' preset (written once per run)."""
    return prepared_split(spark, data_dir, preset(spark, data_dir, "full")).table


def prepare_training_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled, k-core filtered and split interactions of the 'full' preset."""
    return prepared(spark, data_dir)


def distinct_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of the prepared interactions."""
    return candidates.distinct_items(prepared(spark, data_dir))


def distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user population of the prepared interactions."""
    return candidates.distinct_users(prepared(spark, data_dir))


def random_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user of the prepared interactions, uniformly at random."""
    return candidates.random_user(prepared(spark, data_dir))


def _busiest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int | None]:
    p = prepared(spark, data_dir)
    return p, candidates.most_active_user(p)


def seen_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items rated by the most active prepared user."""
    p, user = _busiest(spark, data_dir)
    if user is None:
        return spark.createDataFrame([], "user_id long, item_id long")
    return candidates.seen_items(p, user)


def unseen_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items the most active prepared user has not rated."""
    p, user = _busiest(spark, data_dir)
    if user is None:
        return spark.createDataFrame([], "user_id long, item_id long")
    return candidates.unseen_items(p, candidates.distinct_items(p), user)


def unseen_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (train user, catalogue item) pair without a train row."""
    p = prepared(spark, data_dir)
    train = p.where(F.col("split") == splitting.TRAIN).select("user_id", "item_id")
    return candidates.unseen_pairs(train, candidates.distinct_items(p))


# Reference queries (DuckDB SQL over one view per input table) stating what
# each job above returns; the tests compare the jobs with them.

_LINE_KEYS_SQL = "file_name, CAST(line_no AS VARCHAR)"
_COLS = "user_id, item_id, title, rating, rated_at, file_name, line_no"

SAMPLE_INTERACTIONS_SQL = (
    RATINGS_PRELUDE + f"\nSELECT {_COLS} FROM usable WHERE {draw_sql('row', _LINE_KEYS_SQL)} < 0.8e0"
)

SAMPLE_USERS_SQL = (
    RATINGS_PRELUDE + f"\nSELECT {_COLS} FROM usable WHERE {draw_sql('user', 'CAST(user_id AS VARCHAR)')} < 0.8e0"
)

SAMPLE_ITEMS_SQL = (
    RATINGS_PRELUDE + f"\nSELECT {_COLS} FROM usable WHERE {draw_sql('item', 'CAST(item_id AS VARCHAR)')} < 0.8e0"
)

SAMPLE_WITHIN_USERS_SQL = (
    RATINGS_PRELUDE
    + f"""
SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY {hash_sql('within_user', _LINE_KEYS_SQL)}, file_name, line_no) AS rn,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM usable)
WHERE rn <= round_even(n * 0.8e0, 0)"""
)

SAMPLE_WITHIN_ITEMS_SQL = (
    RATINGS_PRELUDE
    + f"""
SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id
                                 ORDER BY {hash_sql('within_item', _LINE_KEYS_SQL)}, file_name, line_no) AS rn,
           count(*) OVER (PARTITION BY item_id) AS n
    FROM usable)
WHERE rn <= round_even(n * 0.8e0, 0)"""
)

KCORE_USERS_PASS_SQL = (
    RATINGS_PRELUDE
    + f"\nSELECT {_COLS} FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS d FROM usable) WHERE d > 10"
)

KCORE_ITEMS_PASS_SQL = (
    RATINGS_PRELUDE
    + f"\nSELECT {_COLS} FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS d FROM usable) WHERE d > 10"
)

KCORE_FILTER_SQL = (
    RATINGS_PRELUDE
    + """,
kcore_input AS (SELECT user_id, item_id FROM usable),
ks AS (SELECT 10 AS k)"""
    + KCORE_ROUNDS
    + f"""
SELECT {_COLS} FROM usable u
WHERE EXISTS (SELECT 1 FROM kcore_final f WHERE f.user_id = u.user_id AND f.item_id = u.item_id)"""
)

KCORE_SWEEP_SQL = (
    RATINGS_PRELUDE
    + """,
kcore_input AS (SELECT user_id, item_id FROM usable),
ks AS (SELECT * FROM (VALUES (5), (10), (20), (50)) t(k))"""
    + KCORE_ROUNDS
    + """
SELECT CAST(s.k AS INTEGER) AS k,
       CAST(coalesce(sum(f.w), 0) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT f.item_id) AS BIGINT) AS n_items,
       s.rounds
FROM kcore_stats s LEFT JOIN kcore_final f ON f.k = s.k
GROUP BY s.k, s.rounds"""
)

SPLIT_HOLDOUT_SQL = (
    RATINGS_PRELUDE
    + f"""
SELECT {_COLS}, CASE WHEN {draw_sql('split', _LINE_KEYS_SQL)} < 0.8e0 THEN 'train' ELSE 'test' END AS split
FROM usable"""
)

_USER_HOLDOUT_TAIL = f"""
SELECT {_COLS}, CASE WHEN rn <= round_even(n * (1 - 0.8e0), 0) THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY {hash_sql('split', _LINE_KEYS_SQL)}, file_name, line_no) AS rn,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM split_input)"""

SPLIT_USER_HOLDOUT_SQL = RATINGS_PRELUDE + ",\nsplit_input AS (SELECT * FROM usable)" + _USER_HOLDOUT_TAIL

SPLIT_LEAVE_ONE_OUT_SQL = (
    RATINGS_PRELUDE
    + f""",
picked AS (
    SELECT user_id, item_id AS held_out FROM (
        SELECT user_id, item_id,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY {hash_sql('loo', _LINE_KEYS_SQL)}, file_name, line_no) AS rn
        FROM usable)
    WHERE rn = 1
)
SELECT u.user_id, u.item_id, u.title, u.rating, u.rated_at, u.file_name, u.line_no,
       CASE WHEN u.item_id = p.held_out THEN 'test' ELSE 'train' END AS split
FROM usable u JOIN picked p ON u.user_id = p.user_id"""
)

SPLIT_TEMPORAL_LEAVE_ONE_OUT_SQL = (
    RATINGS_PRELUDE
    + """,
picked AS (
    SELECT user_id, item_id AS held_out FROM (
        SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id ASC) AS rn
        FROM usable WHERE rated_at IS NOT NULL)
    WHERE rn = 1
)
SELECT u.user_id, u.item_id, u.title, u.rating, u.rated_at, u.file_name, u.line_no,
       CASE WHEN u.item_id = p.held_out THEN 'test' ELSE 'train' END AS split
FROM usable u LEFT JOIN picked p ON u.user_id = p.user_id"""
)

# The 'full' preset: user sample 0.8, K = 10, per-user split 0.8, seed 42.
PREPARED_PRELUDE = (
    RATINGS_PRELUDE
    + f""",
sampled AS (SELECT * FROM usable WHERE {draw_sql('user', 'CAST(user_id AS VARCHAR)')} < 0.8e0),
kcore_input AS (SELECT user_id, item_id FROM sampled),
ks AS (SELECT 10 AS k)"""
    + KCORE_ROUNDS
    + """,
split_input AS (
    SELECT * FROM sampled s
    WHERE EXISTS (SELECT 1 FROM kcore_final f WHERE f.user_id = s.user_id AND f.item_id = s.item_id)
),
prepared AS ("""
    + _USER_HOLDOUT_TAIL
    + "\n)"
)

PREPARE_TRAINING_DATA_SQL = PREPARED_PRELUDE + "\nSELECT * FROM prepared"

DISTINCT_ITEMS_SQL = PREPARED_PRELUDE + "\nSELECT DISTINCT item_id FROM prepared"

DISTINCT_USERS_SQL = PREPARED_PRELUDE + "\nSELECT DISTINCT user_id FROM prepared"

_BUSIEST_SQL = """,
busiest AS (SELECT user_id FROM prepared GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1)"""

SEEN_ITEMS_SQL = (
    PREPARED_PRELUDE
    + _BUSIEST_SQL
    + "\nSELECT DISTINCT p.user_id, p.item_id FROM prepared p JOIN busiest b ON p.user_id = b.user_id"
)

UNSEEN_ITEMS_SQL = (
    PREPARED_PRELUDE
    + _BUSIEST_SQL
    + """
SELECT b.user_id, i.item_id FROM busiest b, (SELECT DISTINCT item_id FROM prepared) i
WHERE NOT EXISTS (SELECT 1 FROM prepared p WHERE p.user_id = b.user_id AND p.item_id = i.item_id)"""
)

UNSEEN_PAIRS_SQL = (
    PREPARED_PRELUDE
    + """,
train AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'train')
SELECT u.user_id, i.item_id
FROM (SELECT DISTINCT user_id FROM train) u, (SELECT DISTINCT item_id FROM prepared) i
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.item_id = i.item_id)"""
)
