"""Evaluation jobs beyond the presets: a popularity baseline and coverage.

Both run on the prepared split of the 'full' preset (user sample 0.8,
K = 10, per-user split 0.8, seed 42).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import candidates, metrics, recommend
from reelrank.operators.baselines import popularity_model
from reelrank.operators.splitting import test_rows, train_rows
from reelrank.operators.tables import overwrite
from reelrank.plans.context import prepared_split, preset, trained_model
from reelrank.plans.preparation_jobs import PREPARED_PRELUDE
from reelrank.plans.sql_common import RANKING_METRICS_TAIL
from reelrank.storage import join_path, new_run_folder

TOP_K = 100


def popularity_baseline_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking report of the most-popular recommender (no rating model, so rmse is null)."""
    split_df = prepared_split(spark, data_dir, preset(spark, data_dir, "full")).table
    recs = recommend.recommend_all_users(popularity_model(split_df), split_df, TOP_K)
    report = metrics.evaluation_report(candidates.distinct_users(split_df), recs, test_rows(split_df), None, TOP_K)
    return overwrite(report, join_path(new_run_folder(spark, "popularity-baseline"), "report"))


def catalogue_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue coverage of the trained model's top-k lists, k = 1..100."""
    settings = preset(spark, data_dir, "full")
    split_df = prepared_split(spark, data_dir, settings).table
    run_dir = new_run_folder(spark, "coverage")
    model = trained_model(spark, data_dir, settings)
    recs = overwrite(recommend.recommend_all_users(model, split_df, TOP_K), join_path(run_dir, "recommendations"))
    coverage = metrics.catalogue_coverage(recs, candidates.distinct_items(split_df), list(range(1, TOP_K + 1)))
    return overwrite(coverage, join_path(run_dir, "coverage"))


SEGMENT_CUTOFFS = [10, 50, 100]
SEGMENT_QUANTILES = [1 / 3, 2 / 3]


def user_activity_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking metrics of the trained 'full' model per user-activity tercile.

    Users of the prepared split are cut into 'light', 'regular' and 'heavy'
    by approximate terciles of their train rows; each segment reports its
    size, degree range and metrics at k = 10, 50 and 100.
    """
    settings = preset(spark, data_dir, "full")
    split_df = prepared_split(spark, data_dir, settings).table
    run_dir = new_run_folder(spark, "segments")
    model = trained_model(spark, data_dir, settings)
    recs = overwrite(recommend.recommend_all_users(model, split_df, TOP_K), join_path(run_dir, "recommendations"))
    users = candidates.distinct_users(split_df)
    train_deg = train_rows(split_df).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    deg = users.join(train_deg, "user_id", "left").na.fill(0, ["degree"])
    low, high = deg.approxQuantile("degree", SEGMENT_QUANTILES, 0.001)
    segment = (
        F.when(F.col("degree") <= F.lit(low), F.lit("light"))
        .when(F.col("degree") <= F.lit(high), F.lit("regular"))
        .otherwise(F.lit("heavy"))
    )
    segments = deg.withColumn("segment", segment)
    ranges = segments.groupBy("segment").agg(
        F.min("degree").cast("bigint").alias("min_degree"), F.max("degree").cast("bigint").alias("max_degree")
    )
    report = metrics.ranking_metrics_by_segment(segments, recs, test_rows(split_df), SEGMENT_CUTOFFS)
    out = report.join(ranges, "segment").select(
        "segment", "n_users", "min_degree", "max_degree", "k", "ndcg", "precision", "recall", "map"
    )
    return overwrite(out, join_path(run_dir, "segments"))


# Reference query (DuckDB SQL over one view per input table).

POPULARITY_BASELINE_REPORT_SQL = (
    PREPARED_PRELUDE
    + f""",
train AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'train'),
pop AS (
    SELECT i.item_id, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT item_id FROM prepared) i
    LEFT JOIN (SELECT item_id, count(*) AS n FROM prepared WHERE split = 'train' GROUP BY item_id) c
      ON i.item_id = c.item_id
),
cands AS (
    SELECT t.user_id, p.item_id, p.n
    FROM (SELECT DISTINCT user_id FROM train) t, pop p
    WHERE NOT EXISTS (SELECT 1 FROM train x WHERE x.user_id = t.user_id AND x.item_id = p.item_id)
),
recs AS (
    SELECT user_id, rank, item_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id ASC) AS rank FROM cands)
    WHERE rank <= {TOP_K}
)"""
    + RANKING_METRICS_TAIL
    + "\nSELECT k, CAST(NULL AS DOUBLE) AS rmse, ndcg, precision, recall, map FROM metrics"
)
