"""End-to-end preset runs: prepare, train, evaluate, recommend.

A run writes every stage to its own table under ``run_dir``::

    split/            prepared interactions with the split column
    user_factors/     trained factors (id, features)
    item_factors/
    recommendations/  top-k unseen items per train user
    report/           one row per cut-off: rmse, ndcg, precision, recall, map
    top_titles/       ten best unseen titles for one random user

A stage whose table is complete is read back instead of recomputed, so a
run that was stopped resumes from its last completed stage.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import candidates, metrics, recommend
from reelrank.operators.factors import FactorModel, rmse, score_pairs, train_als
from reelrank.operators.splitting import split_holdout, test_rows, train_rows
from reelrank.operators.tables import build_once, overwrite
from reelrank.plans.prepare import Prepared, prepare_training_data
from reelrank.plans.presets import Preset
from reelrank.storage import exists, join_path

REPORT_SCHEMA = "k int, rmse double, ndcg double, precision double, recall double, map double"


@dataclass
class RunResult:
    """Tables written by a preset run."""

    split: DataFrame
    model: FactorModel
    rmse: float | None
    report: DataFrame
    top_titles: DataFrame | None


def fit_factors(train: DataFrame, settings: Preset, run_dir: str, seed: int | None = None) -> FactorModel:
    """Train (or reload) the factor tables of a run."""
    spark = train.sparkSession
    users_path = join_path(run_dir, "user_factors")
    items_path = join_path(run_dir, "item_factors")
    if exists(spark, users_path) and exists(spark, items_path):
        return FactorModel(spark.read.parquet(users_path), spark.read.parquet(items_path))
    model = train_als(
        train,
        rank=settings.rank,
        max_iter=settings.max_iter,
        reg_param=settings.reg_param,
        seed=settings.seed if seed is None else seed,
    )
    return FactorModel(overwrite(model.user_factors, users_path), overwrite(model.item_factors, items_path))


def test_rmse(model: FactorModel, split_df: DataFrame) -> float | None:
    """RMSE over test rows whose user and item have factors (None if none)."""
    scored = score_pairs(test_rows(split_df).select("user_id", "item_id", "rating"), model)
    return rmse(scored).first()["rmse"]


def top_titles_for_user(
    model: FactorModel, split_df: DataFrame, dictionary: DataFrame, user_id: int, n: int = 10
) -> DataFrame:
    """The user's ``n`` best-scored unseen catalogue items, with titles."""
    return recommend.recommend_for_user(model, split_df, dictionary, user_id, n)


def run_preset(
    usable: DataFrame,
    dictionary: DataFrame,
    settings: Preset,
    run_dir: str,
    with_top_titles: bool = True,
    prepared: Prepared | None = None,
    model: FactorModel | None = None,
) -> RunResult:
    """Run a preset end to end, writing each stage under ``run_dir``.

    A split (and a model trained on its train rows) that was already
    written for the same preset can be passed in and is then reused.
    """
    spark = usable.sparkSession
    seed = random.SystemRandom().randrange(1 << 31) if settings.seed is None else settings.seed
    if prepared is None:
        prepared = prepare_training_data(
            usable,
            join_path(run_dir, "split"),
            sampler=settings.sampler,
            sample_fraction=settings.sample_fraction,
            kcore_k=settings.kcore_k,
            splitter=settings.splitter,
            split_fraction=settings.split_fraction,
            seed=seed,
            state_dir=join_path(run_dir, "kcore_state"),
        )
    split_df = prepared.table
    if model is None:
        model = fit_factors(train_rows(split_df), settings, run_dir, seed)
    err = test_rmse(model, split_df)
    if settings.top_k:
        recs = build_once(
            spark,
            join_path(run_dir, "recommendations"),
            lambda: recommend.recommend_all_users(model, split_df, settings.top_k),
        )
        report = metrics.evaluation_report(
            candidates.distinct_users(split_df), recs, test_rows(split_df), err, settings.top_k
        )
    else:
        report = spark.createDataFrame([(None, err, None, None, None, None)], REPORT_SCHEMA)
    report = build_once(spark, join_path(run_dir, "report"), lambda: report)
    titles = None
    if with_top_titles:
        pick = candidates.random_user(split_df).first()
        if pick is not None:
            titles = build_once(
                spark,
                join_path(run_dir, "top_titles"),
                lambda: top_titles_for_user(model, split_df, dictionary, int(pick["user_id"]), settings.serve_n),
            )
    return RunResult(split_df, model, err, report, titles)


def quick_holdout_run(
    usable: DataFrame,
    dictionary: DataFrame,
    settings: Preset,
    run_dir: str,
    user_id: int = 7,
    n: int = 10,
) -> DataFrame:
    """The simple preset: line hold-out, train, test RMSE, top-n for one user.

    Each line goes to train with probability ``split_fraction`` under a
    seed drawn once on the driver (the preset is unseeded); copies of a line
    land together.  Candidates are all items with trained factors that the
    user has no usable row for.  The test RMSE is written to ``run_dir/rmse``
    and repeated on every output row.
    """
    spark = usable.sparkSession
    seed = random.SystemRandom().randrange(1 << 31) if settings.seed is None else settings.seed
    split_df = build_once(
        spark, join_path(run_dir, "split"), lambda: split_holdout(usable, settings.split_fraction, seed)
    )
    model = fit_factors(train_rows(split_df), settings, run_dir, seed)
    err = test_rmse(model, split_df)
    overwrite(spark.createDataFrame([(err,)], "rmse double"), join_path(run_dir, "rmse"))
    catalogue = model.item_factors.select(F.col("id").alias("item_id"))
    top = recommend.recommend_for_user(model, usable, dictionary, user_id, n, catalogue=catalogue)
    return top.withColumn("rmse", F.lit(err).cast("double"))
