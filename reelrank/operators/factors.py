"""Matrix-factorisation models as two factor tables.

A model is a pair of DataFrames ``(id bigint, features array<float>)`` --
one row per user and one per item -- so that scoring, top-k and metrics work
the same on a trained model and on any other factor tables.

Training uses Spark ML's ALS (explicit feedback, non-negative, each factor's
penalty scaled by its number of ratings).  ALS takes 32-bit integer ids, so
ids outside that range are first renumbered densely with
:func:`reelrank.operators.indexing.dense_index` and mapped back afterwards;
ids beyond 32 bits therefore work and are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.vectors import dot
from reelrank.operators.indexing import dense_index
from reelrank.storage import checkpoint_root

INT_MAX = 2**31 - 1
# ALS keeps on disk what it has moved since its last checkpoint: all user factors, several times an iteration.
CHECKPOINT_INTERVAL = 2
FEATURES_TYPE = T.ArrayType(T.FloatType())


@dataclass
class FactorModel:
    """User and item factor tables: ``(id bigint, features array<float>)``."""

    user_factors: DataFrame
    item_factors: DataFrame

    def long_table(self) -> DataFrame:
        """Both sides in one table ``(side, id, features)``."""
        users = self.user_factors.select(F.lit("user").alias("side"), "id", "features")
        items = self.item_factors.select(F.lit("item").alias("side"), "id", "features")
        return users.unionByName(items)


def _int_ids(df: DataFrame, col: str) -> DataFrame | None:
    """Mapping ``(col, _als_id int)``; identity-cast when ids already fit."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    if bounds["lo"] is None or (bounds["lo"] >= 0 and bounds["hi"] <= INT_MAX):
        return None
    mapped = dense_index(distinct, [F.col(col).asc()], "_als_id")
    return mapped.select(col, F.col("_als_id").cast("int").alias("_als_id"))


def train_als(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 15,
    reg_param: float = 0.01,
    seed: int | None = 42,
    nonnegative: bool = True,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    num_blocks: int | None = None,
) -> FactorModel:
    """Fit explicit-feedback ALS on every train row (repeats are observations).

    Rows with a null user, item or rating are ignored.  ``num_blocks`` sets
    both user and item block counts; by default it follows the cluster's
    parallelism (at least Spark's default of 10), so each block's factor
    solves fit one task as the cluster grows.
    """
    spark = train.sparkSession
    checkpoint_root(spark)  # ALS checkpoints its item factors there
    rows = train.select(user_col, item_col, rating_col).where(
        F.col(user_col).isNotNull() & F.col(item_col).isNotNull() & F.col(rating_col).isNotNull()
    )
    user_map = _int_ids(rows, user_col)
    item_map = _int_ids(rows, item_col)
    prepared = rows
    if user_map is not None:
        prepared = prepared.join(user_map, user_col).withColumn("_u", F.col("_als_id")).drop("_als_id")
    else:
        prepared = prepared.withColumn("_u", F.col(user_col).cast("int"))
    if item_map is not None:
        prepared = prepared.join(item_map, item_col).withColumn("_i", F.col("_als_id")).drop("_als_id")
    else:
        prepared = prepared.withColumn("_i", F.col(item_col).cast("int"))
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=nonnegative,
        implicitPrefs=False,
        userCol="_u",
        itemCol="_i",
        ratingCol=rating_col,
        coldStartStrategy="drop",
        checkpointInterval=CHECKPOINT_INTERVAL,
    )
    if seed is not None:
        als = als.setSeed(int(seed))
    blocks = num_blocks or max(10, spark.sparkContext.defaultParallelism)
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    model = als.fit(prepared.select("_u", "_i", F.col(rating_col).cast("float").alias(rating_col)))
    return FactorModel(
        user_factors=_export(model.userFactors, user_map, user_col),
        item_factors=_export(model.itemFactors, item_map, item_col),
    )


def _export(factors: DataFrame, mapping: DataFrame | None, col: str) -> DataFrame:
    feats = F.col("features").cast(FEATURES_TYPE).alias("features")
    if mapping is None:
        return factors.select(F.col("id").cast("bigint").alias("id"), feats)
    joined = factors.join(mapping, factors["id"] == mapping["_als_id"])
    return joined.select(F.col(col).cast("bigint").alias("id"), feats)


def score_pairs(
    pairs: DataFrame,
    model: FactorModel,
    user_col: str = "user_id",
    item_col: str = "item_id",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Append ``prediction`` = dot(user factors, item factors).

    Pairs whose user or item has no factors are dropped (cold start).
    Predictions are not clipped to the rating scale.
    """
    users = model.user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    items = model.item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    return (
        pairs.join(users, user_col)
        .join(items, item_col)
        .select(*pairs.columns, dot("_uf", "_if").alias(prediction_col))
    )


def rmse(predictions: DataFrame, rating_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row: root mean squared error and the number of scored rows."""
    err = F.col(rating_col).cast("double") - F.col(prediction_col).cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
