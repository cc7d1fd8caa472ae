"""Reference recommenders that a trained model must beat.

The most-popular recommender scores every item by its number of train rows
and shows each user the most popular items the user has not rated in
train.  It is expressed as a rank-1 factor model (user factor 1, item
factor = train count, in double precision so counts stay exact), so the
same exact top-k path and metrics apply to it as to a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.factors import FactorModel
from reelrank.operators.splitting import TRAIN


def popularity_model(split_df: DataFrame) -> FactorModel:
    """Rank-1 factors: every train user 1.0, every catalogue item its train count."""
    train = split_df.where(F.col("split") == TRAIN)
    counts = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    items = (
        split_df.select("item_id")
        .distinct()
        .join(counts, "item_id", "left")
        .select(F.col("item_id").alias("id"), F.array(F.coalesce("n", F.lit(0)).cast("double")).alias("features"))
    )
    users = train.select("user_id").distinct().select(
        F.col("user_id").alias("id"), F.array(F.lit(1.0).cast("double")).alias("features")
    )
    return FactorModel(user_factors=users, item_factors=items)
