"""ALS recovers a planted low-rank matrix; current-rating merge rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.functions.draws import draw
from reelrank.operators.factors import rmse, score_pairs, train_als

BIG = 2**40


def test_als_recovers_planted_ratings_with_64_bit_ids(spark):
    grid = spark.range(0, 200).withColumnRenamed("id", "u").crossJoin(spark.range(0, 100).withColumnRenamed("id", "i"))
    rating = ((1 + F.col("u") % 3) * (1 + F.col("i") % 4) + (1 + F.col("u") % 5) * (1 + F.col("i") % 7)) / 10.0
    cells = grid.select(
        (F.col("u") + F.lit(BIG)).alias("user_id"), F.col("i").alias("item_id"), rating.alias("rating"), "u", "i"
    ).where(draw(42, "row", ["u", "i"]) < 0.4)
    train = cells.where(draw(42, "split", ["u", "i"]) < 0.8)
    test = cells.where(draw(42, "split", ["u", "i"]) >= 0.8)
    model = train_als(train, rank=10, max_iter=15, reg_param=0.01, seed=42)
    err = rmse(score_pairs(test.select("user_id", "item_id", "rating"), model)).first()["rmse"]
    assert err < 0.1
    ids = {r["id"] for r in model.user_factors.collect()}
    assert min(ids) >= BIG
    assert model.user_factors.where(F.exists("features", lambda x: x < 0)).count() == 0
