"""How generously each user rates, apart from how well each title is liked.

Each rating is taken as the overall mean plus a bias of its user plus a bias
of its title.  The biases that fit all ratings best, with a small penalty on
their size, solve one linear system.  A user's bias follows from those of the
titles that the user rated, so only the titles' biases are searched for, by
conjugate gradients.  The ratings are dealt out by user once and stay where
they are: each step brings them one number per title, and only sums per title
leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.indexing import dense_index
from reelrank.storage import materialise

PENALTY = 0.01
# No bias is further than this from the best one.
LARGEST_ERROR = 1e-4


def _title_biases(ratings: DataFrame, penalty: float, largest_error: float) -> DataFrame:
    """The best bias of every ``item_id``, from ``user_id, item_id, off`` with ``off`` the distance from the mean.

    It costs least if the rows of each user lie together.
    """
    shrink = 1 + penalty

    def through_users(values: DataFrame, column: str) -> DataFrame:
        """Per title, the sum over its ratings of what their users make of ``column``."""
        by_user = F.avg(column).over(Window.partitionBy("user_id")) / shrink
        return values.withColumn("by_user", by_user).groupBy("item_id").agg(
            F.sum("by_user").alias("passed"), F.count(F.lit(1)).alias("n"), F.sum("off").alias("off")
        )

    rest = F.col("off") - F.col("passed")
    state = materialise(
        through_users(ratings, "off").select("item_id", "n", F.lit(0.0).alias("bias"), rest.alias("rest"), (rest / F.col("n")).alias("way")),
        "title-biases",
    )
    left = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("n"))).first()[0] or 0.0
    # The system shrinks no error by more than this factor, so the rest bounds what is still wrong.
    enough = (largest_error * (shrink - 1 / shrink)) ** 2
    while left > enough:
        passed = through_users(ratings.join(state.select("item_id", "way"), "item_id"), "way").select("item_id", "passed")
        state = materialise(
            state.join(passed, "item_id").withColumn("turn", shrink * F.col("n") * F.col("way") - F.col("passed")).drop("passed"),
            "title-biases",
        )
        # What is left is summed anew in each step, as carried-over rounding errors would outgrow it.
        before, along, across, square = state.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("n")),
            F.sum(F.col("way") * F.col("turn")),
            F.sum(F.col("rest") * F.col("turn") / F.col("n")),
            F.sum(F.col("turn") * F.col("turn") / F.col("n")),
        ).first()
        step = before / along
        left = max(before - 2 * step * across + step * step * square, 0.0)
        rest = F.col("rest") - step * F.col("turn")
        state = state.select(
            "item_id",
            "n",
            (F.col("bias") + step * F.col("way")).alias("bias"),
            rest.alias("rest"),
            (rest / F.col("n") + left / before * F.col("way")).alias("way"),
        )
    return state.select("item_id", "bias")


def rating_biases(ratings: DataFrame, penalty: float = PENALTY, largest_error: float = LARGEST_ERROR) -> DataFrame:
    """What every user's and every title's mean rating would be among average titles and users.

    ``ratings`` needs ``user_id, title, rating``; rows with a null in one of
    them are left out, and repeats count.  Returns ``side`` ('user' or
    'title'), ``user_id``, ``title``, ``n_ratings``, ``mean_rating`` and
    ``fair_rating``, which may lie outside the star scale.  Titles are told
    apart as written.  No ratings give no rows.
    """
    rows = ratings.select("user_id", "title", F.col("rating").cast("double").alias("rating")).dropna()
    titles = materialise(dense_index(rows.select("title").distinct(), [F.col("title").asc()], "item_id"), "rated-titles")
    mean = rows.agg(F.avg("rating")).first()[0] or 0.0
    rows = materialise(rows.join(titles, "title").select("user_id", "item_id", (F.col("rating") - mean).alias("off")), "ratings-off-mean")
    # With their number given, Spark keeps the parts as they are dealt out.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = rows.repartition(parts, "user_id").sortWithinPartitions("user_id").persist()
    try:
        biases = materialise(_title_biases(together, penalty, largest_error), "title-biases")
    finally:
        together.unpersist()
    counts = [F.count(F.lit(1)).alias("n_ratings"), (F.avg("off") + mean).alias("mean_rating")]
    by_title = rows.groupBy("item_id").agg(*counts).join(biases, "item_id").join(titles, "item_id")
    by_user = rows.join(biases, "item_id").groupBy("user_id").agg(
        *counts, (F.avg(F.col("off") - F.col("bias")) / (1 + penalty)).alias("bias")
    )
    users = by_user.withColumns({"side": F.lit("user"), "title": F.lit(None).cast("string")})
    titles = by_title.withColumns({"side": F.lit("title"), "user_id": F.lit(None).cast("bigint")})
    columns = ["side", "user_id", "title", "n_ratings", "mean_rating", (F.col("bias") + mean).alias("fair_rating")]
    return users.select(*columns).unionByName(titles.select(*columns))
