"""Approximate summaries with bounded error and bounded memory per task.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), merged from
  per-task sketches, never an exact distinct shuffle.
* degree quantiles: Greenwald-Khanna summaries (``percentile_approx``) over
  the per-user degree table, rank error 1/accuracy.
* heavy hitters: a frequent-items sketch (``approx_top_k``) per task, merged
  in one pass together with the row count; no shuffle by title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.profile import degrees


def approx_distinct_counts(
    typed: DataFrame,
    rsd: float = 0.01,
    user_col: str = "user_id",
    title_col: str = "title",
) -> DataFrame:
    """Estimated distinct users and items of usable rows, and titles of all rows.

    ``typed`` are typed lines, nulls included.  An item is an exact title, so
    none needs an index.  Users and items are counted over rows with both a
    user id and a rating, titles over all rows, in a single pass.
    """
    usable = F.col(user_col).isNotNull() & F.col("rating").isNotNull()
    return typed.agg(
        F.approx_count_distinct(F.when(usable, F.col(user_col)), rsd).cast("double").alias("users_est"),
        F.approx_count_distinct(F.when(usable, F.col(title_col)), rsd).cast("double").alias("items_est"),
        F.approx_count_distinct(title_col, rsd).cast("double").alias("titles_est"),
    )


def approx_degree_quantiles(
    usable: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    user_col: str = "user_id",
) -> DataFrame:
    """One row per quantile of rows-per-user, rank error at most 1/accuracy."""
    deg = degrees(usable, user_col)
    values = deg.agg(F.percentile_approx("degree", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.posexplode("v").alias("i", "degree")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("degree").cast("bigint"),
    )


def approx_top_titles(lines: DataFrame, share: float = 0.01, title_col: str = "title") -> DataFrame:
    """Titles holding at least ``share`` of all rows, with estimated row counts.

    Estimates are off by far less than a tenth of ``share`` of the rows;
    titles that hold between nine tenths of ``share`` and ``share`` may appear.
    """
    wanted, tracked = int(2 / share), min(1_000_000, int(200 / share))
    found = lines.select(F.col(title_col).alias("title")).agg(
        F.expr(f"approx_top_k(title, {wanted}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        found.select(F.explode("top").alias("top"), "total")
        .where(F.col("top.count") >= F.col("total") * F.lit(0.95 * share))
        .select(F.col("top.item").alias("title"), F.col("top.count").cast("double").alias("n_est"))
    )
