"""Profiling reports over raw lines and typed interactions.

Every report is an aggregate or a top-n: grouped counts use partial
(map-side) aggregation, and top-n lists plan as ``TakeOrderedAndProject``,
which keeps only n rows per task.  Ties are broken by the key so that the
reports are deterministic.  Medians are exact and come from a histogram of
degrees (few distinct values) rather than from sorting every key.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted), ``n_columns`` and ``column_names``."""
    names = [F.lit(name) for name in df.columns]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("n_rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*names).cast(T.ArrayType(T.StringType())).alias("column_names"),
    )


def preview_head(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, in no defined order (cheapest possible read)."""
    return df.limit(n)


def preview_random(df: DataFrame, n: int = 10, seed: int | None = None) -> DataFrame:
    """``n`` rows drawn uniformly without replacement; unseeded by default.

    A seed is fixed on the driver and the rows are ranked by ``rand(seed)``,
    so a retried task recomputes the same values.
    """
    chosen = random.SystemRandom().randrange(1 << 62) if seed is None else seed
    return df.orderBy(F.rand(chosen)).limit(n)


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def most_active_users(df: DataFrame, n: int = 10, user_col: str = "user_ref") -> DataFrame:
    """The ``n`` user keys with the most rows (null is a key of its own)."""
    return _count_by(df, user_col).orderBy(F.col("n").desc(), F.col(user_col).asc_nulls_first()).limit(n)


def least_active_users(df: DataFrame, n: int = 10, user_col: str = "user_ref") -> DataFrame:
    """The ``n`` user keys with the fewest rows (null is a key of its own)."""
    return _count_by(df, user_col).orderBy(F.col("n").asc(), F.col(user_col).asc_nulls_first()).limit(n)


def most_rated_titles(df: DataFrame, n: int = 10, title_col: str = "title") -> DataFrame:
    """The ``n`` exact titles with the most rows, ties by title."""
    return _count_by(df, title_col).orderBy(F.col("n").desc(), F.col(title_col).asc_nulls_first()).limit(n)


def dataset_statistics(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Rows, distinct users and items, matrix density and rating spread."""
    stats = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(user_col).cast("bigint").alias("n_users"),
        F.count_distinct(item_col).cast("bigint").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    density = F.col("n_rows").cast("double") / (F.col("n_users").cast("double") * F.col("n_items").cast("double"))
    return stats.select(
        "n_rows",
        "n_users",
        "n_items",
        F.when(F.col("n_rows") > 0, density).alias("density"),
        "mean_rating",
        F.when(F.col("n_rows") > 1, F.col("stddev_rating")).alias("stddev_rating"),
    )


def degrees(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, repeats counted: ``(key, degree)``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("degree"))


def _degree_row(df: DataFrame, key: str, side: str) -> DataFrame:
    hist = degrees(df, key).groupBy("degree").agg(F.count(F.lit(1)).alias("keys"))
    # The histogram has one row per distinct degree value (at most about
    # sqrt(2 * rows) of them), so a running total over it in one partition
    # stays small however many keys there are.
    running = Window.orderBy("degree").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    cum = hist.withColumn("cum", F.sum("keys").over(running)).withColumn("total", F.sum("keys").over(everything))
    return cum.agg(
        F.lit(side).alias("side"),
        F.coalesce(F.sum("keys"), F.lit(0)).cast("bigint").alias("n"),
        F.min("degree").alias("min_degree"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("degree"))).cast("bigint").alias("median_degree"),
        F.max("degree").alias("max_degree"),
    )


def degree_summary(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Per side ('user', 'item'): key count, min, lower median and max degree."""
    return _degree_row(df, user_col, "user").unionByName(_degree_row(df, item_col, "item"))


def rating_drift(clean: DataFrame) -> DataFrame:
    """Per landing month: volume, rating mean and spread, and re-rating share.

    ``clean`` holds validated lines (one per line key).  A line is a
    re-rating when the same user already had a clean line for the same
    title that landed earlier (by landing time, then file and line), i.e.
    every line but the first of its (user, title) pair.  The first line of
    each pair is a ``min`` over a struct in a partially aggregated
    ``groupBy``, so a user who re-rates one title thousands of times never
    lands in one task.  Months are UTC calendar months of ``ingested_at``.
    """

    def utc_month(ts):
        return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "month")

    monthly = clean.groupBy(utc_month(F.col("ingested_at")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    first = F.min(F.struct("ingested_at", "file_name", "line_no")).alias("first")
    firsts = (
        clean.groupBy("user_id", "title")
        .agg(first)
        .groupBy(utc_month(F.col("first.ingested_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return monthly.join(firsts, "month", "left").select(
        "month",
        "n_lines",
        "n_users",
        "mean_rating",
        "stddev_rating",
        ((F.col("n_lines") - F.coalesce("firsts", F.lit(0))) / F.col("n_lines")).alias("rerating_share"),
    )
