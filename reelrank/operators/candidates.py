"""Catalogue, user population and candidate sets for recommendation.

The catalogue is always taken from the (filtered) interactions, never from
the item dictionary, so items removed by sampling or k-core filtering are
never recommended.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import hash32


def distinct_items(df: DataFrame, item_col: str = "item_id") -> DataFrame:
    """The catalogue: distinct item ids present in ``df``."""
    return df.select(item_col).where(F.col(item_col).isNotNull()).distinct()


def distinct_users(df: DataFrame, user_col: str = "user_id") -> DataFrame:
    """The user population: distinct user ids present in ``df``."""
    return df.select(user_col).where(F.col(user_col).isNotNull()).distinct()


def random_user(df: DataFrame, seed: int | None = None, user_col: str = "user_id") -> DataFrame:
    """One distinct user, each equally likely; unseeded by default.

    Users are ranked by a hash of a driver-chosen seed and the id, and the
    smallest is taken with a distributed top-1, so repeats of a user do not
    raise its chance and a retried task picks the same user.
    """
    chosen = random.SystemRandom().randrange(1 << 31) if seed is None else seed
    users = distinct_users(df, user_col)
    return users.orderBy(hash32(chosen, "pick_user", [user_col]), F.col(user_col)).limit(1)


def most_active_user(df: DataFrame, user_col: str = "user_id") -> int | None:
    """The user with the most rows (repeats counted), ties by smallest id."""
    row = (
        df.groupBy(user_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(user_col).isNotNull())
        .orderBy(F.col("n").desc(), F.col(user_col).asc())
        .first()
    )
    return None if row is None else int(row[user_col])


def seen_items(df: DataFrame, user_id: int, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Distinct items the user has rows for: ``(user_id, item_id)``."""
    return (
        df.where(F.col(user_col) == F.lit(user_id))
        .select(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"))
        .distinct()
    )


def unseen_items(
    df: DataFrame, catalogue: DataFrame, user_id: int, user_col: str = "user_id", item_col: str = "item_id"
) -> DataFrame:
    """Catalogue items the user has no row for, tagged with the user."""
    seen = seen_items(df, user_id, user_col, item_col).select("item_id")
    return (
        catalogue.select(F.col(item_col).alias("item_id"))
        .join(seen, "item_id", "left_anti")
        .select(F.lit(user_id).cast("bigint").alias("user_id"), "item_id")
    )


# Item ids that one row carries while pairs are built.
ITEMS_PER_BLOCK = 10_000


def unseen_pairs(users_seen: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (user, catalogue item) pair not among the user's seen items.

    ``users_seen`` has ``(user_id, item_id)`` rows: the users to expand and
    the items to hide for each.  The output is the whole grid by
    definition.  Each user meets every block of item ids once, and pairs are
    expanded from what the user has not seen of the block, so the grid itself
    is never shuffled.
    """
    items = distinct_items(catalogue).select(F.col("item_id").cast("bigint"))
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    block = F.pmod(F.hash(F.col("item_id").cast("bigint")), F.lit(blocks)).alias("block")
    offered = items.groupBy(block).agg(F.collect_list("item_id").alias("offered"))
    seen = users_seen.groupBy("user_id", block).agg(F.collect_set(F.col("item_id").cast("bigint")).alias("seen"))
    users = distinct_users(users_seen).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    unseen = F.array_except("offered", F.coalesce("seen", F.array().cast("array<bigint>")))
    return (
        users.join(seen, ["user_id", "block"], "left")
        .join(offered, "block")
        .select(F.col("user_id").cast("bigint"), F.explode(unseen).alias("item_id"))
    )
