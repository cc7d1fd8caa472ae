"""Exact top-k unseen items per user without materialising the user-item grid.

Scoring every user against every item is the work that top-k needs, but
emitting those pairs as rows and sorting them is not.  Users and items are
each dealt into blocks of bounded size by a hash of their id, and every pair
of a user block and an item block meets in one task:

* a user row carries its factor vector, its own ``k`` and the seen items of
  that item block, so a long history is spread over blocks;
* the task scores its users with matrix products and masks seen items.  The
  ``k`` th best of some promising items is what the others must reach, so only
  a few are sorted to find the best ``k``: ties go to the smallest item id, exactly;
* the lists of all item blocks are merged by a window over at most ``k``
  rows per user and block.

All factors stay in distributed tables; none pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.factors import FactorModel

# Rank-10 factors of so many items take 8 MB of a task.
ITEMS_PER_BLOCK = 100_000
# Each block of users gets a copy of the item factors, so blocks are as large as a task can hold.
USERS_PER_BLOCK = 100_000
# Smaller blocks would move the item factors more often than the work of a block is worth.
LEAST_USERS_PER_BLOCK = 1_000
# Scores held in memory at once per task; so few stay in the processor's cache.
BLOCK_SCORES = 1_000_000
# Items whose scores tell what an item must reach to be among a user's best.
FIRST_ITEMS = 2_048

TOPK_SCHEMA = "user_id long, rank int, item_id long, prediction double"


def _scorer(block_scores: int, first_items: int):
    """The function for a user block and an item block.

    Everything it runs is defined inside it (numpy and pandas only), so it
    is shipped to the executors by value and needs no import of this
    package there.
    """

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(users) and len(items):
            ids, ks = items["item_id"].to_numpy(), users["k"].to_numpy()
            factors, vectors = (np.vstack(side["features"]).astype(np.float64) for side in (items, users))
            # Items that score high on average come first, so that few others reach a user's best among those.
            promising = np.argsort(-(factors @ vectors.mean(axis=0)))
            ids, factors = ids[promising], np.ascontiguousarray(factors[promising].T)
            by_id = np.argsort(ids)
            step = min(len(users), max(1, block_scores // len(ids)))
            held = np.empty((step, len(ids)))
            for start in range(0, len(users), step):
                rows, k = users.iloc[start : start + step], ks[start : start + step]
                scores = np.matmul(vectors[start : start + step], factors, out=held[: len(rows)])
                for row, seen in zip(scores, rows["seen"]):
                    if seen is not None:
                        places = by_id[np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)]
                        row[places[ids[places] == seen]] = -np.inf
                first = scores[:, : max(first_items, 16 * k.max())]
                spare = max(0, first.shape[1] - k.max())
                least = np.partition(first, spare, axis=1)[:, spare]
                if first.shape[1] < k.max():
                    least[:] = -np.inf
                user, place = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
                predictions = scores[user, place]
                # Ties go to the smallest id.
                order = np.lexsort((ids[place], -predictions, user))
                order = order[np.isfinite(predictions[order])]
                user, place, predictions = user[order], place[order], predictions[order]
                rank = np.arange(1, len(user) + 1) - np.searchsorted(user, user)
                top = rank <= k[user]
                found.append((rows["user_id"].to_numpy()[user[top]], rank[top], ids[place[top]], predictions[top]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 4
        return pd.DataFrame(dict(zip(("user_id", "rank", "item_id", "prediction"), columns)))

    return score


def top_k_unseen(
    users: DataFrame,
    seen: DataFrame,
    candidates: DataFrame,
    model: FactorModel,
    k: int | None = None,
) -> DataFrame:
    """Best-scored candidate items per user, hiding the user's seen items.

    ``users`` has ``user_id`` and, when ``k`` is None, a per-user ``k``
    column.  ``seen`` holds ``(user_id, item_id)`` pairs to hide;
    ``candidates`` the item ids that may be recommended (items without
    factors are skipped, as are users without factors).  Returns
    ``(user_id, rank, item_id, prediction)`` with ranks 1..min(k, unseen).
    """
    if k is not None:
        users = users.select("user_id").withColumn("k", F.lit(int(k)))
    users = users.groupBy("user_id").agg(F.max("k").cast("int").alias("k")).where(F.col("k") > 0)
    item_blocks = max(1, -(-model.item_factors.count() // ITEMS_PER_BLOCK))
    # A few blocks a core keep the cluster busy, if there are users for them.
    cores, known = users.sparkSession.sparkContext.defaultParallelism, model.user_factors.count()
    user_blocks = max(1, min(4 * cores, known // LEAST_USERS_PER_BLOCK), -(-known // USERS_PER_BLOCK))

    item_block = F.pmod(F.hash("item_id"), F.lit(item_blocks)).alias("item_block")
    hidden = seen.select("user_id", "item_id", item_block).groupBy("user_id", "item_block")
    user_rows = (
        users.join(model.user_factors.select(F.col("id").alias("user_id"), "features"), "user_id")
        .withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
        .join(hidden.agg(F.collect_set("item_id").alias("seen")), ["user_id", "item_block"], "left")
        .withColumn("user_block", F.pmod(F.hash("user_id"), F.lit(user_blocks)))
    )
    item_rows = (
        model.item_factors.select(F.col("id").alias("item_id"), "features")
        .join(candidates.select("item_id"), "item_id", "left_semi")
        .select("item_id", "features", item_block)
        .withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))
    )
    place = ["user_block", "item_block"]
    lists = user_rows.groupBy(*place).cogroup(item_rows.groupBy(*place)).applyInPandas(_scorer(BLOCK_SCORES, FIRST_ITEMS), TOPK_SCHEMA)
    if item_blocks == 1:
        return lists
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("item_id").asc())
    return (
        lists.withColumn("rank", F.row_number().over(order))
        .join(users, "user_id")
        .where(F.col("rank") <= F.col("k"))
        .select("user_id", "rank", "item_id", "prediction")
    )
