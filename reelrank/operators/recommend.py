"""Top-N recommendation for all users, one user, or a batch of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.candidates import distinct_items, seen_items
from reelrank.operators.factors import FactorModel
from reelrank.operators.splitting import TRAIN
from reelrank.operators.tables import merge_into, read_merged
from reelrank.operators.topk import TOPK_SCHEMA, top_k_unseen
from reelrank.storage import exists, materialise


def recommend_all_users(model: FactorModel, split_df: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` items for every user with a 'train' row, hiding train items.

    Candidates are the items of ``split_df`` (either split) that have
    factors; a user's test items may be recommended.  Returns
    ``(user_id, rank, item_id, prediction)``.
    """
    train = split_df.where(F.col("split") == TRAIN).select("user_id", "item_id")
    users = train.select("user_id").distinct()
    return top_k_unseen(users, train, distinct_items(split_df), model, k=k)


def with_titles(recs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the dictionary title of each recommended item."""
    return recs.join(dictionary.select("item_id", "title"), "item_id", "left")


def recommend_for_user(
    model: FactorModel,
    interactions: DataFrame,
    dictionary: DataFrame,
    user_id: int,
    n: int = 10,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` best-scored items the user has no row for, with titles.

    Candidates are ``catalogue`` (default: items of ``interactions``) with
    factors; everything the user rated in ``interactions`` is hidden.  Empty
    when the user has no factors.  Only the user's own vector goes to the
    driver; items are scored where they are stored.
    """
    own = model.user_factors.where(F.col("id") == int(user_id)).select("features").first()
    vector = F.array(*[F.lit(float(x)) for x in own["features"]]) if own else F.lit(None).cast("array<double>")
    catalogue = distinct_items(interactions) if catalogue is None else catalogue
    best = (
        model.item_factors.select(F.col("id").alias("item_id"), dot("features", vector).alias("prediction"))
        .where(F.col("prediction").isNotNull())
        .join(catalogue.select("item_id"), "item_id", "left_semi")
        .join(seen_items(interactions, user_id), "item_id", "left_anti")
        .orderBy(F.col("prediction").desc(), "item_id")
        .limit(n)
        .withColumn("user_id", F.lit(int(user_id)).cast("bigint"))
    )
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "item_id")
    recs = best.withColumn("rank", F.row_number().over(order))
    return with_titles(recs, dictionary).select("user_id", "rank", "item_id", "title", "prediction")


def serve_requests(
    requests: DataFrame,
    model: FactorModel,
    interactions: DataFrame,
    dictionary: DataFrame,
    default_n: int = 10,
) -> DataFrame:
    """Answer top-N requests: unseen, best-scored items with titles.

    Rows with the same ``request_id`` are one request; a null ``n`` means
    ``default_n``; ``n <= 0`` or a user absent from ``interactions`` gives no
    rows.  Each request is answered on its own; a user's list is scored once
    at the largest ``n`` asked and cut per request.
    """
    reqs = (
        requests.select("request_id", "user_id", F.coalesce(F.col("n"), F.lit(default_n)).alias("n"))
        .dropDuplicates(["request_id"])
        .where(F.col("n") > 0)
    )
    known = interactions.select("user_id").distinct()
    reqs = reqs.join(known, "user_id", "left_semi")
    per_user = reqs.groupBy("user_id").agg(F.max("n").alias("k"))
    seen = interactions.select("user_id", "item_id")
    recs = top_k_unseen(per_user, seen, distinct_items(interactions), model)
    served = reqs.join(recs, "user_id").where(F.col("rank") <= F.col("n"))
    return with_titles(served, dictionary).select(
        "request_id", "user_id", "rank", "item_id", "title", "prediction"
    )


def replace_lists(path: str, lists: DataFrame) -> DataFrame:
    """Store ``lists`` (``user_id, rank, ...``) as the only ones in the table at ``path``, and return it.

    A user's stored list gives way to the new one.  Users who have a stored
    list but no new one lose it.
    """
    stored = read_merged(lists.sparkSession, path, lists.schema) if exists(lists.sparkSession, path) else lists.limit(0)
    gone = stored.select("user_id").distinct().join(lists, "user_id", "left_anti")

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        kept = stored.join(incoming.select("user_id").distinct(), "user_id", "left_anti")
        return kept.unionByName(incoming.where("rank is not null"))

    return merge_into(path, materialise(lists.unionByName(gone, allowMissingColumns=True), "new-lists"), merge)


__all__ = ["TOPK_SCHEMA", "recommend_all_users", "recommend_for_user", "replace_lists", "serve_requests", "with_titles"]
