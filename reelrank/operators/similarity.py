"""Titles that the same users like, by the exact cosine of their ratings.

The similarity of all titles is the product of the rating matrix with itself.
Emitting a row for every two titles of every user would let one busy user
fill a task, so the product is taken in blocks.  Titles are dealt into blocks
of bounded width.  Two blocks of titles meet in one task, which reads what
each user gave to both, adds up the products in place and returns only the
best neighbours that the blocks have for each other's titles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.indexing import dense_index
from reelrank.storage import materialise

# Two blocks of titles take 64 MB of sums.
TITLES_PER_BLOCK = 2_048
# Products that a task holds before it adds them up.
AT_ONCE = 2_000_000
NEIGHBOURS_SCHEMA = "item_id long, similar long, similarity double, n_common long"


def _best_neighbours(title_blocks: int, width: int, neighbours: int, at_once: int):
    """The function for two blocks of titles; it runs without this package.

    A row holds the places and ratings of one user's titles in either block.
    Where ``is_total`` is set, it holds all titles and their sums of squares.
    """

    def find(key: tuple[Any, ...], users: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = key
        products, common = np.zeros(width * width), np.zeros(width * width, np.int64)
        squares = np.ones((2, width))
        waiting, size = [], 0

        def add_up():
            pair, product = (np.concatenate(x) for x in zip(*waiting))
            np.add(products, np.bincount(pair, product, width * width), out=products)
            np.add(common, np.bincount(pair, minlength=width * width), out=common)
            waiting.clear()

        for rows in users:
            for total in rows[rows["is_total"]].itertuples():
                squares[0][total.places], squares[1][total.other_places] = total.ratings, total.other_ratings
            rows = rows[~rows["is_total"]]
            if rows.empty:
                continue
            left, given, right, others = (np.concatenate(list(rows[c])) for c in ("places", "ratings", "other_places", "other_ratings"))
            n_left, n_right = (np.array([len(x) for x in rows[c]]) for c in ("places", "other_places"))
            # Each rating on the left meets all those of its user on the right.
            counts, starts = np.repeat(n_right, n_left), np.repeat(np.cumsum(n_right) - n_right, n_left)
            ends = np.cumsum(counts)
            begin = 0
            while begin < len(left):
                done = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, done + at_once, "right")))
                some = counts[begin:end]
                here = np.repeat(np.arange(begin, end), some)
                there = np.arange(len(here)) + np.repeat(starts[begin:end] - (ends[begin:end] - some - done), some)
                waiting.append((left[here].astype(np.int64) * width + right[there], given[here] * others[there]))
                size += len(here)
                if size >= at_once:
                    add_up()
                    size = 0
                begin = end
        if waiting:
            add_up()

        met = np.flatnonzero(common)
        similarity = np.full(width * width, -np.inf)
        cosines = products[met] / np.sqrt(squares[0][met // width] * squares[1][met % width])
        similarity[met] = np.floor(cosines * 1e9 + 0.5) / 1e9
        similarity, common = similarity.reshape(width, width), common.reshape(width, width)
        if first == second:
            np.fill_diagonal(similarity, -np.inf)
        # Within one block every two titles meet both ways.
        sides = [(similarity, common, first, second), (similarity.T, common.T, second, first)][: 1 + (first != second)]
        for table, n_common, own, other in sides:
            spare = max(0, width - neighbours)
            least = np.partition(table, spare, axis=1)[:, spare]
            if width < neighbours:
                least[:] = -np.inf
            title, similar = np.nonzero((table >= least[:, None]) & (table > -np.inf))
            order = np.lexsort((similar, -table[title, similar], title))
            title, similar = title[order], similar[order]
            best = np.arange(len(title)) - np.searchsorted(title, title) < neighbours
            title, similar = title[best], similar[best]
            columns = title * title_blocks + own, similar * title_blocks + other, table[title, similar], n_common[title, similar]
            yield pd.DataFrame(dict(zip(("item_id", "similar", "similarity", "n_common"), columns)))

    return find


def similar_titles(
    ratings: DataFrame, neighbours: int = 10, titles_per_block: int = TITLES_PER_BLOCK, at_once: int = AT_ONCE
) -> DataFrame:
    """The ``neighbours`` titles most similar to each title: ``title, rank, similar_title, similarity, n_common``.

    ``ratings`` holds one ``rating`` per ``user_id`` and ``title``, none of
    them null.  ``similarity`` is the cosine of two titles' ratings, rounded
    to nine places, and ``n_common`` the number of users who rated both;
    titles without such users are not neighbours.  Ties go to the title that
    comes first in code-point order.
    """
    titles = materialise(dense_index(ratings.select("title").distinct(), [F.col("title").asc()], "item_id"), "titles")
    rows = materialise(ratings.join(titles, "title").select("user_id", "item_id", F.col("rating").cast("double")), "ratings-by-title")
    number = titles.count()
    title_blocks = max(1, -(-number // titles_per_block))
    width = max(1, -(-number // title_blocks))
    squares = rows.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("rating"))
    entries = rows.withColumn("is_total", F.lit(False)).unionByName(squares.withColumns({"user_id": F.lit(0), "is_total": F.lit(True)}))
    entry = F.struct((F.col("item_id") / title_blocks).cast("int").alias("place"), "rating")
    whose = ["user_id", "is_total"]
    lists = (
        entries.groupBy(*whose, (F.col("item_id") % title_blocks).alias("first"))
        .agg(F.collect_list(entry).alias("entries"))
        .select(*whose, "first", F.col("entries.place").alias("places"), F.col("entries.rating").alias("ratings"))
    )
    lists = materialise(lists, "ratings-by-block")
    others = lists.toDF(*whose, "second", "other_places", "other_ratings")
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar")
    best = (
        lists.join(others, whose)
        .where("first <= second")
        .drop("user_id")
        .groupBy("first", "second")
        .applyInPandas(_best_neighbours(title_blocks, width, neighbours, at_once), NEIGHBOURS_SCHEMA)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
    )
    return (
        best.join(titles, "item_id")
        .join(titles.select(F.col("item_id").alias("similar"), F.col("title").alias("similar_title")), "similar")
        .select("title", "rank", "similar_title", "similarity", "n_common")
    )
