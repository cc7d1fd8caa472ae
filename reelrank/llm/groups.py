"""Comparing rows that share a key, without ever gathering an unbounded group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.storage import materialise


def in_tiles(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """Deal rows out by key so that a task compares at most ``2 * most`` rows of one group at a time.

    A group of more than ``most`` rows is cut into blocks of about that size,
    and every pair of blocks becomes a tile of its own, so each pair of rows
    still meets exactly once: in a tile with ``tile_a = tile_b`` all pairs
    count, in any other only pairs from different blocks.  The result has
    the added columns ``tile_a``, ``tile_b`` and ``block``, is partitioned by
    key and tile, and is sorted by them inside each partition.
    """
    large = materialise(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where(F.col("group_rows") > most),
        "large-groups",
    )
    blocks = F.ceil(F.coalesce(F.col("group_rows"), F.lit(1)) / most).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiled = (
        rows.join(large, keys, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("tile_a", F.least("block", "other"))
        .withColumn("tile_b", F.greatest("block", "other"))
        .drop("group_rows", "blocks", "other")
    )
    place = [*keys, "tile_a", "tile_b"]
    return tiled.repartition(*place).sortWithinPartitions(*place)


def whole_groups(frames: Iterable[pd.DataFrame], place: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that no group is cut, with the end row of each row's group.

    Groups of one row are left out, as they have nothing to compare.
    """

    def grouped(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        new = np.ones(len(frame), bool)
        new[1:] = np.logical_or.reduce([frame[c].to_numpy()[1:] != frame[c].to_numpy()[:-1] for c in place])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(frame)))
        shared = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        return frame[shared].reset_index(drop=True), np.repeat(np.cumsum(sizes), sizes)

    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = np.logical_and.reduce([frame[c].to_numpy() == frame[c].iloc[-1] for c in place])
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        same = not rest or all(rest[0][c].iloc[0] == frame[c].iloc[0] for c in place)
        if cut or not same:
            yield grouped(pd.concat([*rest, frame.iloc[:cut]], ignore_index=True))
            rest = []
        rest.append(frame.iloc[cut:])
    if rest:
        yield grouped(pd.concat(rest, ignore_index=True))


def pairs_in_groups(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (earlier, later) of rows in the same group, one distance between them at a time."""
    rows = np.arange(len(ends))
    step = 1
    while True:
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            return
        yield rows, rows + step
        step += 1


class LinkedRows:
    """Sets of rows that links join, found as the links come, so that no list of links is kept."""

    def __init__(self, count: int) -> None:
        self._root = np.arange(count)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join row ``a[i]`` with row ``b[i]`` for every i."""
        root = self._root
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(root, above := root[root]):
                root = above
        self._root = root

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """For every row, the smallest id in its set."""
        low = ids.copy()
        np.minimum.at(low, self._root, ids)
        return low[self._root]
