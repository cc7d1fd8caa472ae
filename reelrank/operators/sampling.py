"""Seeded, layout-independent samplers.

Whole-entity samplers keep each user (or item) with probability ``p`` and
all of its rows; the interaction sampler keeps each line independently.
These are filters on a hash draw, so they need no distinct, join or
shuffle, and give the same rows under any partitioning.  The within-group
samplers keep an exact share ``round_half_even(n * p)`` of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import draw, hash32
from reelrank.operators.selection import flag_smallest_per_group

LINE_KEYS = ("file_name", "line_no")


def sample_interactions(df: DataFrame, p: float, seed: int, line_keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Keep each line with probability ``p``; copies of a line go together."""
    return df.where(draw(seed, "row", line_keys) < F.lit(float(p)))


def sample_users(df: DataFrame, p: float, seed: int, user_col: str = "user_id") -> DataFrame:
    """Keep each user with probability ``p``, with all of its rows."""
    return df.where(F.col(user_col).isNotNull() & (draw(seed, "user", [user_col]) < F.lit(float(p))))


def sample_items(df: DataFrame, p: float, seed: int, item_col: str = "item_id") -> DataFrame:
    """Keep each item with probability ``p``, with all of its rows."""
    return df.where(F.col(item_col).isNotNull() & (draw(seed, "item", [item_col]) < F.lit(float(p))))


def _sample_within(df, group_col, salt, p, seed, line_keys):
    flagged = flag_smallest_per_group(
        df,
        group_col,
        hash32(seed, salt, line_keys),
        list(line_keys),
        lambda n: F.rint(n * F.lit(float(p))),
        "_keep",
    )
    return flagged.where("_keep").drop("_keep")


def sample_within_users(
    df: DataFrame, p: float, seed: int, user_col: str = "user_id", line_keys: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Keep exactly ``round_half_even(n * p)`` of each user's ``n`` rows."""
    return _sample_within(df, user_col, "within_user", p, seed, line_keys)


def sample_within_items(
    df: DataFrame, p: float, seed: int, item_col: str = "item_id", line_keys: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Keep exactly ``round_half_even(n * p)`` of each item's ``n`` rows."""
    return _sample_within(df, item_col, "within_item", p, seed, line_keys)


SAMPLERS = {
    "interactions": sample_interactions,
    "user": sample_users,
    "item": sample_items,
    "within_user": sample_within_users,
    "within_item": sample_within_items,
}


def sample(df: DataFrame, sampler: str, p: float, seed: int) -> DataFrame:
    """Dispatch to a sampler by name (see ``SAMPLERS``)."""
    try:
        fn = SAMPLERS[sampler]
    except KeyError:
        raise ValueError(f"unknown sampler {sampler!r}; choose one of {sorted(SAMPLERS)}") from None
    return fn(df, p, seed)
