"""Train/test splitters that conserve rows and mark them with a split column.

Each splitter returns every input row plus ``split`` = 'train' or 'test', so
a split is one table that can be written once and reused; use
:func:`train_rows` / :func:`test_rows` for the two views.  All randomness is
a seeded hash draw (:mod:`reelrank.functions.draws`), so results do not
depend on partitioning and survive task retries.

* holdout: each line independently, train with probability ``split``.
* user holdout: exactly ``round_half_even(n * (1 - split))`` of a user's
  ``n`` rows go to test, chosen by the draw.
* leave-one-out: one random item per user is held out, with every row of
  that user-item pair (re-ratings move together).
* temporal leave-one-out: the item of each user's latest timed row is held
  out, ties by smallest item id.

Per-user choices are aggregates (``min``/``max`` of a struct) joined back on
the (user, item) pair, so a very active user never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import draw, hash32
from reelrank.operators.sampling import LINE_KEYS
from reelrank.operators.selection import flag_smallest_per_group

TRAIN = "train"
TEST = "test"


def _label(is_test) -> F.Column:
    return F.when(is_test, F.lit(TEST)).otherwise(F.lit(TRAIN))


def split_holdout(df: DataFrame, split: float, seed: int, line_keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Each line goes to train when ``draw('split', line) < split``."""
    return df.withColumn("split", _label(~(draw(seed, "split", line_keys) < F.lit(float(split)))))


def split_user_holdout(
    df: DataFrame,
    split: float,
    seed: int,
    user_col: str = "user_id",
    line_keys: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Hold out ``round_half_even(n * (1 - split))`` rows of each user.

    The held-out rows are those with the smallest ``(draw, *line_keys)``;
    rows are split one by one, so re-ratings of a pair may land on both
    sides.  ``1 - split`` is computed in binary64, so at 0.8 a user with 1
    or 2 rows keeps them all in train.
    """
    test_share = 1.0 - float(split)
    flagged = flag_smallest_per_group(
        df,
        user_col,
        hash32(seed, "split", line_keys),
        list(line_keys),
        lambda n: F.rint(n * F.lit(test_share)),
        "_is_test",
    )
    return flagged.withColumn("split", _label(F.col("_is_test"))).drop("_is_test")


def _mark_pairs(df: DataFrame, held_out: DataFrame, user_col: str, item_col: str) -> DataFrame:
    marked = held_out.select(user_col, item_col, F.lit(True).alias("_is_test"))
    return (
        df.join(marked, [user_col, item_col], "left")
        .withColumn("split", _label(F.coalesce(F.col("_is_test"), F.lit(False))))
        .select(*df.columns, "split")
    )


def split_leave_one_out(
    df: DataFrame,
    seed: int,
    user_col: str = "user_id",
    item_col: str = "item_id",
    line_keys: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Hold out one random item per user, with all rows of that pair.

    The item is that of the user's row with the smallest
    ``(draw('loo', line), *line_keys)``.  A user with a single item has no
    train rows.
    """
    pick = F.struct(
        hash32(seed, "loo", line_keys).alias("h"),
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(line_keys)],
        F.col(item_col).alias("item"),
    )
    held_out = df.groupBy(user_col).agg(F.min(pick).alias("_pick")).select(
        user_col, F.col("_pick.item").alias(item_col)
    )
    return _mark_pairs(df, held_out, user_col, item_col)


def split_temporal_leave_one_out(
    df: DataFrame,
    time_col: str = "rated_at",
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """Hold out each user's most recently rated item, with all rows of that pair.

    Only rows with a time take part in the choice; ties on time go to the
    smallest item id.  Times are used as stored.  A user without timed rows
    has no test rows.
    """
    pick = F.struct(
        F.unix_micros(F.col(time_col)).alias("t"),
        (-F.col(item_col)).alias("neg_item"),
    )
    held_out = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(user_col)
        .agg(F.max(pick).alias("_pick"))
        .select(user_col, (-F.col("_pick.neg_item")).alias(item_col))
    )
    return _mark_pairs(df, held_out, user_col, item_col)


def train_rows(split_df: DataFrame) -> DataFrame:
    """The 'train' side of a split table, without the split column."""
    return split_df.where(F.col("split") == TRAIN).drop("split")


def test_rows(split_df: DataFrame) -> DataFrame:
    """The 'test' side of a split table, without the split column."""
    return split_df.where(F.col("split") == TEST).drop("split")


def split(df: DataFrame, splitter: str, split_fraction: float | None, seed: int) -> DataFrame:
    """Dispatch to a splitter by name."""
    if splitter == "holdout":
        return split_holdout(df, split_fraction, seed)
    if splitter == "user_holdout":
        return split_user_holdout(df, split_fraction, seed)
    if splitter == "leave_one_out":
        return split_leave_one_out(df, seed)
    if splitter == "temporal_leave_one_out":
        return split_temporal_leave_one_out(df)
    raise ValueError(
        f"unknown splitter {splitter!r}; choose one of "
        "['holdout', 'leave_one_out', 'temporal_leave_one_out', 'user_holdout']"
    )
