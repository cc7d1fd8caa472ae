"""Pick the t smallest rows of every group, also when one group is huge.

Per-user and per-item operations (hold-out splits, within-group sampling)
keep or hold out an exact number of rows per group, chosen by a seeded
32-bit hash.  A plain ``row_number()`` over the group would send all of its
rows to one task, and a bulk account or a blockbuster title can hold a third
of the data.

:func:`flag_smallest_per_group` therefore ranks rows within cells: equal
slices of the hash range, as many as the group's own size calls for.  A
group that fits one cell is ranked as a whole.  For the others, the row
counts of the cells tell how many rows are still to be taken when a cell
begins.  Both helper tables hold large groups only, at most a row or two for
every 100,000 of the data.  They are sent to all tasks, so the rows themselves
are shuffled once, by group and cell, and never sorted by group alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one cell, and so one sort, holds on average at most.
CELL_ROWS = 100_000
HASH_RANGE = 2**32


def flag_smallest_per_group(
    df: DataFrame,
    group_col: str,
    hash_key: Column,
    tie_cols: list[str],
    count_to_take: Callable[[Column], Column],
    flag_col: str,
    cell_rows: int | None = None,
) -> DataFrame:
    """Add boolean ``flag_col``: true for the t smallest rows of each group.

    Rows are ordered by ``(hash_key, *tie_cols)`` where ``hash_key`` is an
    unsigned 32-bit value (see :func:`reelrank.functions.draws.hash32`), and
    ``t = count_to_take(n)`` for a group of ``n`` rows.  Rows without a group
    form one of their own.
    """
    cell_rows = cell_rows or CELL_ROWS
    one = F.count(F.lit(1))
    keyed = df.withColumn("_hkey", hash_key)
    large = (
        keyed.groupBy(F.col(group_col).alias("_large"))
        .agg(one.alias("_size"))
        .where(F.col("_size") > cell_rows)
        .withColumn("_cells", F.ceil(F.col("_size") / cell_rows))
    )
    cell = F.floor(F.col("_hkey") * F.col("_cells") / HASH_RANGE)
    rows = keyed.join(F.broadcast(large), F.col(group_col).eqNullSafe(F.col("_large")), "left").withColumn(
        "_cell", F.coalesce(cell, F.lit(0))
    )
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    still_to_take = (
        rows.where(F.col("_size").isNotNull())
        .groupBy(F.col(group_col).alias("_of"), F.col("_cell").alias("_at"))
        .agg(one.alias("_rows"), F.max("_size").alias("_all"))
        .select("_of", "_at", (count_to_take(F.col("_all")) - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_left"))
    )
    in_cell = Window.partitionBy(group_col, "_cell")
    same_cell = F.col(group_col).eqNullSafe(F.col("_of")) & (F.col("_cell") == F.col("_at"))
    # Only large groups have an entry there; any other is one cell, whose rows are its size.
    take = F.when(F.col("_size").isNull(), count_to_take(one.over(in_cell))).otherwise(F.col("_left"))
    return (
        rows.join(F.broadcast(still_to_take), same_cell, "left")
        .withColumn(flag_col, F.row_number().over(in_cell.orderBy("_hkey", *tie_cols)) <= take)
        .select(*df.columns, flag_col)
    )
