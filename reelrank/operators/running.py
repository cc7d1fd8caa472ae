"""What earlier rows of a group add up to, also when one group is huge.

A window over the group would send all its rows to one task.  Here the rows
are dealt out by range in the order of groups and their rows, so a large
group is spread over many tasks.  Each task works out its own part, and what
a group had in earlier parts is added from a table that has at most two rows
per part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.storage import materialise


@dataclass(frozen=True)
class Running:
    """An aggregate that can be taken in parts: over rows, and of two of its own results (either may be null)."""

    over: Callable[[Column], Column]
    both: Callable[[Column, Column], Column]


TOTAL = Running(F.sum, lambda a, b: F.coalesce(a + b, a, b))
LATEST = Running(F.max, F.greatest)


def with_earlier(
    rows: DataFrame, keys: list[str], order: list[str], values: dict[str, tuple[Running, Column]], parts: int | None = None
) -> DataFrame:
    """Add, for each name in ``values``, an aggregate of a value over all earlier rows of the group.

    It is null for the first row of a group.  ``keys`` and ``order`` are
    columns without nulls that together tell all rows apart.  With ``LATEST``
    over a struct that begins with the columns of ``order``, the row directly
    before comes back.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = {f"_value_{name}": value for name, (_, value) in values.items()}
    # Range bounds come from samples, so the parts are written down before they are used twice.
    dealt = materialise(
        rows.withColumns(added).repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()), "ordered-parts"
    )
    group = F.struct(*keys)
    ends = dealt.groupBy("_part").agg(F.min(group).alias("first"), F.max(group).alias("last"))
    cut = ends.select("_part", F.explode(F.array_distinct(F.array("first", "last"))).alias("group")).select("_part", "group.*")
    totals = (
        dealt.join(F.broadcast(cut), ["_part", *keys], "left_semi")
        .groupBy("_part", *keys)
        .agg(*(running.over(F.col(f"_value_{name}")).alias(f"_total_{name}") for name, (running, _) in values.items()))
    )
    parts_before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_part", *keys, *(running.over(F.col(f"_total_{name}")).over(parts_before).alias(f"_carried_{name}") for name, (running, _) in values.items())
    )
    rows_before = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = {f"_within_{name}": running.over(F.col(f"_value_{name}")).over(rows_before) for name, (running, _) in values.items()}
    found = [running.both(F.col(f"_carried_{name}"), F.col(f"_within_{name}")).alias(name) for name, (running, _) in values.items()]
    return dealt.withColumns(within).join(F.broadcast(carried), ["_part", *keys], "left").select(*rows.columns, *found)
