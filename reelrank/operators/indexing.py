"""Dense 0-based numbering of a DataFrame in a total order, without one task.

A global ``row_number()`` with no partition runs in a single task and a
driver-side label list (as ``StringIndexer`` keeps) grows with the data.
Instead the rows are range-partitioned on the order, sorted inside each
partition, tagged with ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower 33 bits), and each partition's start
offset is the running total of the sizes of the partitions before it.  The
offset table has one row per partition, so broadcasting it is bounded.

The range boundaries come from sampling, so the tagged rows are written to
the checkpoint folder before their partition sizes are counted: every later
read sees the same assignment, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.storage import checkpoint_root, materialise

_POSITION_BITS = 33


def dense_index(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``id_col``: the row's 0-based position in ``order``.

    ``order`` must be a total order (no two rows compare equal) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialise(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "dense-index",
    )
    with_part = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return with_part.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias(id_col),
    )
