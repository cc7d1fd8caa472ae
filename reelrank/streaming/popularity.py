"""Running rating counts per title while landing files stream in.

The keys of counted lines and the counts per title are checkpointed state,
so a line counts once however late it or its copy lands.  No watermark
removes keys, so the state is kept on disk (see :mod:`reelrank.streaming.state`).

Each micro-batch emits the titles whose count changed; they are appended to
the popularity table with the batch id, and :func:`current_popularity`
reads the latest count per title.  A replayed batch appends the same rows
again, which the reader ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.streaming.ingest import read_landing_stream
from reelrank.streaming.state import state_on_disk


def title_counts(lines: DataFrame) -> DataFrame:
    """Streaming counts of distinct lines per exact title."""
    distinct_lines = lines.dropDuplicates(["file_name", "line_no"])
    return distinct_lines.groupBy("title").agg(F.count(F.lit(1)).alias("n"))


def start_popularity_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the popularity stream writing updated counts to ``table_path``."""
    lines = read_landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    counts = title_counts(lines)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def current_popularity(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest count per title: ``(title, n)``."""
    updates = spark.read.parquet(table_path)
    return updates.groupBy("title").agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))
