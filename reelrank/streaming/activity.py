"""Daily rating activity per user while landing files stream in.

Clean lines are counted per user and UTC calendar day of ``rated_at``.  Each
micro-batch appends the counts that changed, with its batch id, and
:func:`current_activity` reads the latest ones.  A day counts as closed once
the latest rating time seen is ``lateness`` past its end; a rating that lands
later still corrects it, so no line is lost.  Re-delivered copies of a line
are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.landing import clean_lines, validate_lines
from reelrank.streaming.ingest import read_landing_stream
from reelrank.streaming.state import state_on_disk


def daily_user_activity(lines: DataFrame) -> DataFrame:
    """Streaming ``(user_id, day, n, last_rated_at)``."""
    clean = clean_lines(validate_lines(lines)).where(F.col("rated_at").isNotNull())
    distinct = clean.dropDuplicates(["file_name", "line_no"])
    return distinct.groupBy("user_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("rated_at").alias("last_rated_at")
    )


def start_daily_activity_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the activity stream writing updated counts to ``table_path``."""
    lines = read_landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    writer = (
        daily_user_activity(lines)
        .writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def current_activity(spark: SparkSession, table_path: str, lateness: str = "3 days") -> DataFrame:
    """Latest count per user and day: ``(user_id, day, n, closed)``."""
    updates = spark.read.parquet(table_path)
    seen = updates.agg(F.max("last_rated_at").alias("seen"))
    latest = updates.groupBy("user_id", "day").agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))
    closed = F.date_add("day", 1).cast("timestamp") + F.expr(f"INTERVAL {lateness}") <= F.lit(seen.first()["seen"])
    return latest.withColumn("closed", closed)
