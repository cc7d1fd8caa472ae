"""Continuous application of the rating change feed to current ratings.

The stream keeps the latest event of every user and title in Spark's own
state, whatever order events arrive in; repeated ones change nothing.  Each
micro-batch appends the pairs that changed.  :func:`current_ratings` takes the
latest event of each pair from there and from the rating files' lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.current import change_events, current_view, line_events, merge_events
from reelrank.sources.tables import RATING_CHANGE_SCHEMA
from reelrank.streaming.ingest import read_landing_stream
from reelrank.streaming.state import state_on_disk


def start_changes_stream(
    spark: SparkSession,
    feed_dir: str,
    movies: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the change-feed stream; deletes stay in the table as events of their own."""
    changes = read_landing_stream(spark, feed_dir, RATING_CHANGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table_path)

    writer = (
        merge_events(change_events(changes, movies))
        .writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def current_ratings(ratings: DataFrame, table_path: str) -> DataFrame:
    """One current rating per user and title, from clean lines and the table that the stream writes."""
    lines = line_events(ratings)
    return current_view(merge_events(lines.unionByName(ratings.sparkSession.read.schema(lines.schema).parquet(table_path))))
