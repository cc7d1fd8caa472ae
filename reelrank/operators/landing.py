"""Landing-file hygiene: de-duplication, validation, quarantine and audit.

A landing line is identified by ``(file_name, line_no)``; a retried load
re-delivers identical copies.  Validation parses the user id and rating
(:mod:`reelrank.functions.parse`) and accepts a line when both parse and the
rating lies between 0.5 and 5 stars.  Rejected lines keep their raw text and
the first reason that applies: ``bad_user``, ``bad_rating`` or
``rating_out_of_range``.

:func:`ingest_lines` appends clean and rejected lines to two tables,
skipping lines already stored, so reloading the same files changes nothing.
Both tables are partitioned by landing month; the check for stored lines
reads only the months present in the batch, and each write is
range-partitioned on (month, file, line) so a task writes one or two partition
folders instead of every month, and a large file is written by several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parse import parse_rating, parse_user_id, rating_in_range
from reelrank.storage import exists

LINE_KEY = ["file_name", "line_no"]
CLEAN_COLUMNS = ["user_id", "title", "rating", "rated_at", "file_name", "line_no", "ingested_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "user_ref", "rating_text", "reason"]
DAY_COL = "landing_month"
# A table to which no row has gone yet has no file that could tell its columns.
CLEAN_SCHEMA = (
    "user_id bigint, title string, rating double, rated_at timestamp, file_name string, line_no int, "
    f"ingested_at timestamp, {DAY_COL} date"
)
QUARANTINE_SCHEMA = f"file_name string, line_no int, user_ref string, rating_text string, reason string, {DAY_COL} date"


def drop_redelivered_rows(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key; copies of a re-delivered line are identical.

    Copies are rare, so lines are dealt out by key before any are looked for:
    to do so in each task's own lines first would sort them all for nothing.
    """
    return lines.repartition(*keys).dropDuplicates(list(keys))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and attach ``reason`` (null for a clean line)."""
    user_id = parse_user_id("user_ref")
    rating = parse_rating("rating")
    return lines.select(
        "*",
        user_id.alias("user_id"),
        rating.alias("_rating"),
    ).select(
        "*",
        F.when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("_rating").isNull(), F.lit("bad_rating"))
        .when(~rating_in_range("_rating"), F.lit("rating_out_of_range"))
        .alias("reason"),
    )


def clean_lines(validated: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Accepted lines, typed: ``user_id, title, rating, rated_at, file_name, line_no, ingested_at``."""
    return validated.where(F.col("reason").isNull()).select(
        "user_id",
        "title",
        F.col("_rating").alias("rating"),
        "rated_at",
        "file_name",
        "line_no",
        "ingested_at",
        *extra,
    )


def rejected_lines(validated: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rejected lines with raw text and reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "user_ref", F.col("rating").alias("rating_text"), "reason", *extra
    )


def _landing_month(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_COL, F.trunc(F.to_date("ingested_at"), "month"))


def _append_unseen(batch: DataFrame, path: str, months: list, schema: str) -> None:
    """Append rows whose line key is not stored yet, reading only touched months."""
    spark = batch.sparkSession
    if exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).where(F.col(DAY_COL).isin(months)).select(DAY_COL, *LINE_KEY)
        batch = batch.join(stored, [DAY_COL, *LINE_KEY], "left_anti").select(*batch.columns)
    ordered = batch.repartitionByRange(DAY_COL, *LINE_KEY)
    ordered.write.mode("append").partitionBy(DAY_COL).parquet(path)


def ingest_lines(lines: DataFrame, ratings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load landing lines once per line into the ratings and quarantine tables.

    Returns the two stored tables (ratings with ``CLEAN_COLUMNS``,
    quarantine with ``QUARANTINE_COLUMNS``).
    """
    spark = lines.sparkSession
    # The batch feeds two appends; persisting it avoids de-duplicating and
    # parsing it again for each.  A lost cached block is recomputed from the
    # (deterministic) lineage.
    validated = validate_lines(_landing_month(drop_redelivered_rows(lines))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in validated.select(DAY_COL).distinct().collect()]
        _append_unseen(clean_lines(validated, [DAY_COL]), ratings_path, months, CLEAN_SCHEMA)
        _append_unseen(rejected_lines(validated, [DAY_COL]), quarantine_path, months, QUARANTINE_SCHEMA)
    finally:
        validated.unpersist()
    return stored_ratings(spark, ratings_path), stored_quarantine(spark, quarantine_path)


def stored_ratings(spark, path: str) -> DataFrame:
    """The ratings table without its partition column."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def stored_quarantine(spark, path: str) -> DataFrame:
    """The quarantine table without its partition column."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: stored rows, distinct lines, clean and rejected lines, time range.

    Two partially aggregated passes: lines first (copies collapse), then
    files; a file never has to fit in one task.
    """
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("user_ref").alias("user_ref"),
        F.first("rating").alias("rating"),
        F.min("rated_at").alias("lo"),
        F.max("rated_at").alias("hi"),
        F.max("ingested_at").alias("ingested_at"),
    )
    checked = validate_lines(per_line)
    return checked.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("n_clean"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_rejected"),
        F.min("lo").alias("first_rated_at"),
        F.max("hi").alias("last_rated_at"),
        F.max("ingested_at").alias("ingested_at"),
    )
