"""Writing result tables idempotently with plain Parquet folders.

Without a transactional table format, "merge" is expressed with the
DataFrame writer: an append of only the rows whose key is not yet present
(an anti join against the keys already stored), so re-running a load or
re-delivering a request adds nothing.  Spark commits each append job
atomically, so a failed attempt leaves no partial rows behind.

Tables whose rows change are stored in folders by a hash of their key, and
:func:`merge_into` replaces only the folders that a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.storage import exists

BUCKET = "bucket"
BUCKETS = 64


def read_if_exists(spark, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it has not been written yet."""
    return spark.read.parquet(path) if exists(spark, path) else None


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows of ``df`` whose ``keys`` are not yet stored at ``path``.

    Rows of ``df`` that share a new key are all appended.  Returns the stored table.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    fresh = df if existing is None else df.join(existing.select(*keys), list(keys), "left_anti").select(*df.columns)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_once(spark, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written first unless it is complete."""
    stored = read_if_exists(spark, path)
    return overwrite(build(), path) if stored is None else stored


def read_merged(spark, path: str, schema) -> DataFrame:
    """The rows of a table that :func:`merge_into` keeps, with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(path).where(F.col(schema.names[0]).isNotNull()).select(*schema.names)


def merge_into(
    path: str, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS
) -> DataFrame:
    """Change the table at ``path`` by rows that share its key, and return it.

    The first column of ``incoming`` is the key; rows without one are left
    out.  ``merge`` takes the stored rows and the incoming ones, of the same
    columns, and returns those to store.  It sees all rows of every key that
    comes in, and other keys as well, whose rows it must keep.  Applying the
    same rows again is harmless if ``merge`` is.  ``buckets`` must stay the
    same for a table.
    """
    spark, schema = incoming.sparkSession, incoming.schema
    key = schema.names[0]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)
    incoming = incoming.where(F.col(key).isNotNull())
    known = exists(spark, path)
    if known:
        touched = incoming.select(bucket).distinct()
        folders = [row[0] for row in touched.collect()]
        stored = spark.read.schema(schema).parquet(path).where(F.col(BUCKET).isin(folders) & F.col(key).isNotNull()).select(*schema.names)
    else:
        # A new table gets all its folders, which spares working out the incoming rows once more.
        touched = spark.range(buckets).select(F.col("id").cast("int").alias(BUCKET))
        stored = spark.createDataFrame([], schema)
    rows = merge(stored, incoming).select("*", bucket)
    # A folder is only replaced if a row goes there, so each gets one without a key.
    rows = rows.unionByName(touched, allowMissingColumns=True).repartitionByRange(BUCKET, key)
    writer = rows.write.mode("overwrite").partitionBy(BUCKET)
    if known:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return read_merged(spark, path, schema)
