"""Readers for the input tables.

Rating lines arrive as comma-separated landing files read with a header and
no type inference, so every field is text.  The same lines can also be
stored as a Parquet table with the landing columns (``rating_rows``); both
are read through :func:`read_ratings_text`, which only chooses the format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a landing line, in file order: the three text fields of the
# file plus the landing metadata kept with each line.
RATING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("user_ref", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RATING_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

RECOMMENDATION_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def text_options(header: bool = True, sep: str = ",", multi_line: bool = False) -> dict[str, str]:
    """How landing files are written: quoted fields may hold separators and doubled quotes.

    ``multi_line`` also allows line breaks in them, at the price that one
    task reads a whole file.
    """
    return {"header": str(header).lower(), "sep": sep, "escape": '"', "multiLine": str(multi_line).lower()}


def read_ratings_text(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    header: bool = True,
    sep: str = ",",
    infer_schema: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read rating landing lines exactly as stored.

    For delimited text the header names the columns and, with
    ``infer_schema`` off (the default), every field stays a string: nothing
    is trimmed, cast, dropped or deduplicated.  Self-describing formats
    (Parquet, ORC, JSON) keep their stored schema and ignore the text
    options.
    """
    reader = spark.read.format(file_format)
    if file_format in ("csv", "text"):
        reader = reader.options(**text_options(header, sep, multi_line)).option("inferSchema", str(infer_schema).lower())
    return reader.load(path)


def read_rating_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The ``rating_rows`` table of a data folder: landing lines as text, all columns or those named."""
    lines = read_ratings_text(spark, table_path(data_dir, "rating_rows"), file_format="parquet")
    return lines if columns is None else lines.select(*columns)


def landing_lines(texts: DataFrame, user_col: str, title_col: str, rating_col: str) -> DataFrame:
    """Lines of plain rating files, as :func:`read_ratings_text` gives them, with the landing columns.

    Such files have no line numbers and no rating times.  A line is named by
    the part of the file that its task read and its place in that part, and
    counts as landed when the file last changed.  Spark reads an empty field
    as null; a title is then empty, as every line has one.
    """
    place = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    return texts.select(
        F.col(user_col).alias("user_ref"),
        F.coalesce(title_col, F.lit("")).alias("title"),
        F.col(rating_col).alias("rating"),
        F.lit(None).cast("timestamp").alias("rated_at"),
        F.concat_ws("#", "_metadata.file_path", "_metadata.file_block_start").alias("file_name"),
        place.cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )
