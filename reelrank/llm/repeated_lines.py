"""Lines that many documents share, such as menus, notices and signatures.

Every line is known by a hash of its text, without regard to case and outer
white space.  A line found in enough documents stays in one of them only.
The texts themselves are moved once, when their lines are put together again;
all counting works on hashes.

All of it is DataFrame functions, which count text in code points.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table
from reelrank.storage import materialise

LEAST_DOCUMENTS = 3
LEAST_LENGTH = 20
WHITE_SPACE = " \t\n\v\f\r"
# A line that holds a larger share of all places than 1 in so many is joined
# by broadcast.  There cannot be more such lines than this.
FREQUENT_LINES = 10_000


def line_key(line: Column) -> Column:
    """What equal lines have in common: the line without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    only_ascii = F.length(bare) == F.octet_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _repeated_places(texts: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """``doc_id, text_hash, place`` of every line that has to go."""
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key"))
    # Two hashes, as lines are too many for one of 64 bits to tell them all apart.
    hashed = keys.where(F.length("key") >= least_length).select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b")
    )
    places = materialise(hashed, "line-places")
    line = ["line_a", "line_b"]
    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    shared = materialise(
        places.groupBy(*line)
        .agg(documents.alias("documents"), F.count(F.lit(1)).alias("places"), F.max("doc_id").alias("stays_in"))
        .where(F.col("documents") >= least_documents)
        .drop("documents"),
        "shared-lines",
    )
    many = places.count() / FREQUENT_LINES
    frequent = F.broadcast(shared.where(F.col("places") > many))
    rare = shared.where(F.col("places") <= many)
    found = places.join(frequent, line).unionByName(places.join(frequent, line, "left_anti").join(rare, line))
    return found.where(~F.col("doc_id").eqNullSafe(F.col("stays_in"))).select("doc_id", "text_hash", "place")


def drop_repeated_lines(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    least_length: int = LEAST_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Texts without the lines that at least ``least_documents`` documents share.

    Returns one row per input row: ``doc_id``, ``text`` (the lines that stay,
    joined by line breaks), ``n_lines`` (before) and ``n_dropped``.  A shared
    line keeps all its places in the document with the largest id and loses
    all others.  Lines shorter than ``least_length`` code points always stay.

    A null text counts as empty, which is one empty line.  Rows with the same
    id are one document, so repeated rows don't make a line shared; rows
    without an id are one document too, with the smallest id of all.  Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    dropped = (
        _repeated_places(texts, least_documents, least_length)
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
        .agg(F.collect_set("place").alias("dropped"))
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(stay, lambda place: F.get("lines", place)), "\n")
    return (
        texts.join(dropped, same_text, "left")
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without the lines that three or more of them share."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
