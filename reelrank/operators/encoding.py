"""Typing raw rating lines and encoding titles as dense item ids.

The item dictionary numbers every distinct exact title (case, white space
and Unicode form matter) from 0 by descending row count, ties by title in
code-point order -- the order ``StringIndexer`` uses -- but is built as a
distributed DataFrame rather than a label list held on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parse import parse_rating, parse_user_id
from reelrank.operators.indexing import dense_index

INTERACTION_COLUMNS = ["user_id", "item_id", "title", "rating", "rated_at", "file_name", "line_no"]


def cast_ratings(lines: DataFrame, user_col: str = "user_ref", rating_col: str = "rating") -> DataFrame:
    """Parse the user reference and rating text of every line.

    One output row per input row: ``user_id`` (bigint) and ``rating``
    (double) are null where the text is malformed; other columns pass
    through.  Never raises on bad text.
    """
    cols = []
    for name in lines.columns:
        if name == user_col:
            cols.append(parse_user_id(F.col(user_col)).alias("user_id"))
        elif name == rating_col:
            cols.append(parse_rating(F.col(rating_col)).alias("rating"))
        else:
            cols.append(F.col(name))
    return lines.select(*cols)


def fit_item_index(lines: DataFrame, title_col: str = "title") -> DataFrame:
    """Build the item dictionary ``(item_id, title, n)`` from all lines.

    ``n`` counts rows with the exact title (repeats included); ``item_id`` is
    the title's 0-based rank by ``n`` descending, then title ascending.  The
    result is checkpointed, so it can be reused for encoding and decoding.
    """
    counts = lines.groupBy(F.col(title_col).alias("title")).agg(F.count(F.lit(1)).alias("n"))
    indexed = dense_index(counts, [F.col("n").desc(), F.col("title").asc()], "item_id")
    return indexed.select("item_id", "title", "n")


def encode_items(
    lines: DataFrame, dictionary: DataFrame, title_col: str = "title", id_col: str = "item_id"
) -> DataFrame:
    """Append the dictionary id of each line's exact title.

    A title missing from the dictionary is an error; a null title has a null
    id.
    """
    lookup = dictionary.select(F.col("title").alias(title_col), F.col("item_id").alias("_found"))
    unknown = F.raise_error(F.concat(F.lit("title not in the item dictionary: "), F.col(title_col)))
    found = F.when(F.col("_found").isNotNull() | F.col(title_col).isNull(), F.col("_found")).otherwise(unknown.cast("bigint"))
    return lines.join(lookup, title_col, "left").select(*lines.columns, found.alias(id_col))


def decode_items(ids: DataFrame, dictionary: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Map each distinct item id in ``ids`` back to its title; an unknown id is an error."""
    distinct_ids = ids.select(F.col(id_col).alias("item_id")).where("item_id is not null").distinct()
    lookup = dictionary.select("item_id", F.struct("title").alias("_entry"))
    unknown = F.raise_error(F.concat(F.lit("item id not in the item dictionary: "), F.col("item_id").cast("string")))
    title = F.when(F.col("_entry").isNotNull(), F.col("_entry.title")).otherwise(unknown.cast("string"))
    return distinct_ids.join(lookup, "item_id", "left").select("item_id", title.alias("title"))


def typed_interactions(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Typed lines with the item id of their title, one row per line, repeats included.

    Lines with a null user or rating are kept here (they count toward the
    index); see :func:`usable_interactions`.
    """
    return encode_items(cast_ratings(lines), dictionary).select(*INTERACTION_COLUMNS)


def usable_interactions(interactions: DataFrame) -> DataFrame:
    """Rows with both a parsed user id and a parsed rating, repeats kept."""
    return interactions.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
