"""Hard negatives for contrastive training, by scanning vectors dimension by dimension.

An anchor's positives are the rows of its own label that are most like it.
Its hard negatives are rows of other labels that come close to a positive,
but not so close that they may be positives with a wrong label.

Rows lie in blocks that store one dimension after another.  An anchor reads
the dimensions in the order in which its own components count most.  What the
unread dimensions can still add or take away, by their least and greatest
values in the block, bounds every row's score.  Rows that these bounds rule
out leave the candidates, and those that remain at the end are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.vectors import greatest_width, is_finite, whole_steps, widened
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

POSITIVES = 5
NEGATIVES = 10
STEPS = 256
# A negative's score in hundredths of the positive's.
LEAST_SHARE = 30
MOST_SHARE = 90
# Bytes of vectors in a block: a task holds one of rows and one of anchors.
BLOCK_BYTES = 1 << 23
# Dimensions read before candidates are checked again.
AT_ONCE = 8


class Block:
    """Rows by label and id, with one array for each dimension."""

    def __init__(self, rows: pd.DataFrame, width: int) -> None:
        rows = rows.sort_values(["label", "vec_id"])
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.columns = np.frombuffer(b"".join(rows["x"]), np.int64).reshape(-1, width).T.copy()

    def places(self, label: int) -> slice:
        """Where the rows of a label lie."""
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest scores, ties by smaller id."""
    if len(scores) > most:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:most]]


def scan(columns: np.ndarray, anchor: np.ndarray, windows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all rows that may be among the ``most`` best in one of the windows.

    A window is a least and a greatest score, both included.  The rows found
    have exact scores; those left out are in no window, or have ``most``
    better rows in each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    reach = np.sort(anchor[order, None] * np.stack([columns.min(1), columns.max(1)], 1)[order], 1)
    # What the dimensions from each step on can still add, at least and at most.
    left = np.vstack([np.cumsum(reach[::-1], 0)[::-1], [[0, 0]]])
    alive = np.arange(columns.shape[1])
    scores = np.zeros(len(alive), np.int64)
    for start in range(0, len(order), AT_ONCE):
        read = order[start : start + AT_ONCE]
        for dimension in read:
            if anchor[dimension]:
                column = columns[dimension]
                scores += anchor[dimension] * (column if len(alive) == len(column) else column[alive])
        low, high = scores + left[start + len(read), 0], scores + left[start + len(read), 1]
        stays = np.zeros(len(alive), bool)
        for least, greatest in windows:
            surely = low[(low >= least) & (high <= greatest)]
            if len(surely) >= most:
                least = np.partition(surely, len(surely) - most)[len(surely) - most]
            stays |= (high >= least) & (low <= greatest)
        if not stays.all():
            alive, scores = alive[stays], scores[stays]
        if not len(alive):
            break
    return alive, scores


def _in_blocks(rows: DataFrame, anchors: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Rows and anchors, such that each pair of their blocks has a place of its own, where both are."""
    most = max(1, BLOCK_BYTES // (8 * width))
    row_blocks, anchor_blocks = (max(1, -(-table.count() // most)) for table in (rows, anchors))
    row_block = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks))
    anchor_block = F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks))
    every_row_block, every_anchor_block = (F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))) for blocks in (row_blocks, anchor_blocks))
    return (
        rows.withColumn("row_block", row_block.cast("int")).withColumn("anchor_block", every_anchor_block),
        anchors.withColumn("anchor_block", anchor_block.cast("int")).withColumn("row_block", every_row_block),
    )


def _nearest_of_label(rows: DataFrame, anchors: DataFrame, width: int, most: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score`` for the best other rows of an anchor's label."""
    anywhere = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = Block(rows, width)
        for anchor_id, label, packed in zip(*(anchors[c] for c in ("anchor_id", "anchor_label", "anchor_x"))):
            of_label = block.places(label)
            ids = block.ids[of_label]
            if len(ids):
                # One more than asked, as the anchor itself may be among them.
                places, scores = scan(block.columns[:, of_label], np.frombuffer(packed, np.int64), anywhere, most + 1)
                others = ids[places] != anchor_id
                places, scores = places[others], scores[others]
                best = _best(scores, ids[places], most)
                found.append(pd.DataFrame({"anchor_id": anchor_id, "positive_id": ids[places[best]], "positive_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})

    found = _together(rows, anchors, width, search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def _together(rows: DataFrame, anchors: DataFrame, width: int, search, schema: str) -> DataFrame:
    """What ``search`` finds for every pair of a block of rows and a block of anchors."""
    rows, anchors = _in_blocks(rows, anchors, width)
    place = ["row_block", "anchor_block"]
    return rows.groupBy(*place).cogroup(anchors.groupBy(*place)).applyInPandas(search, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_share: int = LEAST_SHARE,
    most_share: int = MOST_SHARE,
    steps: int = STEPS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The best rows of other labels that score within a share of each positive's score.

    A score is the inner product with the anchor, of components rounded down
    to whole steps of ``1 / steps``; it must fit a long.  ``is_anchor`` says
    which ids are anchors, in terms of the column ``vec_id``.  Their positives
    are the ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels with ``least_share`` to
    ``most_share`` hundredths of its score come back: ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Ties go to the smaller id.

    Rows without an id or a label, and vectors that are null or hold null or
    non-finite components, take no part; a shorter vector counts as filled up
    with zeros.  Of several rows with one id, the one with the smallest label,
    then the smallest vector, counts.  Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).cast("long").alias("label")
    ).where(is_finite(F.col("vector")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    width = max(1, greatest_width(rows, "vector"))
    whole = rows.select("vec_id", F.struct("label", widened(whole_steps(F.col("vector"), steps), width).alias("x")).alias("row"))
    pack = F.pandas_udf(lambda x: x.map(lambda row: row.astype(np.int64).tobytes()), "binary")
    rows = materialise(
        whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", pack("row.x").alias("x")), "whole-vectors"
    )
    anchors = rows.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("x").alias("anchor_x")
    )
    nearest = materialise(_nearest_of_label(rows, anchors, width, positives), "positives")
    listed = nearest.groupBy("anchor_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    anchors = anchors.join(listed, "anchor_id")

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = Block(rows, width)
        for anchor_id, label, packed, positive_ids, positive_scores in zip(
            *(anchors[c] for c in ("anchor_id", "anchor_label", "anchor_x", "positive_ids", "positive_scores"))
        ):
            windows = np.array([[-(-least_share * int(s) // 100), most_share * int(s) // 100] for s in positive_scores])
            own = block.places(label)
            parts = []
            for part in (slice(0, own.start), slice(own.stop, len(block.ids))):
                if part.start < part.stop:
                    places, scores = scan(block.columns[:, part], np.frombuffer(packed, np.int64), windows, negatives)
                    parts.append((block.ids[part][places], scores))
            if not parts:
                continue
            ids, scores = (np.concatenate(x) for x in zip(*parts))
            for positive_id, score, (least, greatest) in zip(positive_ids, positive_scores, windows):
                inside = np.flatnonzero((scores >= least) & (scores <= greatest))
                best = inside[_best(scores[inside], ids[inside], negatives)]
                found.append((np.full(len(best), anchor_id), np.full(len(best), positive_id), ids[best], np.full(len(best), score), scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 5
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), columns)))

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _together(rows, anchors, width, search, schema)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives among all ``embeddings`` for every hundredth id; every seventh has its label moved on."""
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
