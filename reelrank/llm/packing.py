"""Packing token pieces into sequences of a fixed capacity.

Which pieces share a sequence depends on their lengths alone, and there are
no more lengths than tokens in a sequence.  So the plan is made on the count
of pieces per length, whatever the size of the corpus: it fills what a long
piece leaves exactly with one, two or three other lengths while there are
any, and otherwise takes the longest piece that fits.  Every pattern found is
used as often as the counts allow.  Spark numbers the pieces of each length,
and that number finds a piece's place in the plan.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tokens import word_tokenizer
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

CAPACITY = 2048
SEPARATOR = 0
# Parts in which the pieces of one length are numbered.
NUMBERED_PARTS = 1024


def _exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, fewest and longest first."""

    def pair(total: int) -> list[int] | None:
        longer = np.arange((total + 1) // 2, total)
        fits = (left[longer] > 0) & (left[total - longer] > 0) & ((2 * longer != total) | (left[longer] > 1))
        return [int(longer[fits][-1]), total - int(longer[fits][-1])] if fits.any() else None

    if left[gap]:
        return [gap]
    if two := pair(gap):
        return two
    for third in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        left[third] -= 1
        two = pair(gap - third)
        left[third] += 1
        if two:
            return [third, *two]
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns of lengths that share a sequence, with the number of sequences of each.

    ``counts`` has the number of pieces per length (1 to ``capacity``); the
    patterns use up exactly these.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        pattern, gap = [], capacity
        while gap:
            fill = _exact_fill(gap, left) if pattern else None
            if not fill:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                fill = [int(fitting[-1])]
            pattern += fill
            gap -= sum(fill)
            left[fill] -= [fill.count(length) for length in fill]
        used = Counter(pattern)
        more = min(int(left[length]) // times for length, times in used.items())
        for length, times in used.items():
            left[length] -= more * times
        plan.append((pattern, more + 1))


class Places:
    """Looks up where the n-th piece of a length goes under a plan."""

    def __init__(self, plan: list[tuple[list[int], int]]) -> None:
        runs, numbered, sequence = [], Counter(), 0
        for pattern, times in plan:
            offset = 0
            for length in pattern:
                runs.append((length, numbered[length], sequence, offset))
                numbered[length] += times
                offset += length
            sequence += times
        self._length, self._first, self._sequence, self._offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and its number among pieces as long."""
        run = np.searchsorted(self._length << 44 | self._first, length << 44 | number, "right") - 1
        return self._sequence[run] + number - self._first[run], self._offset[run]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text, ended by a separator and cut where longer than ``capacity``.

    Returns ``doc_id, piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  A
    null or empty text is a separator alone.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            row = 0
            for ids, sizes in tokenizer.encode(batch.column(1)):
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, SEPARATOR).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                bytes_ = np.append(0, np.cumsum(4 * length)).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bytes_), pa.py_buffer(ids)])
                columns = [batch.column(0).take(pa.array(row + doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), packed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
                row += len(sizes)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.select("doc_id").schema.simpleString()[7:-1].replace(":", " ")
    return rows.mapInArrow(cut, f"{kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, so that sequences are as few as can be found.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    sequences are filled from offset 0 without gaps.  All columns are kept;
    repeated rows are pieces of their own.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERED_PARTS)).cast("int")
    pieces = materialise(pieces.withColumn("numbered_part", part), "token-pieces")
    counts = materialise(pieces.groupBy("length", "numbered_part").agg(F.count(F.lit(1)).alias("in_part")), "piece-lengths")
    plan = packing_plan({row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("in_part")).collect()}, capacity)
    places = Places(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = F.sum("in_part").over(Window.partitionBy("length").orderBy("numbered_part")) - F.col("in_part")
    in_part = F.row_number().over(Window.partitionBy("length", "numbered_part").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("number", in_part).join(
        counts.select("length", "numbered_part", before.alias("before")), ["length", "numbered_part"]
    )
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("number")))
    kept = [c for c in pieces.columns if c != "numbered_part"]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_texts(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every text, with a checksum instead of the ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary used for packing, in a folder that defaults to the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), word_tokenizer_path())
