"""Token counts and token ids of whole texts by public tokenizers.

Both kinds of vocabulary never join what stands before a gap between words
with what follows it.  A tokenizer is therefore a transducer over the
segments between gaps: it has one state at every gap, and the transition
that a segment takes always emits the same tokens.  Transitions are compiled
from the tokenizer's own library when a segment is first seen in a task and
looked up from then on.  A piece of text that is cut anywhere acts as a map:
an open segment at either end, and what was emitted between.  Such maps
compose, in any grouping, to the map of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table

TOKEN_LIMIT = 4096
# Transitions that a Python worker keeps.
MOST_SEGMENTS = 250_000
# Bytes of text that are worked on at once.
CHUNK = 1 << 22
# Characters of a text that one map stands for.
PIECE = 1 << 14
_SEGMENT = re.compile(r" *[^ ]+| +")


class Transitions:
    """Tokens emitted for every segment seen so far, in flat arrays.

    The first segments to come stay, which are mostly the frequent ones; when
    there are ``most``, later ones are compiled for one use.
    """

    def __init__(self, compile_: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_SEGMENTS) -> None:
        self._compile = compile_
        self._most = most
        self._rows: dict[str, int] = {}
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)

    def _look_up(self, segments: pa.Array) -> np.ndarray:
        """Row numbers of the segments' transitions, which hold until the next call."""
        coded = segments.dictionary_encode()
        return self._distinct_rows(coded.dictionary.to_pylist())[coded.indices.to_numpy()]

    def _distinct_rows(self, segments: list[str]) -> np.ndarray:
        known = len(self._rows)
        new = [segment for segment in segments if segment not in self._rows]
        if new:
            ids, sizes = self._compile(new)
            start = self._ends[known]
            self._ids = _room(self._ids, start + len(ids))
            self._ids[start : start + len(ids)] = ids
            self._ends = _room(self._ends, known + len(new) + 1)
            self._ends[known + 1 : known + len(new) + 1] = start + np.cumsum(sizes)
            self._rows.update(zip(new, range(known, known + len(new))))
        rows = np.fromiter(map(self._rows.__getitem__, segments), np.int64, len(segments))
        for segment in new[max(self._most - known, 0) :]:
            del self._rows[segment]
        return rows

    def ids(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all segments in a row, and the number from each segment."""
        rows = self._look_up(segments)
        sizes = self._ends[rows + 1] - self._ends[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._ends[rows] - (ends - sizes), sizes)
        return self._ids[places], sizes


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, copied to a longer one if it has fewer than ``size`` places."""
    if size <= len(array):
        return array
    longer = np.empty(2 * size, array.dtype)
    longer[: len(array)] = array
    return longer


def _flat(tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.fromiter(chain.from_iterable(tokens), np.uint32, int(sizes.sum())), sizes


def in_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in order, in arrays of at most so many bytes (a longer text is alone)."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first, before = 0, 0
    while first < len(texts):
        last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
        yield texts.slice(first, last - first)
        first, before = last, int(ends[last - 1])


@dataclass(frozen=True)
class ChunkMap:
    """What a piece of text does to a tokenizer that may be inside a segment.

    ``head`` continues the segment that is open before the piece; ``tail`` is
    open after it, and ``emitted`` tokens lie between.  A piece without a gap
    only has a head.
    """

    head: str
    emitted: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of a SentencePiece model, gap by gap.

    A segment is a word with the spaces before it.  The library puts a space
    before any text, so each segment is compiled without its first one.
    """

    def __init__(self, model_path: str, most: int = MOST_SEGMENTS) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self._most = most
        # A count needs no ids, so only the number of tokens is kept for a segment.
        self._sizes: dict[str, int] = {}

    @staticmethod
    def _segments(text: str) -> list[str]:
        """Segments of a text that begins with a space, without their first one."""
        if "  " in text:
            return [segment[1:] for segment in _SEGMENT.findall(text)]
        return text[1:].split(" ") if text else []

    def _emitted(self, text: str) -> int:
        segments, sizes = self._segments(text), self._sizes
        free = max(self._most - len(sizes), 0)
        new = list(set(segments).difference(sizes))
        if new:
            # A segment of one space is empty here and emits that space.
            sizes.update(zip(new, (len(tokens) or 1 for tokens in self._model.encode(new, num_threads=1))))
        total = sum(map(sizes.__getitem__, segments))
        for segment in new[free:]:
            del sizes[segment]
        return total

    def chunk_map(self, text: str) -> ChunkMap:
        """The map of a piece of text, which may be cut anywhere."""
        first = re.search(r"(?<=[^ ]) ", text)
        if not first:
            return ChunkMap(text)
        words = text.rstrip(" ")
        last = len(words) if len(words) < len(text) else len(text[: text.rindex(" ")].rstrip(" "))
        return ChunkMap(text[: first.start()], self._emitted(text[first.start() : last]), text[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two pieces of text that follow each other."""
        if left.tail is None:
            between = self.chunk_map(left.head + right.head)
            if right.tail is None:
                return between
            closed = self._emitted(between.tail) if between.tail else 0
            return ChunkMap(between.head, between.emitted + closed + right.emitted, right.tail)
        if right.tail is not None:
            return ChunkMap(left.head, left.emitted + self._emitted(left.tail + right.head) + right.emitted, right.tail)
        between = self.chunk_map(left.tail + right.head)
        if between.tail is None:
            return ChunkMap(left.head, left.emitted, between.head)
        return ChunkMap(left.head, left.emitted + self._emitted(between.head) + between.emitted, between.tail)

    def count_text(self, text: str) -> int:
        """Tokens of one text: the maps of its pieces, of which neighbours are combined until one is left."""
        # The library takes its own sign for a space as one.
        text = " " + text.replace("\u2581", " ") if text else ""
        maps = [self.chunk_map(text[i : i + PIECE]) for i in range(0, len(text), PIECE)] or [ChunkMap("")]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._emitted(maps[0].head) + maps[0].emitted + self._emitted(maps[0].tail or "")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text (none may be null)."""
        return np.array([self.count_text(text.as_py()) for text in texts], np.int64)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class WordTokenizer:
    """Token ids of a ``tokenizers`` vocabulary that drops white space and marks word ends.

    Plain Latin words are compiled many at a time with ``tiktoken``, which
    merges by the same ranks and is faster: each word ends in a zero byte
    that stands for the mark.  All others go through ``tokenizers``.
    """

    _SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    # Anything but visible Latin characters, or what may begin a special token.
    _ODD = re.compile(r"[^\x21-\x7e\xa1-\u024f]|<\|")

    def __init__(self, path: str) -> None:
        # One task has one core; the library would start a thread for each.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        import tokenizers

        model = tokenizers.Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        letters = _byte_letters()
        ranks = {}
        for token, rank in model.get_vocab(with_added_tokens=False).items():
            word, mark = (token[:-4], b"\0") if token.endswith("</w>") else (token, b"")
            ranks[bytes(letters[letter] for letter in word) + mark] = rank
        self._model = model
        self._merger = tiktoken.Encoding("words", pat_str=r"\n|[^\n\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._line = ranks[b"\n"]
        self._pieces = regex.compile(f"({self._SPLIT})")
        self._transitions = Transitions(self._compile)

    def _compile(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = [word for word in words if self._ODD.search(word)]
        if odd:
            tokens = dict(zip(odd, (found.ids for found in self._model.encode_batch(odd, add_special_tokens=False))))
            plain = [word for word in words if word not in tokens]
            ids, sizes = self._compile(plain) if plain else _flat([])
            tokens |= dict(zip(plain, np.split(ids, np.cumsum(sizes)[:-1])))
            return _flat([tokens[word] for word in words])
        marked = self._pieces.sub("\\1\0", "\n".join([*words, ""]).lower())
        ids = np.array(self._merger.encode_ordinary(marked), np.uint32)
        ends = np.flatnonzero(ids == self._line)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids without added ones, for some texts at a time: all ids in a row, and each text's number."""
        for held in in_slices(pc.replace_substring(texts, "\n", " "), CHUNK):
            words = pc.split_pattern(held, " ")
            ids, emitted = self._transitions.ids(words.flatten())
            ends = np.append(0, np.cumsum(emitted))[np.cumsum(pc.list_value_length(words).to_numpy())]
            yield ids, np.diff(ends, prepend=0)


# One tokenizer per Python worker, so that what a task compiles serves the next.
@lru_cache(maxsize=1)
def token_counter(model_path: str) -> TokenCounter:
    return TokenCounter(model_path)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    Counts equal those of the SentencePiece model at ``model_path`` (a path
    that every executor can read) without begin and end tokens.  A null text
    counts as empty, with no bytes and no tokens.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model_path)
        for batch in batches:
            counts = pa.array(counter.count(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    kind = rows.select("doc_id").schema.simpleString()[7:-1].replace(":", " ")
    return rows.mapInArrow(count, f"{kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of all ``documents``, by the ``piece_bpe_32k.model`` in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
