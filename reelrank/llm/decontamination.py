"""Finding benchmark items in training texts with BM25 and block-max WAND.

The benchmark is the indexed side.  Every passage of every training text is a
query, and all items that score above a threshold are retrieved, none only
because others score higher.  An item's weights are divided by the score that
it needs, so one threshold of 1 holds for all.  The largest weight that a word
has in any item, and in each block of items, bounds what a passage can reach:
most passages are passed over by the first bound and most blocks by the
second.  What remains is scored in full and verified word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tokens import in_slices
from reelrank.sources.tables import read_table

# Share of an item's own score that a passage must reach to be verified.
LEAST_SCORE = 0.6
# Share of an item's runs of five words that the text must hold.
LEAST_OVERLAP = 0.8
RUN_WORDS = 5
# The last part of an item stands for its answer where it has none of its own.
ANSWER_SHARE = 0.25
# Items of one index, which bounds what is sent to every task; more items take more indexes.
INDEX_ITEMS = 1000
BLOCK_ITEMS = 4
K1, B = 1.2, 0.75

# Bytes of text whose words are looked up at once.
SLICE = 1 << 20
# ASCII characters other than letters and digits separate words.
_SPACED = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in lower case, with the number of each text's (none may be null)."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()))
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = (lower.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[offsets[0] : offsets[-1]].translate(_SPACED)
    spaced = pa.LargeStringArray.from_buffers(len(lower), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    # Splitting at single spaces leaves empty words where there are several.
    words = pc.split_pattern(spaced, " ")
    sizes = pc.list_value_length(words).to_numpy()
    words = words.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(real))[np.append(0, np.cumsum(sizes))]
    return words.filter(pa.array(real)), np.diff(ends)


def words_of(text: str | None) -> list[str]:
    """Words of one text."""
    return split_words(pa.array([text or ""]))[0].to_pylist()


def _runs(words: list, width: int) -> set[tuple]:
    """Every ``width`` words in a row."""
    return set(zip(*(words[i:] for i in range(width))))


class ItemIndex:
    """BM25 postings of benchmark items, with the largest weights by word and by block."""

    def __init__(self, ids: list[int], questions: list[list[str]], answers: list[list[str]], least_score: float) -> None:
        self.ids = ids
        words = [q + a for q, a in zip(questions, answers)]
        self.longest = max(map(len, words), default=0)
        in_items = Counter(word for item in words for word in set(item))
        self.terms = {word: n for n, word in enumerate(in_items)}
        # An item of fewer words is one run.
        self.widths = [min(RUN_WORDS, len(item)) for item in words]
        self.runs = [_runs([self.terms[word] for word in item], width) for item, width in zip(words, self.widths)]
        self.answers = [{self.terms[word] for word in item} for item in answers]
        rarity = np.log(1 + (len(words) - np.array([*in_items.values()], float) + 0.5) / (np.array([*in_items.values()]) + 0.5))
        mean = np.mean([len(item) for item in words]) if words else 1
        postings: list[tuple[int, int, float]] = []
        for n, item in enumerate(words):
            counts = Counter(item)
            term = np.array([self.terms[word] for word in counts], int)
            often = np.array([*counts.values()], float)
            weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * len(item) / mean))
            postings += zip(term.tolist(), [n] * len(term), (weight / (least_score * weight.sum())).tolist())
        postings.sort()
        term, self._item, self._weight = (np.array(x) for x in zip(*postings)) if postings else (np.empty(0, int),) * 3
        self._first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self._block_most = np.zeros((len(self.terms), len(words) // BLOCK_ITEMS + 1), np.float32)
        np.maximum.at(self._block_most, (term, self._item // BLOCK_ITEMS), self._weight)
        self.most = self._block_most.max(1, initial=0)

    def _promising(self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray, odd: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Passages whose distinct terms could reach a score of 1 in some block, with these terms."""
        for half in (0, 1):
            # Every second passage: these do not overlap, so a word is in one at most.
            own = np.flatnonzero(odd == half)
            sizes = stops[own] - starts[own]
            place = np.repeat(starts[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            passage, term = np.repeat(own, sizes), terms[place]
            pairs = np.unique(passage[term >= 0] * len(self.terms) + term[term >= 0])
            for bound in (self.most[:, None], self._block_most):
                if not len(pairs):
                    break
                passage, term = np.divmod(pairs, len(self.terms))
                firsts = np.flatnonzero(np.diff(passage, prepend=-1))
                may = (np.add.reduceat(bound[term], firsts, axis=0) >= 0.9999).any(1)
                pairs = pairs[np.repeat(may, np.diff(np.append(firsts, len(pairs))))]
            if len(pairs):
                passage, term = np.divmod(pairs, len(self.terms))
                firsts = np.flatnonzero(np.diff(passage, prepend=-1))
                yield from zip(passage[firsts].tolist(), np.split(term, firsts[1:]))

    def retrieve(self, terms: np.ndarray) -> np.ndarray:
        """All items (positions in the index) that score at least 1 for a passage of these distinct terms."""
        blocks = self._block_most[terms].sum(0) >= 0.9999  # single precision
        if not blocks.any():
            return np.empty(0, int)
        sizes = self._first[terms + 1] - self._first[terms]
        places = np.arange(sizes.sum()) + np.repeat(self._first[terms] - (np.cumsum(sizes) - sizes), sizes)
        places = places[blocks[self._item[places] // BLOCK_ITEMS]]
        return np.flatnonzero(np.bincount(self._item[places], self._weight[places]) >= 1)

    def leaks(self, texts: pa.Array, least_overlap: float) -> list[tuple[int, int, float, float]]:
        """Items found in texts: text, position, share of the item's runs and of its answer's words."""
        words, sizes = split_words(texts)
        coded = words.dictionary_encode()
        known = np.array([self.terms.get(word, -1) for word in coded.dictionary.to_pylist()], np.int64)
        terms = known[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
        # Half-overlapping passages twice as long as the longest item: one of them holds all of it.
        step = max(self.longest, 1)
        passages = np.maximum(-(-(sizes - step) // step), 1)
        text = np.repeat(np.arange(len(sizes)), passages)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        ends = np.cumsum(sizes)
        starts = (ends - sizes)[text] + nth * step
        stops = np.minimum(starts + 2 * step, ends[text])
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for passage, distinct in self._promising(terms, starts, stops, nth % 2):
            inside = terms[starts[passage] : stops[passage]]
            items = self.retrieve(distinct).tolist()
            if not items:
                continue
            held, said = set(distinct.tolist()), inside.tolist()
            runs = {width: _runs(said, width) for width in {self.widths[item] for item in items}}
            for item in items:
                share = len(self.runs[item] & runs[self.widths[item]]) / len(self.runs[item])
                answer = len(self.answers[item] & held) / len(self.answers[item])
                at = int(text[passage]), item
                if min(share, answer) >= least_overlap and share > found.get(at, (0,))[0]:
                    found[at] = share, answer
        return [(*at, *shares) for at, shares in found.items()]


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_overlap: float = LEAST_OVERLAP,
    least_score: float = LEAST_SCORE,
    answer_column: str | None = None,
) -> DataFrame:
    """Pairs of a text and a benchmark item that it gives away.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``
    (with the answer in ``answer_column`` or at the end of the text).  Returns
    ``doc_id, item_id, overlap, answer_overlap`` where the text holds at least
    ``least_overlap`` of the item's runs of five words, and as much of the
    answer's words.  Items without words are in no text; null and empty texts hold no
    item; repeated rows are reported once per row.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")).distinct()
    indexes = -(-items.count() // INDEX_ITEMS) or 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def search(part: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)) == part).orderBy("item_id").toPandas()
        ids, questions, answers = [], [], []
        for item, text, own in held.itertuples(index=False):
            if words := words_of(text):
                cut = len(words) - max(int(len(words) * ANSWER_SHARE), 1)
                ids.append(item)
                answer_words = words_of(own)
                questions.append(words if answer_words else words[:cut])
                answers.append(answer_words or words[cut:])
        index = ItemIndex(ids, questions, answers, least_score)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first = 0
                for texts in in_slices(batch.column(1), SLICE):
                    found = index.leaks(texts, least_overlap)
                    row, item, overlap, answer_overlap = zip(*found) if found else ((),) * 4
                    columns = [
                        batch.column(0).take(pa.array([first + n for n in row], pa.int64())),
                        pa.array([index.ids[n] for n in item], pa.int64()),
                        pa.array(overlap, pa.float64()),
                        pa.array(answer_overlap, pa.float64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "overlap", "answer_overlap"])
                    first += len(texts)

        return rows.mapInArrow(match, "doc_id long, item_id long, overlap double, answer_overlap double")

    return reduce(DataFrame.unionByName, map(search, range(indexes)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all ``documents``."""
    return find_benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
