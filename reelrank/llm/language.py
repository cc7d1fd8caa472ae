"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table
from reelrank.storage import materialise

# At most this many labelled texts are learned from.
MOST_LABELLED = 20_000
BUCKET_BITS = 16
ORDERS = 3
# Pseudo-count of every bucket in every language.
SMOOTHING = 0.5
# Characters scored at once.
SLICE = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").lower())
        size += len(held[-1])
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all 1- to 3-grams by character, where each text's begin, and each text's number of letters.

    Texts are in lower case.  All that is not a letter counts as a space, and
    a space stands before and after each text.
    """
    codes = np.frombuffer("".join(f"  {text} " for text in texts).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(text) + 3 for text in texts])
    starts = np.cumsum(sizes) - sizes
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    gram = np.zeros(len(codes), np.uint32)
    buckets = np.empty((len(codes), ORDERS), np.int64)
    for order in range(ORDERS):
        # The character so many places before; the first ones wrap round to spaces.
        gram = gram * np.uint32(0x01000193) + np.roll(codes, order) + np.uint32(order)
        buckets[:, order] = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return buckets, starts, np.add.reduceat(letter.astype(np.int64), starts)


@dataclass
class LanguageModel:
    """Languages in order, with the log-probability of every bucket in each (buckets by languages)."""

    languages: list[str]
    log_probability: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        names, scores = [], []
        for held in _slices(texts):
            buckets, starts, letters = ngram_buckets(held)
            each = self.log_probability[buckets[:, 0]]
            for order in range(1, ORDERS):
                each = each + self.log_probability[buckets[:, order]]
            total = np.add.reduceat(each, starts, axis=0, dtype=np.float64) + self.prior
            total -= total.max(1)[:, None]
            best = total.argmax(1)
            score = 1 / np.exp(total).sum(1)
            names += [self.languages[i] if n else UNDETERMINED for i, n in zip(best, letters)]
            scores.append(np.where(letters > 0, score, 0.0))
        return names, np.concatenate(scores) if scores else np.empty(0)


def train_language_model(labelled: DataFrame, most: int = MOST_LABELLED) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without language or text are left out.

    Of more than ``most`` rows, a pseudo-random ``most`` are used.  Without
    any rows, every text is undetermined.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = materialise(known.orderBy(F.xxhash64("doc_id"), "lang").limit(most).distinct(), "language-sample")
    sizes = dict(chosen.groupBy("lang").count().orderBy("lang").collect())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = np.zeros(1 << BUCKET_BITS, np.int64)
                for held in _slices(texts.tolist()):
                    total += np.bincount(ngram_buckets(held)[0].ravel(), minlength=len(total))
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": found, "grams": total[found]})

    counts = (
        labelled.join(chosen, ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInPandas(count, "lang string, bucket int, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toPandas()
    )
    languages = list(sizes) or [UNDETERMINED]
    grams = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    if len(counts):
        grams[counts["bucket"], counts["lang"].map(languages.index)] += counts["grams"]
    prior = np.log(np.array([*sizes.values()] or [1.0], float) / max(sum(sizes.values()), 1))
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), prior)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Texts that are null or have no letter are ``und`` with score 0.  Columns
    that already have these names are replaced.
    """
    # One copy for each worker, however many tasks it runs.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    found = docs.withColumn("lang_pred", predict(F.col(text_column).cast("string")))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~_held_out()).select("doc_id", "text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
