"""Toxic passages by maximum-scoring segments of word log-odds.

Words are told apart by their first letters, so inflected and compound forms
of a stem count together.  Each stem has a log-odds of appearing in toxic
against clean training documents, smoothed by a Dirichlet prior; stems that
do not differ significantly cost a small amount.  A linear scan finds every
passage whose sum of scores cannot be raised by making it longer or shorter.
How large such a sum gets by chance follows an extreme-value law in the
number of words scanned, which puts texts of all lengths on one scale.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.memo import Memo
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

# At most this many labelled documents are learned from; the rest would hardly move the counts.
MOST_LABELLED = 20_000
STEM_LETTERS = (4, 5, 6)
# Pseudo-count of documents that every stem has in both classes.
PRIOR = 0.5
# Standard errors by which a stem's log-odds must exceed zero.
SIGNIFICANCE = 3.5
# Least log-odds of a stem that counts: weaker ones only tell long texts from short ones.
LEAST_ODDS = 2.0
# What a word that is not significant adds to a passage.
NEUTRAL = -0.1
LEAST_SCORE = 0.7

WORD = re.compile(r"[^\W\d_]+")


def stems(word: str) -> set[str]:
    """The beginnings by which a word is known; a short word is its own."""
    return {word[:n] for n in STEM_LETTERS}


def best_segments(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first place, last place, score), in linear time.

    ``places`` are the positions of positive ``scores``; every position
    between them adds ``gap`` (negative).
    """
    # First, last, sum before, sum up to the end, and the nearest earlier one that starts from a lower sum.
    stack: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        total += gap * (place - before - 1)
        first, left, right = place, total, total + score
        total, before = right, place
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= right:
                break
            first, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, place, left, right, k))
    return [(first, last, right - left) for first, last, left, right, _ in stack]


@dataclass
class ToxicityModel:
    """Log-odds by stem, the extreme-value rate of chance passages and the calibration to a probability."""

    odds: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -4.0

    def word_score(self, word: str) -> float:
        return max((self.odds.get(stem, NEUTRAL) for stem in stems(word)), default=NEUTRAL)

    def evidence(self, segments: list[tuple[int, int, float]], words: int) -> float:
        """How far the text's passages exceed what chance gives in as many words (0: not at all)."""
        return sum(max(0.0, self.rate * score - np.log(max(words, 1))) for _, _, score in segments)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * evidence, -30, 30)))


def _passages(text: str | None, memo: Memo) -> tuple[list[tuple[int, int, float]], int]:
    scores = memo.look_up(WORD.findall((text or "").lower()))
    places = np.flatnonzero(scores > 0)
    return best_segments(places.tolist(), scores[places].tolist(), NEUTRAL), len(scores)


def _chance_rate(hits: Counter, words: int) -> float:
    """The positive root of E[exp(rate * score)] = 1 over the words of clean texts."""
    # One more hit of the strongest score stands for what the sample has not shown.
    hits = hits + Counter({max(hits, default=5.0): 1})
    scores = np.array([*hits, NEUTRAL])
    share = np.array([*hits.values(), max(words - sum(hits.values()), 1)], float)
    share /= share.sum()
    low, high = 1e-3, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic fit, by Newton's method."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(weights[0]), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Of more than ``most`` labelled documents, a pseudo-random ``most`` are
    used.  Without both classes the model finds nothing toxic.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # Once written, the few chosen ids are known to be small enough to go to the texts.
    chosen = materialise(marked.orderBy(F.xxhash64("doc_id"), "toxic").limit(most), "labelled-choice")
    sample = materialise(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "labelled-texts")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update({stem for word in set(WORD.findall((text or "").lower())) for stem in stems(word)})
            for toxic, found in seen.items():
                yield pd.DataFrame({"stem": list(found), "clean": 0, "toxic": list(found.values())} if toxic else {"stem": list(found), "clean": list(found.values()), "toxic": 0})

    toxic, clean = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(toxic / (sizes[1] + 2 * PRIOR - toxic)) - F.log(clean / (sizes[0] + 2 * PRIOR - clean))
    significant = (
        sample.mapInPandas(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") > 0)
        .select("stem", odds.alias("odds"), F.sqrt(1 / toxic + 1 / clean).alias("error"))
        .where((F.col("odds") > SIGNIFICANCE * F.col("error")) & (F.col("odds") > LEAST_ODDS))
        .toPandas()
    )
    model = ToxicityModel(dict(zip(significant["stem"], significant["odds"].astype(float))))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(model.word_score)
        for frame in frames:
            found = [_passages(text, memo) for text in frame["text"]]
            words = [memo.look_up(sorted(set(WORD.findall((text or "").lower())))) for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "toxic": frame["toxic"],
                    "words": [n for _, n in found],
                    "scores": [[s for *_, s in x] for x, _ in found],
                    "hits": [x[x > 0].round(1).tolist() for x in words],
                }
            )

    scanned = sample.mapInPandas(scan, "toxic int, words long, scores array<double>, hits array<double>").toPandas()
    clean_rows = scanned[scanned["toxic"] == 0]
    # A text that repeats a word by the hundred shows it once.
    model.rate = _chance_rate(Counter(s for x in clean_rows["hits"] for s in x), int(clean_rows["words"].sum()))
    evidence = [model.evidence([(0, 0, s) for s in x], n) for x, n in zip(scanned["scores"], scanned["words"])]
    model.slope, model.offset = _logistic(np.log1p(evidence), scanned["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row.

    A passage is ``first_word, last_word, score``, counted in runs of letters
    from 0.  Null and empty texts have no passage and the lowest score.
    Columns that already have these names are replaced.
    """

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = Memo(model.word_score)
        for batch in texts:
            found = [_passages(text, memo) for text in batch]
            evidence = np.array([model.evidence(segments, words) for segments, words in found])
            yield pd.DataFrame(
                {
                    "toxicity": model.probability(np.log1p(evidence)),
                    "passages": [[{"first_word": a, "last_word": b, "score": s} for a, b, s in x] for x, _ in found],
                }
            )

    kind = "toxicity double, passages array<struct<first_word: int, last_word: int, score: double>>"
    scored = F.pandas_udf(score, kind)(F.col(text_column).cast("string"))
    return (
        docs.withColumn("toxicity", scored)
        .withColumn("toxic_passages", F.col("toxicity.passages"))
        .withColumn("toxicity", F.col("toxicity.toxicity"))
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for all ``documents``, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LEAST_SCORE).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
