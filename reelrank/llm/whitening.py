"""Principal components and whitening of vectors, by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only executors hold.
Each step sends one direction to them and gets back one sum over all rows:
``Xv`` is taken row by row, and ``X'(Xv)`` is summed from it.  The vectors on
the left, as long as the table, are never stored: each is X times a short
vector, and those, with their products, are all that full reorthogonalisation
needs.  A small bidiagonal matrix remains, whose singular values and vectors
give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.vectors import greatest_width, is_finite, whole_steps, widened
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

COMPONENTS = 4
# Components of vectors are measured in steps of one over this.
STEPS = 256
BLOCK_BYTES = 1 << 21
# What a component may miss by, as a share of the greatest deviation.
TOLERANCE = 1e-14
# Deviations below this share of the greatest are rounding errors.
NOTHING = 1e-10

# From a direction v: the squared length of Xv, and X'(Xv).
Products = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass
class Whitening:
    """Components of distinct vectors, from the one along which they differ most."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __post_init__(self) -> None:
        self.mean = np.array([int(s) / max(self.count, 1) for s in self.sums])


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """What is left of ``vector`` at right angles to all ``others``; the second pass removes rounding errors."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def leading_components(
    products: Products, width: int, wanted: int, known: list[np.ndarray], least: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """The greatest singular values of X, and their vectors, at right angles to those ``known``.

    Ends when ``wanted`` of them are exact or nothing above ``least`` is left.
    Of equal singular values only one is found.
    """
    random = np.random.default_rng(seed)
    right: list[np.ndarray] = []
    # X times short[i] is the i-th left vector, and back[i] is X' times that.
    short: list[np.ndarray] = []
    back: list[np.ndarray] = []
    alphas: list[float] = []
    betas: list[float] = []
    start = _apart(random.normal(size=width), known)
    direction, beta = start / max(np.linalg.norm(start), 1e-300), 0.0
    values, vectors = np.zeros(0), np.zeros((0, width))
    while len(right) + len(known) < width:
        raw = direction - beta * short[-1] if short else direction
        for _ in range(2 if short else 0):
            raw = raw - np.array(short).T @ (np.array(back) @ raw)
        square, product = products(raw)
        alpha = np.sqrt(square)
        right.append(direction)
        if alpha <= max(least, NOTHING * max(alphas, default=0.0)):
            # X takes this direction nowhere, so the matrix ends with a column more than it has rows.
            if alphas:
                small = np.column_stack([np.diag(alphas) + np.diag(betas[1:], 1), [*[0.0] * (len(alphas) - 1), beta]])
                _, values, turned = np.linalg.svd(small)
                vectors = turned[: len(values)] @ np.array(right)
            break
        alphas.append(alpha)
        betas.append(beta)
        short.append(raw / alpha)
        back.append(product / alpha)
        onward = _apart(back[-1] - alpha * direction, [*known, *right])
        beta = float(np.linalg.norm(onward))
        small = np.diag(alphas) + np.diag(betas[1:], 1)
        left, values, turned = np.linalg.svd(small)
        vectors = turned @ np.array(right)
        missed = beta * np.abs(left[-1, :wanted])
        if beta <= NOTHING * values[0] or (len(missed) == wanted and missed.max() <= TOLERANCE * values[0]):
            break
        direction = onward / beta
    return values, vectors


def all_leading_components(products: Products, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest singular values and their vectors, equal ones included.

    Each further search runs at right angles to what is known, until it finds
    nothing greater than the last one wanted.
    """
    values, vectors = leading_components(products, width, wanted, [], 0.0, 0)
    values, vectors = values[:wanted], vectors[:wanted]
    seed = 0
    while 0 < len(values) < width:
        seed += 1
        more, others = leading_components(products, width, 1, list(vectors), NOTHING * values[0], seed)
        if not len(more) or (len(values) >= wanted and more[0] <= values[wanted - 1]):
            break
        order = np.argsort(-np.append(values, more[0]), kind="stable")
        values, vectors = np.append(values, more[0])[order], np.vstack([vectors, others[:1]])[order]
    real = values[:wanted] > NOTHING * max([*values, 0.0])
    return values[:wanted][real], vectors[:wanted][real]


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """The column ``x`` in blocks of many rows, so that a step reads few large values."""
    most = max(1, BLOCK_BYTES // (8 * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), most):
                rows = batch.slice(start, most).column("x").flatten().to_numpy()
                yield pa.record_batch({"rows": pa.array([rows.astype(np.int64).tobytes()], pa.binary())})

    return materialise(vectors.select("x").mapInArrow(pack, "rows binary"), "vector-blocks")


def _summed(blocks: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of what ``of_rows`` gives for one, added up on the executors."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            for packed in frame["rows"]:
                part = of_rows(np.frombuffer(packed, np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    parts = blocks.mapInPandas(partial, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("part"))
    return np.array([row["part"] for row in sorted(parts.collect())])


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Components of the vectors ``x`` of whole numbers, which are taken as they are, each of ``width``."""
    blocks = _packed(distinct, width)

    def count_and_sums(x: np.ndarray) -> np.ndarray:
        return np.append(x.sum(0), len(x))

    totals = _summed(blocks, width, count_and_sums, "long")
    if not len(totals):
        return Whitening(0, np.zeros(width, np.int64), np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    count, sums = int(totals[-1]), totals[:-1]
    mean = np.array([int(s) / count for s in sums])

    def products(direction: np.ndarray) -> tuple[float, np.ndarray]:
        def of_rows(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            along = centred @ direction
            return np.append(along @ centred, along @ along)

        found = _summed(blocks, width, of_rows, "double")
        return found[-1], found[:-1]

    values, vectors = all_leading_components(products, width, components)
    deviations = values / np.sqrt(count)

    def squares(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ vectors.T / deviations
        return np.append((white.T @ white).ravel(), (centred * centred).sum())

    found = _summed(blocks, width, squares, "double") / count
    off = np.abs(found[:-1].reshape(len(values), -1) - np.eye(len(values))) if len(values) else np.zeros(1)
    return Whitening(count, sums, vectors, deviations, deviations**2 / (found[-1] or 1.0), float(off.max()))


def whiten(
    vectors: DataFrame,
    components: int = COMPONENTS,
    steps: int = STEPS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Vectors in terms of their principal components, each scaled to a deviation of one.

    Components of vectors are first rounded down to whole steps of
    ``1 / steps``.  The fit takes every distinct vector once, so copies don't
    weigh more.  Returns one row per usable input row and component:
    ``vec_id, component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean times n squared, exact; null if it
    exceeds a long), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is null or holds null or non-finite components are left
    out; a shorter vector counts as filled up with zeros.  Repeated rows and
    rows without an id give rows of their own.  Fewer components come back
    where the vectors differ in fewer directions, none where all are equal.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")).where(is_finite(F.col("vector")))
    whole = rows.select("vec_id", whole_steps(F.col("vector"), steps).alias("x"))
    width = max(1, greatest_width(rows, "vector"))
    whole = whole.select("vec_id", widened(F.col("x"), width).alias("x"))
    fit = fit_whitening(whole.select("x").distinct(), width, components)

    def project(x: pd.Series) -> pd.DataFrame:
        rows = np.vstack(x)
        white = (rows - fit.mean) @ fit.components.T / fit.deviations
        # Whole numbers wrap around on overflow, which cancels out if the result fits.
        apart = fit.count * rows - fit.sums
        exact = pd.Series((apart * apart).sum(1), dtype="Int64")
        exact[((fit.count * rows.astype(float) - fit.sums) ** 2).sum(1) >= 2.0**62] = pd.NA
        return pd.DataFrame({"deviation": exact, "whitened": list(white)})

    projected = F.pandas_udf(project, "deviation long, whitened array<double>")
    explained = F.array(*map(F.lit, fit.explained.tolist()))
    return (
        whole.select("vec_id", projected("x").alias("at"))
        .select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fit.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").cast("double").alias("explained"),
            F.lit(fit.identity_error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ``embeddings`` in terms of their four greatest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
