"""Vectors of whole numbers, as operators that need exact sums use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def whole_steps(vector: Column, steps: int) -> Column:
    """Each component in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))


def greatest_width(vectors: DataFrame, column: str) -> int:
    """The most components that a vector of the table has."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def widened(vector: Column, width: int) -> Column:
    """The vector, filled up with zeros."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector)))
