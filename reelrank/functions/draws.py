"""Reproducible pseudo-random draws computed from row content.

Spark's ``sample``/``randomSplit`` depend on partition layout, so the same
seed keeps different rows after a repartition or a retried task.  A *draw*
here is a pure function of the seed, a per-step salt and key columns:

    H(seed, salt, k1, k2, ...) = first 8 hex digits of
                                 md5("seed|salt|k1|k2|...") as an unsigned int
    draw = H / 2^32                                   (uniform on [0, 1))

Equal keys draw equal values, so copies of a repeated line always land on
the same side.  Use a different salt per step so that decisions are
independent (a shared salt would make an 80% sample and an 80% split pick
the same rows).  Keys are written as decimal numbers or stored text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_text(key: Column | str | int) -> Column:
    if isinstance(key, Column):
        return key.cast("string")
    if isinstance(key, str):
        return F.col(key).cast("string")
    return F.lit(str(key))


def hash32(seed: int, salt: str, keys: Iterable[Column | str | int]) -> Column:
    """Unsigned 32-bit hash of ``seed|salt|keys...`` as a bigint column."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [_as_text(k) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw(seed: int, salt: str, keys: Iterable[Column | str | int]) -> Column:
    """Uniform draw on [0, 1) from ``hash32``; deterministic per key."""
    return hash32(seed, salt, keys) / F.lit(TWO_POW_32)
