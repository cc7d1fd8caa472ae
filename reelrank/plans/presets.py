"""Named run settings (the ``run_presets`` table) as typed Python values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Preset:
    """One row of ``run_presets``; ``None`` disables an optional step."""

    name: str
    sampler: str | None
    sample_fraction: float | None
    kcore_k: int | None
    splitter: str
    split_fraction: float | None
    max_iter: int
    reg_param: float
    rank: int
    top_k: int | None
    serve_n: int
    seed: int | None


# Columns of the presets table, in order.
PRESET_SCHEMA = (
    "preset string, sampler string, sample_fraction double, kcore_k int, splitter string, split_fraction double, "
    "max_iter int, reg_param double, rank int, top_k int, serve_n int, seed bigint"
)
# Settings of an offline evaluation for a folder that comes without presets.
STANDARD_PRESET = ("full", "user", 0.8, 10, "user_holdout", 0.8, 15, 0.01, 10, 100, 10, 42)


def _opt(value, cast):
    return None if value is None else cast(value)


def read_preset(presets: DataFrame, name: str) -> Preset:
    """Load one preset by name (a tiny table, read with one ``first()``)."""
    row = presets.where(F.col("preset") == F.lit(name)).first()
    if row is None:
        raise ValueError(f"preset {name!r} is not in the presets table")
    return Preset(
        name=row["preset"],
        sampler=row["sampler"],
        sample_fraction=_opt(row["sample_fraction"], float),
        kcore_k=_opt(row["kcore_k"], int),
        splitter=row["splitter"],
        split_fraction=_opt(row["split_fraction"], float),
        max_iter=int(row["max_iter"]),
        reg_param=float(row["reg_param"]),
        rank=int(row["rank"]),
        top_k=_opt(row["top_k"], int),
        serve_n=int(row["serve_n"]),
        seed=_opt(row["seed"], int),
    )


def preset_names(presets: DataFrame) -> list[str]:
    """All preset names, sorted."""
    return sorted(r["preset"] for r in presets.select("preset").collect())
