"""Preparing interactions for training: sample, k-core filter, split.

The prepared table is the k-core's rows, unchanged and with repeats, plus a
``split`` column.  It is written once so that training, evaluation and
serving all read the same split (and a rerun can resume from it).
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.operators.kcore import kcore_filter
from reelrank.operators.sampling import sample
from reelrank.operators.splitting import split
from reelrank.storage import exists, join_path


@dataclass
class Prepared:
    """The written split table and the k-core round count (0 if skipped)."""

    table: DataFrame
    path: str
    kcore_rounds: int


def prepare_training_data(
    usable: DataFrame,
    out_path: str,
    sampler: str | None = "user",
    sample_fraction: float | None = 0.8,
    kcore_k: int | None = 10,
    splitter: str = "user_holdout",
    split_fraction: float | None = 0.8,
    seed: int | None = 42,
    state_dir: str | None = None,
) -> Prepared:
    """Sample, k-core filter and split ``usable``; write the result to ``out_path``.

    An unseeded run (``seed=None``) draws one seed on the driver and uses it
    for every step, so recomputed partitions stay consistent.  When
    ``out_path`` already holds a complete table it is reused.
    """
    spark = usable.sparkSession
    run_seed = random.SystemRandom().randrange(1 << 31) if seed is None else int(seed)
    rounds_path = join_path(out_path + "_meta")
    if exists(spark, out_path) and exists(spark, rounds_path):
        rounds = int(spark.read.parquet(rounds_path).first()["kcore_rounds"])
        return Prepared(spark.read.parquet(out_path), out_path, rounds)
    rows = usable
    if sampler:
        rows = sample(rows, sampler, sample_fraction, run_seed)
    rounds = 0
    if kcore_k is not None:
        core = kcore_filter(rows, kcore_k, state_dir=state_dir)
        rows, rounds = core.rows, core.rounds
    # The splitters also read a few columns of their input to choose rows.  Reading them again costs less
    # than keeping whole rows, which would take the memory that the split sorts in.
    split(rows, splitter, split_fraction, run_seed).write.mode("overwrite").parquet(out_path)
    spark.createDataFrame([(rounds,)], "kcore_rounds int").write.mode("overwrite").parquet(rounds_path)
    return Prepared(spark.read.parquet(out_path), out_path, rounds)
