"""K-core filtering of the user-item interaction multigraph.

A user's (item's) degree is its number of rows, repeats counted.  One round
is a user pass (keep users with degree > K) followed by an item pass (keep
items with degree > K) on the current rows; rounds repeat until an item pass
removes nothing, which is a true fixpoint: the largest row subset in which
every user and every item has more than K rows.

The rounds run on a compact edge table ``(user, item, w)`` where ``w``
counts the rows of a pair, so each round shuffles two ids and a count
instead of whole rows.  Degrees are summed with partial aggregation, and
the filters are semi joins, which adaptive execution can split when one
user or item is hot.  Every round is materialised -- checkpointed, or
written under ``state_dir`` so that an interrupted run resumes from its last
completed round -- which also keeps the plan from growing round by round.
Small per-round degree tables are only persisted.  Several thresholds can
run side by side in the same rounds (a sweep).  The surviving rows are the
input rows whose user and item both survived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelrank.storage import checkpoint_root, exists, join_path, materialise

MAX_ROUNDS = 100
K_COL = "_k"


@dataclass
class KCoreResult:
    """Rows of the core, the number of rounds run, and the final edge table."""

    rows: DataFrame
    rounds: int
    edges: DataFrame


def kcore_users_pass(df: DataFrame, k: int, user_col: str = "user_id") -> DataFrame:
    """One pass: keep rows of users with more than ``k`` rows."""
    keep = df.groupBy(user_col).agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") > k)
    return df.join(keep.select(user_col), user_col, "left_semi").select(*df.columns)


def kcore_items_pass(df: DataFrame, k: int, item_col: str = "item_id") -> DataFrame:
    """One pass: keep rows of items with more than ``k`` rows."""
    keep = df.groupBy(item_col).agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") > k)
    return df.join(keep.select(item_col), item_col, "left_semi").select(*df.columns)


def interaction_edges(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Collapse rows into ``(user, item, w)`` with ``w`` rows per pair."""
    return (
        df.where(F.col(user_col).isNotNull() & F.col(item_col).isNotNull())
        .groupBy(user_col, item_col)
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _materialise(df: DataFrame, path: str | None) -> DataFrame:
    if path is None:
        return materialise(df, "kcore-round")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _read_progress(spark, state_dir: str) -> list[tuple[int, int, bool]]:
    try:
        rows = spark.read.parquet(join_path(state_dir, "progress")).collect()
    except AnalysisException:
        return []
    return [(int(r["round"]), int(r["k"]), bool(r["converged"])) for r in rows]


def _record_round(spark, state_dir: str, rnd: int, outcome: dict[int, bool]) -> None:
    rows = [(rnd, k, converged) for k, converged in outcome.items()]
    spark.createDataFrame(rows, "round int, k int, converged boolean").write.mode("append").parquet(
        join_path(state_dir, "progress")
    )


def kcore_rounds(
    edges: DataFrame,
    ks: list[int],
    user_col: str = "user_id",
    item_col: str = "item_id",
    max_rounds: int = MAX_ROUNDS,
    state_dir: str | None = None,
) -> dict[int, tuple[DataFrame, int]]:
    """Run the rounds for several thresholds at once on an edge table.

    The edge table is replicated once per threshold (a ``_k`` column) and
    every round filters all thresholds in the same two shuffles, so a sweep
    costs as many rounds as its slowest threshold, not their sum.  A
    threshold leaves the loop in the first round whose item pass removes
    nothing.  Returns ``{k: (final edges, rounds)}``.

    With ``state_dir`` every round is written there with a progress record,
    and a rerun resumes after the last recorded round.  Raises
    ``ValueError`` if rows still change in round ``max_rounds + 1``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    wanted = sorted({int(k) for k in ks})
    finals: dict[int, tuple[DataFrame, int]] = {}
    current = None
    start = 0

    def round_path(rnd: int) -> str | None:
        return None if state_dir is None else join_path(state_dir, f"round={rnd}")

    if state_dir is not None:
        progress = _read_progress(spark, state_dir)
        if progress:
            last = max(r for r, _, _ in progress)
            for rnd, k, converged in progress:
                if converged and k in wanted:
                    finals[k] = (spark.read.parquet(round_path(rnd)).where(F.col(K_COL) == k).drop(K_COL), rnd)
            if exists(spark, round_path(last)):
                active = [k for k in wanted if k not in finals]
                current = spark.read.parquet(round_path(last)).where(F.col(K_COL).isin(active))
                start = last
            else:
                finals = {}
    active = [k for k in wanted if k not in finals]
    if current is None and active:
        tagged = edges.withColumn(K_COL, F.explode(F.array(*[F.lit(k) for k in active])))
        current = _materialise(tagged, round_path(0))

    for rnd in range(start + 1, max_rounds + 2):
        if not active:
            break
        users = current.groupBy(K_COL, user_col).agg(F.sum("w").alias("_deg")).where(F.col("_deg") > F.col(K_COL))
        # Both persisted tables are read twice within the round (degrees and
        # the next edges); a lost block is recomputed from the checkpoint.
        after_users = current.join(users.select(K_COL, user_col), [K_COL, user_col], "left_semi").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        item_deg = after_users.groupBy(K_COL, item_col).agg(F.sum("w").alias("_deg")).persist()
        try:
            removing = {
                int(r[0]) for r in item_deg.where(F.col("_deg") <= F.col(K_COL)).select(K_COL).distinct().collect()
            }
            still = [k for k in active if k in removing]
            if rnd == max_rounds + 1 and still:
                raise ValueError(
                    f"k-core with K={still} still removed rows in round {rnd}; raise max_rounds (now {max_rounds})"
                )
            keep = item_deg.where(F.col("_deg") > F.col(K_COL)).select(K_COL, item_col)
            nxt = _materialise(after_users.join(keep, [K_COL, item_col], "left_semi"), round_path(rnd))
        finally:
            item_deg.unpersist()
            after_users.unpersist()
        for k in active:
            if k not in removing:
                finals[k] = (nxt.where(F.col(K_COL) == k).drop(K_COL), rnd)
        if state_dir is not None:
            _record_round(spark, state_dir, rnd, {k: k not in removing for k in active})
        active = still
        current = nxt.where(F.col(K_COL).isin(active)) if active else None
    return finals


def kcore_edges(
    edges: DataFrame,
    k: int,
    user_col: str = "user_id",
    item_col: str = "item_id",
    max_rounds: int = MAX_ROUNDS,
    state_dir: str | None = None,
) -> tuple[DataFrame, int]:
    """Final edge table and round count (at least 1) for one threshold."""
    return kcore_rounds(edges, [k], user_col, item_col, max_rounds, state_dir)[int(k)]


def kcore_filter(
    df: DataFrame,
    k: int,
    user_col: str = "user_id",
    item_col: str = "item_id",
    max_rounds: int = MAX_ROUNDS,
    state_dir: str | None = None,
) -> KCoreResult:
    """Filter rows to the k-core (every user and item has more than ``k`` rows).

    Rows are returned unchanged, repeats kept; an empty core gives an empty
    result, not an error.  Rows with a null user or item never survive.
    """
    edges = interaction_edges(df, user_col, item_col)
    final, rounds = kcore_edges(edges, k, user_col, item_col, max_rounds, state_dir)
    # A row is in the core exactly when both its user and its item are.  The ids are written first, so that
    # Spark knows how few they are and need not shuffle whole rows to meet them; items, the fewest, come first.
    rows = df
    for column in (item_col, user_col):
        rows = rows.join(materialise(final.select(column).distinct(), "kcore-ids"), column, "left_semi")
    rows = rows.select(*df.columns)
    return KCoreResult(rows=rows, rounds=rounds, edges=final)


def kcore_sweep(
    df: DataFrame,
    ks: list[int],
    user_col: str = "user_id",
    item_col: str = "item_id",
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Core size and round count for each threshold in ``ks``.

    All thresholds run together (see :func:`kcore_rounds`); sizes come from
    the final edges (``n_rows`` is the sum of pair multiplicities).
    """
    finals = kcore_rounds(interaction_edges(df, user_col, item_col), ks, user_col, item_col, max_rounds)
    out = None
    for k in sorted(finals):
        final, rounds = finals[k]
        stats = final.agg(
            F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count_distinct(user_col).cast("bigint").alias("n_users"),
            F.count_distinct(item_col).cast("bigint").alias("n_items"),
        ).select(F.lit(k).cast("int").alias("k"), "n_rows", "n_users", "n_items", F.lit(rounds).cast("int").alias("rounds"))
        out = stats if out is None else out.unionByName(stats)
    return out
