"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

The search rests on the general pigeonhole principle: cut the 64 bits into
``m`` parts and give part ``i`` a threshold ``t[i]`` with
``sum(t) = distance - m + 1``.  Two fingerprints within ``distance`` bits must
then be within ``t[i]`` bits on some part ``i``, so probing every part up to
its threshold finds every pair.  Bits that tend to agree share a part, and
the thresholds (-1: never probe) are the cheapest split by dynamic
programming over estimated candidate counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.fingerprints import simhash
from reelrank.llm.groups import LinkedRows, in_tiles, pairs_in_groups, whole_groups
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

SHINGLE_WORDS = 4
MOST_BITS = 4
# Fingerprints that only steer the choice of parts; the search itself covers all.
PLAN_SAMPLE = 2000
# Rows of one bucket that a task compares with each other.
TILE_ROWS = 4096
# Cost of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 50


def text_fingerprints(docs: DataFrame, width: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) for every row."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhash(batch.column(1).to_pylist(), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(fingerprint, "doc_id long, fingerprint long")


def _correlated_parts(bits: np.ndarray, count: int) -> list[list[int]]:
    """Deal the 64 bits into ``count`` parts of equal size, each grown from its most correlated bits."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free = set(range(64))
    parts = []
    for left in range(count, 0, -1):
        rest = sorted(free)
        part = [rest[int(alike[np.ix_(rest, rest)].sum(1).argmax())]]
        free.remove(part[0])
        while len(part) < round((len(free) + len(part)) / left):
            part.append(max(sorted(free), key=lambda b: alike[b, part].mean()))
            free.remove(part[-1])
        parts.append(part)
    return parts


def probe_plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """Choose (bit mask, threshold) for each part that has to be probed.

    ``sample`` (uint64 fingerprints) estimates how many of the ``total``
    fingerprints come close on a part; any sample, even an empty one, gives
    a plan that finds every pair within ``distance`` bits.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    best: tuple[float, list[tuple[int, int]]] = (inf, [])
    for count in range(1, distance + 2):
        parts = _correlated_parts(bits, count) if len(sample) > 1 else np.array_split(np.arange(64), count)
        masks = [sum(1 << int(b) for b in part) for part in parts]
        # cheapest[s]: cost and thresholds of the parts so far whose thresholds sum to s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for mask, part in zip(masks, parts):
            own = sample & np.uint64(mask)
            apart = np.zeros(65)
            for shift in range(1, min(len(own), 200)):
                apart += np.bincount(np.bitwise_count(own[shift:] ^ own[:-shift]), minlength=65)
            near = np.cumsum(apart) / max(apart.sum(), 1)
            step: dict[int, tuple[float, list[int]]] = {}
            for limit in range(-1, distance + 1):
                probes = sum(comb(len(part), k) for k in range(limit + 1))
                chance = sum(comb(len(part), k) for k in range(limit + 1)) / 2.0 ** len(part)
                cost = total * probes * PROBE_COST + total**2 / 2 * max(near[limit] if limit >= 0 else 0, chance)
                for so_far, (spent, limits) in cheapest.items():
                    if (now := so_far + limit) not in step or spent + cost < step[now][0]:
                        step[now] = (spent + cost, [*limits, limit])
            cheapest = step
        cost, limits = cheapest[distance - count + 1]
        if cost < best[0]:
            best = (cost, [(mask, limit) for mask, limit in zip(masks, limits) if limit >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _probes(plan: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(part, mask, bits to flip) of every probe of a plan."""
    out = []
    for part, (mask, limit) in enumerate(plan):
        places = [b for b in range(64) if mask >> b & 1]
        for flips in range(limit + 1):
            out += [(part, _signed(mask), _signed(sum(1 << b for b in bits))) for bits in combinations(places, flips)]
    return out


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all ids whose fingerprints are within ``distance`` bits, directly or by steps.

    ``prints`` has one row ``node, fingerprint`` per distinct fingerprint.
    """
    total = max(prints.count(), 1)
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).select("fingerprint").toPandas()
    plan = probe_plan(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), total, distance)
    probes = F.array(
        *[
            F.struct(F.lit(part).alias("part"), F.lit(mask).cast("long").alias("mask"), F.lit(flip).cast("long").alias("flip"))
            for part, mask, flip in _probes(plan)
        ]
    )
    own = F.col("fingerprint").bitwiseAND(F.col("probe.mask"))
    keyed = (
        prints.withColumn("probe", F.explode(probes))
        .withColumn("key", own.bitwiseXOR(F.col("probe.flip")))
        # Of two values, only the smaller one probes the other.
        .where((F.col("probe.flip") == 0) | (F.col("key") > own))
        .select(F.col("probe.part").alias("part"), "key", (F.col("probe.flip") == 0).alias("home"), "node", "fingerprint")
    )
    place = ["part", "key", "tile_a", "tile_b"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ends in whole_groups(frames, place):
            values, home = rows["fingerprint"].to_numpy(), rows["home"].to_numpy()
            linked = LinkedRows(len(rows))
            for a, b in pairs_in_groups(ends):
                near = (np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= distance) & (home[a] | home[b])
                linked.link(a[near], b[near])
            node = rows["node"].to_numpy()
            low = linked.smallest(node)
            yield pd.DataFrame({"a": node[node != low], "b": low[node != low]})

    return in_tiles(keyed, ["part", "key"], "node", TILE_ROWS).mapInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    distance: int = MOST_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over fingerprints
    that differ in at most ``distance`` bits.  Null, empty and blank texts all
    have fingerprint zero.  A row whose id is null gets the group of its
    fingerprint, or null if no other row has one.  Other columns are ignored.
    """
    prints = materialise(text_fingerprints(docs, width, id_column, text_column), "fingerprints")
    nodes = materialise(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    members = connected_components(close_fingerprints(nodes, distance))
    groups = nodes.join(members, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
