"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.fingerprints import simhash
from reelrank.llm.groups import LinkedRows
from reelrank.llm.lattice import e8_neighbours, lattice_for, near_duplicate_vectors, nearest_e8
from reelrank.llm.simhash import _probes, near_duplicates, probe_plan


def plain_simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(count: int, links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    sets = LinkedRows(count)
    sets.link(*links)
    return sets.smallest(ids)


def test_fingerprints_equal_plain_ones():
    texts = [None, "", " \n\t", "One", "one two three", "A b c d e f", "é " * 700, "x y z w " * 300 + "end", "a\x85b c\xa0d e f"]
    assert simhash(texts, 4).tolist() == [plain_simhash(t) for t in texts]


def test_probes_reach_every_pair_within_the_distance():
    random = np.random.default_rng(3)
    sample = random.integers(0, 1 << 63, 400, dtype=np.uint64)
    for total in (10, 10**5, 10**9):
        plan = probe_plan(sample, total, 4)
        flips = {part: set() for part, *_ in _probes(plan)}
        for part, _, flip in _probes(plan):
            flips[part].add(flip)
        for _ in range(300):
            apart = sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False))
            signed = [((apart & mask) ^ (1 << 63)) - (1 << 63) for mask, _ in plan]
            assert any(difference in flips[part] for part, difference in enumerate(signed))


def test_groups_equal_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = near_duplicates(docs).toPandas().sort_values("doc_id")
    prints = found["fingerprint"].map(lambda x: int(x, 16)).to_numpy(np.uint64)
    texts = {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
    assert prints.tolist() == [plain_simhash(texts[i]) for i in found["doc_id"]]
    near = np.array(np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    ids = found["doc_id"].to_numpy()
    assert (found["component_id"].to_numpy() == components(len(ids), near, ids)).all()
    assert (found["component_id"] != found["doc_id"]).any()


def test_odd_rows_have_defined_groups(spark):
    rows = [(5, None, 1), (3, "", 1), (4, " \n", 2), (9, "one two three four five", 3), (8, "ONE two three four five", 3), (8, "ONE two three four five", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id").collect()))
    assert found == [(3, 3), (4, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("order", ["path", "star", "random"])
def test_components_of_paths_stars_and_random_links(spark, order):
    random = np.random.default_rng(1)
    links = {
        "path": np.array([np.arange(60), np.arange(1, 61)]),
        "star": np.array([np.full(80, 40), np.arange(80)]),
        "random": random.integers(0, 120, (2, 90)),
    }[order]
    table = spark.createDataFrame([tuple(map(int, x)) for x in links.T], "a long, b long")
    found = {row.node: row.component for row in connected_components(table).collect()}
    want = components(120, links, np.arange(120))
    assert all(found.get(node, node) == low for node, low in enumerate(want))


def test_nearest_lattice_point_has_no_nearer_neighbour():
    points = np.random.default_rng(2).normal(size=(500, 8)) * 3
    own = nearest_e8(points)
    distance = ((points - own) ** 2).sum(1)
    around = own[:, None] + e8_neighbours()
    assert (((points[:, None] - around) ** 2).sum(2).min(1) >= distance - 1e-9).all()


@pytest.mark.parametrize("rows", [10**4, 10**8, 10**10])
@pytest.mark.parametrize("width", [16, 64, 768])
def test_cells_find_pairs_and_stay_small_at_any_size(rows, width):
    random = np.random.default_rng(width)
    one, other = (x / np.linalg.norm(x, axis=1)[:, None] for x in random.normal(size=(2, 2000, width)))
    across = other - (other * one).sum(1)[:, None] * one
    near = 0.98 * one + (1 - 0.98**2) ** 0.5 * across / np.linalg.norm(across, axis=1)[:, None]
    lattice = lattice_for(rows, width, 0.98)
    a, b, c = (lattice.cells(x) for x in (one, near, other))
    assert ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any((1, 2)).mean() >= 0.98
    # Of all pairs of unrelated vectors, hardly any share a cell.
    _, sizes = np.unique(np.concatenate([a, c])[:, 0, 0], return_counts=True)
    assert (sizes * (sizes - 1)).sum() / 4000**2 < 1e-4


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 64))
    vectors = np.concatenate([centres + random.normal(size=(40, 64)) * s for s in (0, 0.05, 0.1, 0.12, 0.16)]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:30]])
    labels = random.integers(0, 2, 40)[np.arange(len(vectors)) % 40]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).toPandas().sort_values("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert near.sum() > 200
    assert (found["n_links"].to_numpy() <= near.sum(1)).all()
    assert found["n_links"].sum() >= 0.97 * near.sum()
    assert (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (3, [1.0, 2.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [None, 2.0], 1), (9, [], 1), (10, [1.0, 2.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("copies", F.lit("x"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), **{i: (0, i, True) for i in range(3, 11)}}
    assert near_duplicate_vectors(table.limit(0)).count() == 0
