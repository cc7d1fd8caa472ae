"""Near-duplicate vectors by lattice hashing.

A unit vector is projected on random directions, eight at a time, and each
eight coordinates are rounded to the nearest point of the E8 lattice, whose
cells are close to round.  The lattice points name a cell.  Vectors that
point almost the same way mostly share a cell or have cells next to each
other, so each vector also visits the neighbouring cells that it is nearest
to, and several tables with directions of their own catch the rest.  Only
vectors that meet in a cell are compared, by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.groups import LinkedRows, in_tiles, pairs_in_groups, whole_groups
from reelrank.sources.tables import read_table
from reelrank.storage import materialise

LEAST_COSINE = 0.98
# Neighbouring cells that a vector visits besides its own.
NEIGHBOURS = 2
# A lattice unit, measured in the usual distance of two vectors that just link, as eight directions show it.
UNIT = 2.5 * 2**0.5
# Random vectors that one cell of a table may hold on average, whatever their number.
CELL_ROWS = 100
# Measured with these settings on random vectors: each lattice block divides the cells by so many,
CELLS_PER_BLOCK = 300
# and of the pairs that just link, so many meet in a table of two blocks, and in one of a block more.
MEET_IN_TWO, MEET_IN_MORE = 0.74, 0.71
# Pairs that just link and meet in no table.
MISSED = 0.005
# Vectors of one cell that a task compares with each other.
TILE_ROWS = 2048


def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        pairs[row, [i, j]] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([pairs, halves[(halves < 0).sum(1) % 2 == 0]])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight coordinates."""

    def even_sum(x: np.ndarray) -> np.ndarray:
        whole = np.round(x)
        off = x - whole
        odd = np.flatnonzero(whole.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        whole[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return whole

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


class LatticeTables:
    """Random directions of several tables, and the cells that vectors visit in them."""

    def __init__(self, width: int, tables: int, blocks: int, neighbours: int, cell: float, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        size = max(width, 8 * blocks)
        self.directions = [np.linalg.qr(random.normal(size=(size, size)))[0][:width, : 8 * blocks] / cell for _ in range(tables)]
        self.shifts = random.random((tables, 8 * blocks))
        self.mixer = random.integers(1, 1 << 62, 8 * blocks)
        self.steps = np.kron(np.eye(blocks), e8_neighbours())
        self.neighbours = neighbours

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Cell numbers by row, table and visit; the first visit of a table is the vector's own cell."""
        out = np.empty((len(unit), len(self.directions), 1 + self.neighbours), np.int64)
        for table, (directions, shift) in enumerate(zip(self.directions, self.shifts)):
            at = unit @ directions + shift
            own = np.concatenate([nearest_e8(at[:, i : i + 8]) for i in range(0, at.shape[1], 8)], axis=1)
            out[:, table, 0] = (2 * own).astype(np.int64) @ self.mixer
            towards = (at - own) @ self.steps.T
            for visit in range(1, 1 + self.neighbours):
                step = towards.argmax(1)
                towards[np.arange(len(step)), step] = -np.inf
                out[:, table, visit] = (2 * (own + self.steps[step])).astype(np.int64) @ self.mixer
        return out


def lattice_for(rows: int, width: int, least_cosine: float, neighbours: int = NEIGHBOURS) -> LatticeTables:
    """Tables that find pairs equally well at any number and width of vectors.

    Wider vectors show less of their distance in eight directions, so their
    cells are smaller.  More vectors take more lattice blocks, so that cells
    stay small, and more tables, as fewer pairs then meet in each.
    """
    blocks = max(2, math.ceil(math.log(max(rows, 1) / CELL_ROWS, CELLS_PER_BLOCK)))
    tables = math.ceil(math.log(MISSED) / math.log(1 - MEET_IN_TWO * MEET_IN_MORE ** (blocks - 2)))
    distance = math.sqrt(2 * max(1 - least_cosine, 1e-4))
    return LatticeTables(width, tables, blocks, neighbours, UNIT * distance * math.sqrt(8 / max(width, 8 * blocks)))


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision from packed ones."""
    out = np.frombuffer(b"".join(vectors), np.float64 if len(vectors.iloc[0]) == 8 * width else np.float32)
    out = out.reshape(-1, width).astype(np.float64)
    # Scaling first keeps the squares of very large or small components finite.
    out = out / np.abs(out).max(1)[:, None]
    return out / np.sqrt((out * out).sum(1))[:, None]


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table and cell in which each pair is counted, out of all in which it meets."""
    in_b = (a[:, :, :1] == b).any(2)
    in_a = (b[:, :, :1] == a).any(2)
    table = (in_a | in_b).argmax(1)
    rows = np.arange(len(a))
    own_a, own_b = a[rows, table, 0], b[rows, table, 0]
    both = in_a[rows, table] & in_b[rows, table]
    return table, np.where(both, np.minimum(own_a, own_b), np.where(in_b[rows, table], own_a, own_b))


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = LEAST_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether that is the row itself).  Equal vectors
    always link.  Rows with a null label, and vectors that are null, empty,
    all zero or hold null or non-finite components, link with nothing; a
    shorter vector counts as filled up with zeros.  Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    )
    kind = "double" if "double" in dict(rows.dtypes)["vector"] else "float"
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("vector", lambda x: x != 0)
    )
    classes = materialise(
        rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    width, different = classes.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    width = width or 1
    lattice = lattice_for(different, width, least_cosine, neighbours)
    visits = 1 + neighbours
    dtype = np.float64 if kind == "double" else np.float32

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            packed = [np.pad(np.asarray(v, dtype), (0, width - len(v))).tobytes() for v in frame["vector"]]
            frame = frame.assign(vector=packed)
            cells = lattice.cells(_units(frame["vector"], width))
            yield frame.assign(cells=list(cells.reshape(len(frame), -1)), all_cells=[c.tobytes() for c in cells])

    schema = f"{classes.select('node', 'label', 'copies').schema.simpleString()[7:-1].replace(':', ' ')}, vector binary, cells array<long>, all_cells binary"
    placed = materialise(classes.select("node", "label", "copies", "vector").mapInPandas(hashed, schema), "lattice-cells")
    visited = placed.select("*", F.posexplode("cells").alias("visit", "cell")).select(
        "label",
        F.floor(F.col("visit") / visits).cast("int").alias("table"),
        "cell",
        (F.col("visit") % visits == 0).alias("home"),
        "node",
        "copies",
        "vector",
        "all_cells",
    )
    keys = ["label", "table", "cell"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, ends in whole_groups(frames, [*keys, "tile_a", "tile_b"]):
            if group.empty:
                continue
            unit = _units(group["vector"], width)
            cells = np.frombuffer(b"".join(group["all_cells"]), np.int64).reshape(len(group), -1, visits)
            home, copies, node = (group[c].to_numpy() for c in ("home", "copies", "node"))
            table, cell_, block = (group[c].to_numpy() for c in ("table", "cell", "block"))
            within = (group["tile_a"] == group["tile_b"]).to_numpy()
            links = np.zeros(len(group), np.int64)
            linked = LinkedRows(len(group))
            for a, b in pairs_in_groups(ends):
                may = (home[a] | home[b]) & (within[a] | (block[a] != block[b]))
                a, b = a[may], b[may]
                close = np.einsum("ij,ij->i", unit[a], unit[b]) >= least_cosine
                a, b = a[close], b[close]
                first_table, first_cell = _first_meeting(cells[a], cells[b])
                first = (first_table == table[a]) & (first_cell == cell_[a])
                a, b = a[first], b[first]
                links[a] += copies[b]
                links[b] += copies[a]
                linked.link(a, b)
            found = links > 0
            yield pd.DataFrame({"node": node[found], "links": links[found], "low": linked.smallest(node)[found]})

    links = materialise(
        in_tiles(visited, keys, "node", TILE_ROWS).mapInPandas(compare, "node long, links long, low long"), "vector-links"
    )
    members = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        classes.join(counts, "node", "left")
        .join(members, "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.when(usable, F.col("component")).otherwise(F.col("vec_id"))
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id",
        F.when(usable, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near copies among all ``embeddings`` of the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
