"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.storage import materialise


def _to_roots(parent: DataFrame) -> DataFrame:
    """Let every node point to the end of its chain of parents, doubling the reach each time."""
    while True:
        above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parent = materialise(
            parent.join(above, "parent", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            ),
            "parents",
        )
        if not parent.where("moved").limit(1).count():
            return parent.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node after its smallest member.

    ``links`` has columns ``a`` and ``b`` (repeats and either order allowed).
    Returns ``node, component`` for each node that has a smaller member in
    its component; every other node is the smallest of its own.

    Each step lets a node follow its smallest neighbour if that is smaller,
    follows those chains to their ends and contracts the links to the ends.
    Every end but the last swallows a neighbour, so the nodes halve at least
    and the number of steps grows with the logarithm of the longest path.
    """
    links = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    found = None
    while links.limit(1).count():
        parent = _to_roots(links.groupBy("node").agg(F.min("low").alias("parent")))
        low = parent.select(F.col("node").alias("low"), F.col("parent").alias("low_parent"))
        ends = (
            links.join(parent, "node")
            .join(low, "low", "left")
            .select(F.col("parent").alias("a"), F.coalesce("low_parent", "low").alias("b"))
        )
        links = materialise(
            ends.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
            "links",
        )
        if found is None:
            found = parent
        else:
            above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            found = materialise(
                found.join(above, "parent", "left")
                .select("node", F.coalesce("above", "parent").alias("parent"))
                .unionByName(parent),
                "members",
            )
    if found is None:
        return links.select("node", F.col("low").alias("component"))
    return found.select("node", F.col("parent").alias("component"))
