"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.joins import join_large_sides
from chartwright.sources.scratch import stored

JUMPS = 3   # how often a round follows parents; long chains shrink by 2**JUMPS in it


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node of an edge; the component is its smallest node.

    Each round sends every node to its smallest neighbour, follows these
    parents a few steps, and goes on with the edges between different parents.
    All state stays in tables in the shared folder.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    left = stored(tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "edges")
    found: DataFrame | None = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("up"))
        parents = stored(parents, "parents")
        for _ in range(JUMPS):
            above = parents.select(F.col("node").alias("up"), F.col("up").alias("top"))
            parents = join_large_sides(parents, above, "up").select("node", F.col("top").alias("up"))
        parents = stored(parents, "parents")
        if found is None:
            found = parents.select("node", F.col("up").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), "up")
            found = stored(join_large_sides(found, step, "component", "left").select("node", F.coalesce("up", "component").alias("component")), "components")
        ends = join_large_sides(left, parents.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
        ends = join_large_sides(ends, parents.select(F.col("node").alias("b"), F.col("up").alias("y")), "b")
        left = stored(tidy(ends.select(F.col("x").alias("a"), F.col("y").alias("b"))), "edges")
    return left.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found
