"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex of ``edges`` (a, b).

    Returns (vertex, component), one row per vertex that has an edge. Each
    round joins every vertex to the neighbour (or itself) with the smallest
    hash under that round's seed and keeps only edges between the joined
    vertices, so a graph of any shape shrinks by a constant share a round and
    a star takes one or two. A vertex with very many edges is never gathered:
    rounds use minimum aggregates and joins alone. Loops are ignored; an empty
    table of edges gives an empty result.
    """
    left = materialize(edges.where("a <> b").select("a", "b").distinct(), "edges")
    joined = []
    while not left.isEmpty():
        seed = F.lit(len(joined))
        ways = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda vertex: F.struct(F.xxhash64(seed, vertex).alias("h"), F.col(vertex).alias("to"))
        step = materialize(ways.groupBy(F.col("a").alias("vertex")).agg(F.min(order("b")).alias("best"))
                           .select("vertex", F.least("best", order("vertex"))["to"].alias("to")), "joined")
        joined.append(step)
        ends = [step.select(F.col("vertex").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab"]
        left = materialize(left.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
                           .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                           .distinct(), "edges")
    if not joined:
        return left.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("vertex").alias("to"), F.col("to").alias("root"))
        roots = joined.pop().join(later, "to", "left").select("vertex", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "to").select("vertex", "component")
