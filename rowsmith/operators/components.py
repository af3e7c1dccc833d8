"""Connected components of an undirected graph as iterated DataFrame joins.

Alternating stars (Kiveris et al., "Connected Components in MapReduce and
Beyond"): each round links every vertex's larger neighbours to its smallest
neighbour, then every vertex's smaller neighbours likewise. The edges shrink to
one star per component, centred on its smallest id, in a number of rounds that
grows with the logarithm of the graph. Rounds end when the edges no longer
change. Each round is written to the shared folder, so a lost executor repeats
one round at most; the driver sees one row per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import stored


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of distinct edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _star(edges: DataFrame) -> DataFrame:
    """Each row ``(u, v, low)``: an edge and the smallest neighbour of ``u``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def component_stars(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex that is not the smallest of its
    component. ``edges``: (src, dst), read as undirected; loops and edges with a
    NULL end count for nothing."""
    edges = stored(
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where("u IS NOT NULL AND v IS NOT NULL AND u != v")
        .distinct(),
        "edges",
    )
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")
        ).distinct()
        star = _star(large)
        edges = stored(
            star.select(F.explode(F.array(
                F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
            )).alias("e")).select("e.u", "e.v").where("u != v").distinct(),
            "edges",
        )
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex ``id`` with ``component``, the smallest id of its
    component (ids compare with their own type's order).
    ``vertices``: (id); ``edges``: (src, dst), read as undirected."""
    return vertices.select("id").distinct().join(component_stars(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
