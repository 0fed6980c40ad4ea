"""Connected components of a large undirected graph, as DataFrame rounds.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is a pair of grouped aggregates and joins over the edge list; it converges
in O(log^2 n) rounds, after which every node points at the smallest node of
its component. Edges and each node's smallest neighbour are written to scratch
tables: that cuts the growing lineage, and it lets adaptive execution split a
node with very many edges in the joins, which it does not do for a side that
is still a grouped aggregate on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (src > dst), without self-loops or repeats."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("m"))
    smallest = stored(smallest.select("src", F.least("src", "m").alias("m")), "smallest")
    out = both.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return _canonical(out.select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are canonical: dst < src, so dst is the smaller neighbour of src.
    smallest = stored(edges.groupBy("src").agg(F.min("dst").alias("m")), "smallest")
    out = edges.join(smallest, "src")
    to_min = out.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = smallest.select("src", F.col("m").alias("dst"))
    return _canonical(to_min.unionByName(self_to_min))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one edge to a smaller node, and that node has none.

    Canonical edges of such a graph are disjoint stars around their smallest
    node, so the components are found. One aggregate over the edges checks it.
    """
    out_deg = edges.select(F.col("src").alias("node"), F.lit(1).alias("out_edges"), F.lit(0).alias("in_edges"))
    in_deg = edges.select(F.col("dst").alias("node"), F.lit(0).alias("out_edges"), F.lit(1).alias("in_edges"))
    degrees = out_deg.unionByName(in_deg).groupBy("node").agg(
        F.sum("out_edges").alias("o"), F.sum("in_edges").alias("i"))
    return degrees.where((F.col("o") > 1) | ((F.col("o") > 0) & (F.col("i") > 0))).limit(1).count() == 0


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id.

    ``edges`` has columns src and dst of one comparable type. Rounds stop as
    soon as the edges form disjoint stars around their smallest node. A round
    that changes nothing before that is an error and raises.
    """
    current = stored(_canonical(edges), "edges")
    before = None
    while not _is_star_forest(current):
        now = _fingerprint(current)
        if now == before:
            raise RuntimeError("connected components stopped changing before they were found")
        before = now
        current = stored(_small_star(stored(_large_star(current), "edges")), "edges")
    # Every edge now points a node at its component's smallest node.
    roots = current.select("dst").distinct().select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots)
