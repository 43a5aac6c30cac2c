"""Connected components of large graphs with DataFrames.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
converges in O(log^2 n) rounds. Every round is a few grouped minimums and
joins over the edge list; each round's edges are checkpointed to the
session's shared checkpoint folder, so lineage stays short and a lost
executor only recomputes one round. Nodes are compared by their natural
order, and every node ends up labelled with the least node of its component.

Groups of items that share a key should be linked through one hub node per
key (item - key edges) rather than by emitting all pairs within the group,
which keeps the edge list linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import shared_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the least node of u's neighbourhood."""
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("mn")).select("u", F.least("u", "mn").alias("m"))
    return sym.join(m, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    lower = _symmetric(edges).where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(m, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(m.select(F.col("u").alias("src"), F.col("m").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of
    the same type (undirected; self-loops and repeats are ignored). Returns
    (node, cluster) with one row per distinct node.
    """
    spark = nodes.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/graph")
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    e_n = e.count()
    changed = True
    while changed:
        after = _small_star(_large_star(e)).checkpoint()
        after_n = after.count()
        # Both are distinct edge sets: a different size proves a change; equal
        # sizes and no new edge mean none.
        changed = after_n != e_n or after.exceptAll(e).limit(1).count() > 0
        e, e_n = after, after_n
    # At convergence every component is a star around its least node.
    best = _symmetric(e).groupBy("u").agg(F.min("v").alias("mn"))
    distinct_nodes = nodes.select("node").distinct()
    labelled = distinct_nodes.join(best, distinct_nodes["node"] == best["u"], "left")
    return labelled.select("node", F.least(F.col("node"), F.coalesce(F.col("mn"), F.col("node"))).alias("cluster"))
