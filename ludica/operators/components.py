"""Connected components of a graph held as DataFrames, labelled by the smallest node of each component.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) turn every component into a star around its smallest node in O(log^2 n) rounds.
Each round is a pair of aggregations and a join over the edge list; no node's neighbourhood is
collected into one row, so a node with very many links (a prolific publisher) costs partial
aggregates, not a huge group. Rounds are cut from the growing lineage with reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.session import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats: (u, v)."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(adj: DataFrame) -> DataFrame:
    # Every neighbour larger than u is re-attached to the smallest node of u's closed neighbourhood.
    mins = adj.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = adj.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _undirected(moved)


def _small_star(adj: DataFrame) -> DataFrame:
    # u and every neighbour smaller than u are attached to the smallest of them.
    smaller = adj.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    attached = smaller.join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    # Edges to larger neighbours are kept from the larger side, where they count as smaller.
    return _undirected(attached.unionByName(own))


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of (u, v) edges are equal, with one join instead of two set differences."""
    left = a.select("u", "v", F.lit(True).alias("_a"))
    right = b.select("u", "v", F.lit(True).alias("_b"))
    only_one = left.join(right, ["u", "v"], "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull())
    return only_one.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `nodes` (column `node`), given `edges` (src, dst).

    component = the smallest node of the node's connected component; an isolated node is its own.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    adj = _undirected(edges).checkpoint()
    for _ in range(MAX_ROUNDS):
        large = _large_star(adj).checkpoint()
        small = _small_star(large).checkpoint()
        # Converged when a round leaves the edge set unchanged: no edge is on one side only.
        if _same_edges(adj, small):
            adj = small
            break
        adj = small
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node has exactly one smaller neighbour: its component's root.
    parent = adj.where(F.col("v") < F.col("u")).groupBy("u").agg(F.min("v").alias("component"))
    labelled = nodes.join(parent, nodes["node"] == parent["u"], "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
