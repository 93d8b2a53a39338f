"""Distributed union-find over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (long columns ``a``, ``b``) the smallest node it is linked to.

    Nodes are ranked by a hash.  Each round points every node at the lowest
    ranked of itself and its neighbours and replaces both ends of every edge by
    what they point at.  The image of a connected graph is connected and its
    highest ranked node goes, so each component shrinks to one node: a star in
    two rounds, and a chain in few, since a hash leaves no long runs of falling
    ranks, in whatever order the chain's numbers are.  Neighbour minima combine
    before the shuffle; no component is gathered anywhere.  Returns ``node``,
    ``component``; nodes without an edge to another node are absent, and an
    empty input gives an empty result.
    """
    rank = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(*ends).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("near"))))
                            .alias("e")).select("e.*")
        moves = stored(both.groupBy("node").agg(F.min(rank("near")).alias("to"))
                       .select("node", F.least(rank("node"), "to")["node"].alias("to")), "moves")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            labels = stored(labels.join(moves.withColumnRenamed("node", "component"), "component", "left")
                            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        edges = stored(edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                       .join(moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                       .where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), "edges")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
