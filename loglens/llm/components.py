"""Connected components of a large undirected graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round joins every node to the smallest node of its neighbourhood, first
    on the side of its larger neighbours, then on that of its smaller ones, until
    each component is a star around its smallest node. Rounds grow with the
    logarithm of the component size. Neighbourhoods are only ever reduced to
    their minimum, which Spark combines before the shuffle, so a node with very
    many links needs no memory for them. Links that are null on one side are
    ignored, repeated links do no harm.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        edges = _attach_smaller(_attach_larger(edges)).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(centres)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return tuple(row)


def _attach_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _attach_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
