"""Connected components of a link table, computed in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of `links(a, b)` can reach, as (node, root).

    Smallest nodes themselves have no row. Each round hangs larger neighbours, then smaller ones, onto
    a node's smallest neighbour; the number of rounds grows with the logarithm of
    the longest chain. All rounds are distributed joins on stored tables. A link to
    itself or a repeated link changes nothing; links with a null end are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(roots, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges = stored(small, "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links; equal after a round that changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
