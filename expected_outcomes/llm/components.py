"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import discard, materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest node it knows, then does the same among its
    smaller neighbours. Both are aggregations followed by a join of written
    tables, so a node with very many links is combined before the shuffle and
    its join partition can be split. The number of rounds grows with the
    logarithm of the longest chain.
    """
    now = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = materialize(both.groupBy("a").agg(F.min("b").alias("m"))
                              .select("a", F.least("a", "m").alias("m")), "nearest")
        larger = materialize(both.join(nearest, "a").where("b > a")
                             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "larger")
        smallest = materialize(larger.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        after = materialize(larger.join(smallest, "a").where("b <> m")
                            .select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        discard(now, nearest, larger, smallest)
        now, before, state = after, state, _state(after)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
