"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import written

BROADCAST_LINKS = 500_000

def connected_components(links: DataFrame) -> DataFrame:
    """`links` (a, b) name the ends of undirected links by ids of any one orderable
    type. Returns node and component, the smallest node that it is linked to by any
    path, for every node of a link between two different ones. Null ends are ignored.

    Every round points each node's larger neighbours, then its smaller ones, at the
    smallest neighbour, so that a component shrinks to a star within a number of rounds
    that grows with the logarithm of its size. No node's neighbours are ever gathered
    in one place; each round is written to the shared checkpoint folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a is not null and b is not null and a > b").distinct(), "links")
    while not _only_stars(links):
        # A table of links bounds that of its nodes, so its count decides how these are joined.
        sent = F.broadcast if links.count() <= BROADCAST_LINKS else lambda df: df
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(sent(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(sent(least), "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = written(small.select("x.*").where("a > b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one link to a smaller node or only links to larger ones."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("x")).select("x.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 1 or up = 1 and n > 1").isEmpty()
