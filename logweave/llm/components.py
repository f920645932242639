"""Connected components of a graph given as links, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the component's smallest node.

    Links are rewired in turns, every node's larger neighbours to its smallest
    neighbour and then its smaller ones, until each component is a star.  The
    number of links never grows, a hub is only ever the small side of a join,
    and the number of turns follows the logarithm of the longest chain.
    Links with a null end or from a node to itself are ignored.
    """
    def star(pairs: DataFrame) -> DataFrame:
        return pairs.where("a > b").select("a", "b").distinct()

    edges = saved(star(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                  "links")
    state = _signature(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that a node with very many neighbours can be split when they are joined.
        lowest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest-neighbours")
        large = star(both.where("b > a").join(lowest, "a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("link")).select("link.*"))
        edges = saved(star(small), "links")
        before, state = state, _signature(edges)
        if state == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
                             .distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
