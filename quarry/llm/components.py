"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` of every node in ``edges`` (``a``, ``b``): the smallest id it reaches.

    Alternating large-star and small-star rounds: each round hangs a node's neighbours on the
    smallest of them, until every component is a star. A round keeps at most as many edges as
    it was given, a node with very many neighbours is only ever aggregated or joined, and each
    round's edges are written to ``folder``.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen, turn = stored(links, folder, "links-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if tuple(state) == seen or not state[0]:
            break
        seen, turn = tuple(state), turn + 1
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a != b").distinct(), folder, f"links-{turn}")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
