"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Ties each node's neighbours ``b`` to the smallest of them, or to the node ``a`` itself if that is smaller."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` but the roots.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Rounds of
    large-star and small-star steps (Kiveris et al., 2014) turn the links into
    stars; there are never more links than nodes and links at the start, and a
    node with very many neighbours is dealt out like any other join key.
    """
    stars, before = stored(_pairs(links), "links"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_smallest(_pairs(large))
        joined = small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = small.select("a", F.col("least").alias("b"))
        stars = stored(_pairs(joined.unionByName(own)), "links")
