"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.batches import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Each link ``a, b`` with the smallest id linked to a, or a itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest.select("a", F.least("a", "low").alias("low")), "a")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b) that isn't the smallest of its component.

    Every id's larger neighbours are tied to its smallest neighbour, then every
    id's smaller neighbours are. Both keep components whole, and repeated they
    leave stars around the smallest ids. The number of rounds grows with the
    logarithm of the longest chain. Links with a null end are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.dropna(subset=["a", "b"]).where("a <> b")
    links = saved(links.select(high, low).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        links = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _lowest(links)
        tied = near.select("a", F.col("low").alias("b")).union(near.select("b", "low").where("b <> low"))
        links = saved(tied.distinct(), "links")
