"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import stage


def connected_components(links: DataFrame) -> DataFrame:
    """From ``a``, ``b`` to ``node``, ``root``: each linked node with the smallest node it reaches.

    Large-star and small-star steps (Kiveris et al., 2014) turn every component
    into a star around its smallest node. Both steps keep what is connected, and
    stop by themselves when nothing changes any more.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = stage(links, "links")
    before, now = None, _mark(links)
    while now != before:
        links = stage(_small_star(_large_star(links)), "links")
        before, now = now, _mark(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    pairs = F.array(
        F.struct(F.col("high").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
    )
    return links.join(least, "high").select(F.inline(pairs)).where("high <> low").distinct()
