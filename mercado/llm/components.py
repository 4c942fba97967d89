"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.common import stored


def _attach(links: DataFrame, key: str, other: str) -> DataFrame:
    """Replace each link's ``key`` by the smallest node among it and its ``other`` ends."""
    least = links.groupBy(key).agg(F.min(other).alias("least"))
    return links.join(least, key).withColumn("least", F.least("least", key))


def _round(links: DataFrame) -> DataFrame:
    """Hang larger neighbours, then smaller ones, on the smallest node in sight."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _attach(both, "a", "b").where("b > a").select(F.col("b").alias("a"),
                                                          F.col("least").alias("b")).distinct()
    smaller = _attach(larger, "a", "b")
    ends = F.explode(F.array("a", "b")).alias("a")
    return smaller.select(ends, F.col("least").alias("b")).where("a > b").distinct()


def _is_flat(links: DataFrame) -> bool:
    """Whether every node hangs directly on one root."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    return (ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
            .where("up > 1 or (up > 0 and down > 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any order, repeats
    and self-links allowed. Returns ``node`` and ``root``, the roots included; nodes
    without a link are absent. Alternates hanging larger and smaller neighbours on the
    smallest node in sight, which needs about log(n) rounds even for long chains. Each
    round is stored, aggregates before it joins, and never gathers a node's neighbours.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_flat(links):
        links = stored(_round(links), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
