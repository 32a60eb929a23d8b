"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    `links` has two long columns. Returns `node` and `root` for nodes that have a link, roots
    excluded. Every step hangs the larger neighbours of a node on its smallest one, then its
    smaller neighbours, until only stars are left; the number of steps grows with the logarithm
    of a component's size. Each step's links are checkpointed, so no executor holds the only
    copy. Links to self, repeated links and links with a null are ignored.
    """
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"), F.col(a).isNotNull().alias("__a"), F.col(b).isNotNull().alias("__b"))
        .where("__a AND __b AND node != root")
        .select("node", "root")
        .distinct()
        .checkpoint()
    )
    seen = None
    while (now := _summary(stars)) != seen:
        seen = now
        both = stars.union(stars.select("root", "node"))
        stars = _hang(both, F.col("root") > F.col("node")).checkpoint()
        stars = _hang(stars, F.lit(True)).checkpoint()
    return stars


def _hang(links: DataFrame, chosen) -> DataFrame:
    """Link the chosen `root` neighbours of each node, and the node itself, to the smallest of them all."""
    least = links.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    around = links.where(chosen).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return around.union(own).where("node != root").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
