"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Each round is a
    pre-aggregated minimum and a join, written to the shared folder, so a node with very
    many neighbours is never gathered anywhere. Roots themselves are not listed.
    """
    x, y = F.col(a), F.col(b)
    now = materialize(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct())
    state = None
    while True:
        here = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if here == state or not here[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = here
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
        large = _meet(both, low, 2 * here[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = _meet(large, least, 2 * here[0]).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        now = materialize(small.distinct())


def _meet(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Give every link the ``m`` of its ``u``. A node with over a 500th of all links is dealt to several tasks.

    ``least`` has one row per node with its number of links ``n``, so at most 500 nodes are heavy.
    """
    parts = F.ceil(F.col("n") / F.lit(total // 500 + 1)).cast("int")
    heavy = F.broadcast(least.select("u", parts.alias("parts")).where("parts > 1"))
    dealt = links.join(heavy, "u", "left").withColumn("part", F.pmod(F.xxhash64("v"), F.coalesce("parts", F.lit(1))).cast("int"))
    return dealt.drop("parts").join(least.select("u", "m", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), ["u", "part"])
