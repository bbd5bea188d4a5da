"""Ranks inside groups of any size, by a uniformly spread 64-bit order, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe

#: Rows that one task ranks, about, once a table is large.
SLICE_ROWS = 100_000


def rank_within(df: DataFrame, keys: list[str], order: str, ties: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's 0-based ``rank`` in its group of ``keys`` and the group's row count ``total``.

    ``order`` holds hashes or other evenly spread longs, so its leading bits cut every
    group, however large, into slices of like size. Slices are ranked apart and shifted by
    the counts of earlier slices. ``ties`` must tell apart all rows that differ. ``df`` is
    read twice, so it should be a written table.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(1, df.count()) / SLICE_ROWS))))
    df = df.withColumn("_slice", F.shiftright(order, 64 - bits))
    every = Window.partitionBy(*[F.col(k) for k in keys], F.lit(0))
    before = every.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = df.groupBy(*keys, "_slice").agg(F.count("*").alias("_n")).select(
        *keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(every).alias(total))
    inside = Window.partitionBy(*keys, "_slice").orderBy(order, *ties)
    out = join_null_safe(df.withColumn("_inside", F.row_number().over(inside)), slices, [*keys, "_slice"])
    return out.withColumn(rank, F.col("_before") + F.col("_inside") - 1).drop("_slice", "_inside", "_before")
