"""Exact de-duplication that keeps the first row in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.session import materialize


def dedup_exact(df: DataFrame, cols: list[str], order: str, carry: list[str] | None = None) -> DataFrame:
    """Keep, of each set of rows equal on ``cols`` (null equal to null), the row with the smallest ``order``.

    Only rows whose hash occurs more than once can have copies; all others stay where
    they are. The former meet in one hash aggregate on the compared columns: partial
    aggregation collapses copies before the shuffle, so a set of copies holding a large
    share of the rows never reaches one task whole. ``carry`` columns travel with the kept
    row (``min_by`` on the order). ``dropDuplicates`` would keep an arbitrary row.
    """
    carry = list(carry or [])
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    repeated = materialize(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    single = hashed.join(repeated, "_hash", "left_anti").select(order, *carry, *cols)
    aggs = [F.min(order).alias(order)] + [F.min_by(c, F.col(order)).alias(c) for c in carry]
    several = hashed.join(repeated, "_hash", "left_semi")
    return single.union(several.groupBy(*cols).agg(*aggs).select(order, *carry, *cols))
