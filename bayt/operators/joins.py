"""Join helpers: null-safe key joins and attaching one-row tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column.

    Grouping statistics treat a null key as a group of its own; joining them
    back needs ``<=>`` rather than ``=``. The right side's keys are renamed
    first, so the join never confuses two columns of the same lineage.
    """
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a scalar statistic, a pair of bounds) to every row.

    The one-row side is broadcast, so the large side is neither shuffled nor
    paired with anything but that single row.
    """
    return df.crossJoin(F.broadcast(one_row))


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner", share: int = 500) -> DataFrame:
    """Join ``rows`` to a ``table`` that has one row per key, where a few keys may hold most of the rows.

    A key with more than one ``share``-th of the rows is cut into parts, and each part meets
    its own copy of the key's one row. At most ``share`` keys can hold that many, which bounds
    the broadcast list of them. Null keys match each other. ``rows`` is read three times, so it
    should be a written table.
    """
    limit = rows.count() // share + 1
    heavy = rows.groupBy(*keys).agg(F.ceil(F.count("*") / limit).cast("int").alias("_parts")).where("_parts > 1")
    heavy = F.broadcast(heavy)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = join_null_safe(rows, heavy, keys, "left").withColumn("_part", F.pmod(F.monotonically_increasing_id(), parts).cast("int")).drop("_parts")
    copies = join_null_safe(table, heavy, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return join_null_safe(dealt, copies, [*keys, "_part"], how).drop("_part")
