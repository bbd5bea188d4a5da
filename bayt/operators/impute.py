"""Imputation operators: group modes, group medians, keyword inference and quantile labelling.

Each statistic is a distributed aggregate joined back on its group keys with a
null-safe join, so a null key forms a group of its own. The statistics tables
have one row per group and are written first: the join then knows their size, and
small ones are broadcast without a shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.operators.quantiles import exact_quantiles
from bayt.session import materialize


def group_mode(df: DataFrame, value: str, by: list[str], name: str = "mode") -> DataFrame:
    """Most frequent non-null ``value`` per ``by`` group; ties take the smallest value.

    Counting ``(group, value)`` pairs combines map-side, so a hot group is split
    across tasks; the pick per group is one more aggregate over the pair counts.
    With no ``by``, returns one row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("nc"), F.col(value).alias("v")))
    return counts.groupBy(*by).agg(best["v"].alias(name))


def fill_group_mode(df: DataFrame, value: str, by: list[str], default=None, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``value`` with its group's mode, else ``default``.

    ``stats_from`` gives the rows the modes are computed over (``df`` by default).
    """
    modes = group_mode(stats_from if stats_from is not None else df, value, by, "_mode")
    out = join_null_safe(df, materialize(modes), by, "left")
    filled = F.coalesce(F.col(value), F.col("_mode"))
    if default is not None:
        filled = F.coalesce(filled, F.lit(default))
    return out.withColumn(value, filled).drop("_mode")


def group_medians(df: DataFrame, values: list[str], by: list[str]) -> DataFrame:
    """Exact median of each column in ``values`` per ``by`` group, as columns ``<value>_median``.

    The columns are stacked into one ``(group, column, value)`` relation so a
    single exact-quantile job serves them all.
    """
    stacked = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(v).alias("c"), F.col(v).cast("double").alias("x")) for v in values])).alias("_s"),
    ).select(*by, F.col("_s.c").alias("_col"), F.col("_s.x").alias("_x"))
    q = exact_quantiles(stacked, "_x", [0.5], by=by + ["_col"])
    return q.groupBy(*by).agg(*[F.max(F.when(F.col("_col") == v, F.col("value"))).alias(f"{v}_median") for v in values])


def fill_group_typical(df: DataFrame, numbers: list[str], labels: list[str], by: list[str]) -> DataFrame:
    """Fill nulls of ``numbers`` with their group's median (exact, interpolated) and of ``labels`` with its mode.

    All statistics go into one table with a row per group, so ``df`` is joined once.
    """
    stats = group_medians(df, numbers, by).withColumnsRenamed({f"{c}_median": f"_{c}" for c in numbers})
    for c in labels:
        stats = stats.unionByName(group_mode(df, c, by, f"_{c}"), allowMissingColumns=True)
    columns = [*numbers, *labels]
    stats = stats.groupBy(*by).agg(*[F.max(f"_{c}").alias(f"_{c}") for c in columns])
    out = join_null_safe(df, materialize(stats), by, "left")
    for c in columns:
        own = F.col(c).cast("double") if c in numbers else F.col(c)
        out = out.withColumn(c, F.coalesce(own, F.col(f"_{c}")))
    return out.drop(*[f"_{c}" for c in columns])


def infer_from_keywords(value: Column, text: Column, keywords: list[str]) -> Column:
    """Keep ``value``; if null, take the first keyword in list order that ``lower(text)`` contains."""
    lowered = F.lower(text)
    guess = F.lit(None).cast("string")
    for kw in reversed(keywords):
        guess = F.when(lowered.contains(kw), F.lit(kw)).otherwise(guess)
    return F.coalesce(value, guess)
