"""Exact and approximate quantiles that never hold a whole group in one buffer.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
and the final merge for a group runs in one task. With a hot group (one
transaction type can hold most rows) that does not survive real volumes. The
exact operator here works on counts instead:

1. a value histogram ``(group, value, count)``, built with map-side combining;
2. a coarse, monotone, log-scale bucket of each value. There are at most
   ``2 * 710 * K + 1`` buckets per group for any doubles, whatever the data size,
   so cumulative counts over buckets are cheap;
3. the bucket that holds each wanted rank (``floor`` and ``ceil`` of
   ``(n - 1) * q``). Only the histogram rows of those few buckets are ranked
   exactly, with a window over one bucket of one group;
4. linear interpolation between the two neighbouring ranks.

The result equals linear-interpolation quantiles (``quantile_cont``) exactly.

When a size check shows that every group has few distinct values (room
counts, build years, prices rounded to thousands), ``percentile`` over the
histogram with counts as frequencies gives the same values in fewer stages;
its buffer is then bounded by the checked number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.session import materialize

# Buckets per unit of log1p(|value|); bucket width is about 0.1% of the value.
BUCKETS_PER_LOG_UNIT = 1024
# Largest number of distinct values per group for the single-buffer path.
MAX_BUFFER_VALUES = 100_000


def _bucket(v: Column, k: int) -> Column:
    """A monotone non-decreasing coarsening of a double."""
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * F.lit(float(k))).cast("long")


def value_histogram(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``(by..., _v, _c)``: each distinct non-null value of a group with its row count."""
    v = F.col(value).cast("double")
    return (
        df.select(*by, v.alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    by: list[str] | None = None,
    buckets_per_log_unit: int = BUCKETS_PER_LOG_UNIT,
    max_buffer_values: int = MAX_BUFFER_VALUES,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``by`` group, ignoring nulls and NaN.

    Returns one row per (group, prob): ``by...``, ``prob`` (double), ``value``
    (double) and ``n`` (the group's non-null count). Null group keys form their
    own group. Groups without any value are absent. Quantiles interpolate
    linearly at position ``(n - 1) * q`` of the sorted values.

    The histogram is written once, so the input is read once. The distinct
    values per group are counted first. When no group has more
    than ``max_buffer_values`` of them, ``percentile`` over the (value, count)
    histogram is exact and its buffer holds at most that many entries.
    Otherwise the bucketed path runs, whose memory does not depend on the data.
    """
    by = list(by or [])
    hist = materialize(value_histogram(df, value, by))
    widest = hist.groupBy(*by).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).collect()[0][0]
    if widest is not None and widest <= max_buffer_values:
        agg = hist.groupBy(*by).agg(
            F.percentile("_v", [float(p) for p in probs], F.col("_c")).alias("_q"), F.sum("_c").alias("n")
        )
        pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("value"))
        return agg.select(*by, "n", F.explode(pairs).alias("_p")).select(
            *by, F.col("_p.prob").alias("prob"), F.col("_p.value").alias("value"), F.col("n").cast("long").alias("n")
        )
    return _bucketed_quantiles(hist, probs, by, buckets_per_log_unit)


def _bucketed_quantiles(hist: DataFrame, probs: list[float], by: list[str], buckets_per_log_unit: int) -> DataFrame:
    """Exact quantiles from a value histogram, ranking only the log-scale buckets that hold the wanted ranks."""
    hist = hist.withColumn("_b", _bucket(F.col("_v"), buckets_per_log_unit))
    buckets = hist.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    # The bucket table has a constant bound per group, so a window over one
    # group's buckets (or over all of them when there is no grouping) is small.
    w_group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w_cum = w_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_hi", F.sum("_bc").over(w_cum))
        .withColumn("_n", F.sum("_bc").over(w_group))
        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
    )
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    wanted = F.transform(
        prob_arr,
        lambda p: F.struct(
            p.alias("prob"),
            F.floor((F.col("_n") - 1) * p).cast("long").alias("r0"),
            F.ceil((F.col("_n") - 1) * p).cast("long").alias("r1"),
        ),
    )
    ranks = F.array_distinct(F.flatten(F.transform(wanted, lambda s: F.array(s["r0"], s["r1"]))))
    hit = buckets.select(
        *by, "_b", "_lo", F.explode(F.filter(ranks, lambda r: (r >= F.col("_lo")) & (r < F.col("_hi")))).alias("_r")
    )
    # Rank the histogram rows of the hit buckets only.
    hb = join_null_safe(hist, hit.select(*by, "_b", "_lo").distinct(), by + ["_b"])
    w_in = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hb = hb.withColumn("_vhi", F.col("_lo") + F.sum("_c").over(w_in)).withColumn("_vlo", F.col("_vhi") - F.col("_c"))
    at = (
        join_null_safe(hb.select(*by, "_b", "_v", "_vlo", "_vhi"), hit.select(*by, "_b", "_r"), by + ["_b"])
        .where((F.col("_r") >= F.col("_vlo")) & (F.col("_r") < F.col("_vhi")))
        .select(*by, "_r", "_v")
    )
    rank_map = at.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_m"))
    totals = buckets.groupBy(*by).agg(F.max("_n").alias("_n"))
    per_group = join_null_safe(totals, rank_map, by)
    out = per_group.select(*by, "_n", F.explode(wanted).alias("_w"), "_m")
    lo = F.element_at(F.col("_m"), F.col("_w.r0"))
    hi = F.element_at(F.col("_m"), F.col("_w.r1"))
    at = (F.col("_n") - 1) * F.col("_w.prob")
    # Weighted as ``percentile`` does, so that both ways give the same double to the last digit.
    val = F.when((F.col("_w.r0") == F.col("_w.r1")) | (lo == hi), lo).otherwise((F.col("_w.r1") - at) * lo + (at - F.col("_w.r0")) * hi)
    return out.select(*by, F.col("_w.prob").alias("prob"), val.alias("value"), F.col("_n").cast("long").alias("n"))


def approx_quantiles(
    df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles with ``percentile_approx``; rank error about 1/accuracy of n.

    Same output shape as :func:`exact_quantiles`. Opt-in only: flags and bands
    built on approximate edges can differ from the exact ones.
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    agg = (
        df.select(*by, v.alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*by)
        .agg(
            F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("value"))
    return agg.select(*by, "n", F.explode(pairs).alias("_p")).select(
        *by, F.col("_p.prob").alias("prob"), F.col("_p.value").alias("value"), "n"
    )


def stack_values(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Stack several value columns into ``(stat_group, value)`` rows, one per spec and input row.

    ``specs`` maps a group name to the Column giving the value for that group
    (null where the row does not belong). One quantile job then serves all
    groups with a single scan.
    """
    arr = F.array(*[F.struct(F.lit(name).alias("g"), col.cast("double").alias("v")) for name, col in specs.items()])
    return df.select(F.explode(arr).alias("_s")).select(F.col("_s.g").alias("stat_group"), F.col("_s.v").alias("value"))


def collect_stats(q: DataFrame, group_col: str = "stat_group") -> dict[tuple[str, float], tuple[float | None, int]]:
    """Bring a small, bounded table of statistics to the driver: ``{(group, prob): (value, n)}``.

    The table has one row per named statistic, so its size does not grow with the data.
    """
    return {(r[group_col], float(r["prob"])): (r["value"], int(r["n"])) for r in q.collect()}
