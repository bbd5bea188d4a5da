"""Monthly trends under any grouping: volumes and prices against earlier months, quarters and years.

Facts are reduced to one row per group and day in a single pass. Everything else reads those:
each group gets every month from its first fact to its last, also months without facts, so
that earlier months are found by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe

VOLUME_TRENDS = ["volume_mom", "volume_ytd", "volume_qtd", "volume_prior_year", "volume_yoy", "volume_delta_yoy"]
PRICE_TRENDS = ["avg_price_ytd", "price_yoy", "price_moving_avg_3m"]
SEGMENT = ["ville", "type_bien", "transaction"]


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def every_month(totals: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """Add the months missing between the first and the last ``mi`` of each group's monthly ``totals``, with 0 in the columns ``names``.

    Returns the keys ``by``, year, month, ``mi`` and ``names``. Each month fills the gap up to the next one.
    """
    by = by or []
    following = F.lead("mi").over(Window.partitionBy(*by, F.lit(0)).orderBy("mi"))  # one row per group and month with facts
    filled = totals.withColumn("_next", following).withColumn(
        "_at", F.explode(F.sequence(F.col("mi"), F.coalesce(F.col("_next") - 1, F.col("mi")))))
    at, own = F.col("_at"), F.col("_at") == F.col("mi")
    return filled.select(
        *by, F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"), at.alias("mi"),
        *[F.when(own, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).alias(c) for c in names],
    )


def daily_totals(model: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Facts, priced facts and the sum of their prices per group and day."""
    return model.groupBy(*(by or []), "date_publication").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prix").alias("_s"), F.count("prix").alias("_c"))


def relative_change(now: Column, then: Column) -> Column:
    return F.try_divide((now - then).cast("double"), then.cast("double"))


def monthly_trends(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group of ``by`` and calendar month: listings, average price and all trend measures, from :func:`daily_totals`.

    Months before a group's first fact count 0 listings and have no price. The three-month
    average is the plain mean of daily average prices in the month and the two before it.
    """
    by = by or []
    d = F.col("date_publication")
    mi = month_index(F.year(d), F.month(d))
    per_month = daily.groupBy(*by, mi.alias("mi")).agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_c")])
    months = every_month(per_month, ["_n", "_s", "_c"], by)
    means = daily.where("_c > 0").select(*by, F.explode(F.sequence(mi, mi + 2)).alias("mi"), (F.col("_s") / F.col("_c")).alias("_mean"))
    moving = means.groupBy(*by, "mi").agg(F.avg("_mean").alias("price_moving_avg_3m"))
    months = join_null_safe(months, moving, [*by, "mi"], "left").withColumn("avg_price", F.try_divide(F.col("_s"), F.col("_c").cast("double")))

    along = Window.partitionBy(*by, F.lit(0)).orderBy("mi")
    quarter = F.floor((F.col("month") - 1) / 3)
    in_year, in_quarter = (
        Window.partitionBy(*by, "year", *part).orderBy("mi").rowsBetween(Window.unboundedPreceding, Window.currentRow) for part in ([], [quarter]))
    n, before, prior = F.col("_n"), F.coalesce(F.lag("_n", 1).over(along), F.lit(0)), F.coalesce(F.lag("_n", 12).over(along), F.lit(0))
    return months.select(
        *by, "year", "month", n.cast("long").alias("total_listings"), relative_change(n, before).alias("volume_mom"),
        F.sum("_n").over(in_year).cast("long").alias("volume_ytd"), F.sum("_n").over(in_quarter).cast("long").alias("volume_qtd"),
        prior.cast("long").alias("volume_prior_year"), relative_change(n, prior).alias("volume_yoy"), (n - prior).cast("long").alias("volume_delta_yoy"),
        "avg_price", F.try_divide(F.sum("_s").over(in_year), F.sum("_c").over(in_year).cast("double")).alias("avg_price_ytd"),
        relative_change(F.col("avg_price"), F.lag("avg_price", 12).over(along)).alias("price_yoy"), "price_moving_avg_3m")


def trend_cube(daily: DataFrame) -> DataFrame:
    """Monthly trends for every combination of city, type and transaction, totals included.

    A column that a segment doesn't fix is null. ``daily`` comes from :func:`daily_totals` by the
    three columns, none of which may be null; each row counts in the eight segments that hold it.
    """
    fixed = [[c for k, c in enumerate(SEGMENT) if mask >> k & 1] for mask in range(8)]
    segments = F.array(*[F.struct(*[(F.col(c) if c in held else F.lit(None).cast("string")).alias(c) for c in SEGMENT]) for held in fixed])
    spread = daily.select(F.explode(segments).alias("_g"), "date_publication", "_n", "_s", "_c")
    totals = spread.groupBy(*[F.col(f"_g.{c}").alias(c) for c in SEGMENT], "date_publication").agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_c")])
    return monthly_trends(totals, SEGMENT)


def monthly_anomalies(model: DataFrame) -> DataFrame:
    """Listings, anomalies and their share per month, with the changes against the same month a year earlier."""
    counts = model.groupBy(month_index(F.col("year"), F.col("month")).alias("mi")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("a"))
    months = every_month(counts, ["n", "a"]).withColumn("anomaly_rate", F.try_divide(F.col("a").cast("double"), F.col("n").cast("double")))
    along = Window.partitionBy(F.lit(0)).orderBy("mi")  # one row per month
    return months.select(
        "year", "month", F.col("n").cast("long").alias("total_listings"), F.col("a").cast("long").alias("anomaly_count"), "anomaly_rate",
        relative_change(F.col("a"), F.coalesce(F.lag("a", 12).over(along), F.lit(0))).alias("anomaly_count_yoy"),
        relative_change(F.col("anomaly_rate"), F.lag("anomaly_rate", 12).over(along)).alias("anomaly_rate_yoy"))
