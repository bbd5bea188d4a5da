"""Two silver runs side by side: has the data changed more between loads than it should?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.operators.quantiles import exact_quantiles
from bayt.plans.layers import silver_for
from bayt.plans.schema import SILVER_COLUMNS
from bayt.sources.tables import read_published
from bayt.streaming.jobs import refresh_from_updates_job, updates_fingerprint

QUARTILES = {"prix_p25": 0.25, "prix_p50": 0.5, "prix_p75": 0.75}


def silver_metrics(silver: DataFrame) -> DataFrame:
    """Row count, null share per column, anomaly rate and exact price quartiles, as (metric, value) rows."""
    n = F.count(F.lit(1)).cast("double")
    values = {"rows": n, "anomaly_rate": F.try_divide(F.count_if("is_anomaly").cast("double"), n)}
    values |= {f"null_share.{c}": F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n) for c in SILVER_COLUMNS if c != "line_no"}
    counted = silver.agg(F.array(*[F.struct(F.lit(name).alias("metric"), v.alias("value")) for name, v in values.items()]).alias("m"))
    prices = exact_quantiles(silver, "prix", list(QUARTILES.values()))
    name = F.element_at(F.create_map(*[F.lit(x) for metric, q in QUARTILES.items() for x in (q, metric)]), F.col("prob"))
    every = silver.sparkSession.createDataFrame([(m,) for m in QUARTILES], "metric string").join(prices.select(name.alias("metric"), "value"), "metric", "left")
    return counted.select(F.explode("m").alias("m")).select("m.*").unionByName(every)


def silver_drift(baseline: DataFrame, current: DataFrame, share_moved: float = 0.02, value_moved: float = 0.1) -> DataFrame:
    """Each metric in both runs, its change, and whether it drifted.

    Shares and rates drift when they move by more than ``share_moved``, counts and prices when
    they move by more than ``value_moved`` of the larger of both values, and any metric when
    only one run has it.
    """
    both = silver_metrics(baseline).withColumnRenamed("value", "baseline").join(silver_metrics(current).withColumnRenamed("value", "current"), "metric")
    change, larger = F.abs("change"), F.greatest(F.abs("baseline"), F.abs("current"))
    is_share = F.col("metric").startswith("null_share.") | (F.col("metric") == "anomaly_rate")
    one_only = F.col("baseline").isNull() != F.col("current").isNull()
    drifted = F.when(is_share, change > share_moved).otherwise(change > value_moved * larger)
    return both.withColumn("change", F.col("current") - F.col("baseline")).withColumn("drifted", one_only | F.coalesce(drifted, F.lit(False)))


def silver_drift_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver of the raw listings against silver after all delivered changes."""
    source = updates_fingerprint(spark, source_dir)
    try:
        current = read_published(spark, "silver", "annonces_clean", source=source)
    except FileNotFoundError:
        refresh_from_updates_job(spark, source_dir)
        current = read_published(spark, "silver", "annonces_clean", source=source)
    return silver_drift(silver_for(spark, source_dir), current)
