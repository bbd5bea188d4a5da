"""Profiling reports of bronze and silver: nulls, duplicates, frequencies, summaries, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import attach_row, join_null_safe
from bayt.operators.quantiles import exact_quantiles
from bayt.plans.schema import LISTING_COLUMNS

DESCRIBED_COLUMNS = ["prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction", "prix_par_m2",
                     "age_estime"]


def null_profile(bronze: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and share per column, from one aggregate."""
    cols = cols or LISTING_COLUMNS
    one = bronze.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return one.select("_rows", F.explode(stack).alias("s")).select(
        "s.column_name", F.col("s.null_count").cast("long").alias("null_count"), F.col("_rows").cast("long").alias("rows"),
        F.try_divide(F.col("s.null_count").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
    )


def duplicate_count(bronze: DataFrame, cols: list[str] | None = None, id_col: str = "annonce_id") -> DataFrame:
    """Rows, compared columns, surplus identical rows and surplus repeated ids."""
    cols = cols or LISTING_COLUMNS
    rows = bronze.agg(F.count(F.lit(1)).alias("rows"), F.count(id_col).alias("_ids"), F.count_distinct(id_col).alias("_dids"))
    distinct_rows = bronze.groupBy(*cols).agg(F.lit(1).alias("_x")).agg(F.count(F.lit(1)).alias("_distinct"))
    one = attach_row(rows, distinct_rows)
    return one.select(
        F.col("rows").cast("long"), F.lit(len(cols)).cast("int").alias("columns"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
        (F.col("_ids") - F.col("_dids")).cast("long").alias("duplicate_ids"),
    )


def value_counts(silver: DataFrame, cols: list[str]) -> DataFrame:
    """Frequencies and shares per (column, value), nulls included, with a position per column."""
    stacked = silver.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")).select("s.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = silver.agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct value of a reviewed column: a window per column over these counts.
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return attach_row(counts, total).select(
        "column_name", "value", F.col("count").cast("long"),
        F.try_divide(F.col("count").cast("double"), F.col("_n").cast("double")).alias("share"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def describe(silver: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    cols = cols or DESCRIBED_COLUMNS
    stacked = silver.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")).select("s.*")
    basic = stacked.groupBy("column_name").agg(
        F.count("v").cast("long").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    q = exact_quantiles(stacked, "v", [0.25, 0.5, 0.75], by=["column_name"]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = silver.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(basic, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max",
    )


def distinct_cities(silver: DataFrame, bronze: DataFrame, canonical) -> DataFrame:
    """Sorted canonical cities of silver with the number of raw spellings that map to each."""
    cities = silver.select("ville").where(F.col("ville").isNotNull()).distinct()
    spellings = (
        bronze.select("ville").where(F.col("ville").isNotNull()).distinct()
        .select(canonical(F.col("ville")).alias("ville"))
        .groupBy("ville").agg(F.count(F.lit(1)).alias("spellings"))
    )
    # One row per canonical city: a single ordered window over a dimension-sized table.
    w = Window.partitionBy(F.lit(0)).orderBy("ville")
    return cities.join(spellings, "ville", "left").select(
        "ville", F.row_number().over(w).cast("int").alias("position"),
        F.coalesce("spellings", F.lit(0)).cast("long").alias("spellings"),
    )


def flag_counts(silver: DataFrame, as_of_year: int = 2026) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"),
        F.count_if(F.col("prix_par_m2_broken")).cast("long").alias("broken_ratios"),
        F.count_if(F.col("annee_construction") > as_of_year).cast("long").alias("future_years"),
        F.count_if(F.col("prix").isNotNull() & (F.col("surface") == 0)).cast("long").alias("undefined_ratios"),
        F.count_if(F.col("luxury")).cast("long").alias("luxury"),
    )


def inspect_range_breaks(silver: DataFrame, rules) -> DataFrame:
    """Rows breaking a range rule (one row per rule broken), plus rows at the smallest area."""
    parts = []
    for name, col, bad in rules:
        parts.append(silver.where(F.coalesce(bad(F.col(col)), F.lit(False))).select(
            "line_no", F.lit(name).alias("rule"), "annonce_id", F.col(col).cast("double").alias("value")))
    smallest = silver.agg(F.min("surface").alias("_min"))
    at_min = join_null_safe(silver.withColumnRenamed("surface", "_s"), smallest.withColumnRenamed("_min", "_s"), ["_s"], "left_semi")
    parts.append(at_min.select("line_no", F.lit("min surface").alias("rule"), "annonce_id", F.col("_s").cast("double").alias("value"))
                 .where(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(silver: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """The n rows with the smallest md5 of 'seed:line_no' (ties by line_no); the same for any partitioning.

    A top-n by a hash: each task keeps its own n best, and only those meet in the final merge.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_no").cast("string")))
    return silver.select("line_no", "annonce_id", "ville", "transaction", "prix", h.alias("_h")).orderBy("_h", "line_no").limit(n).drop("_h")
