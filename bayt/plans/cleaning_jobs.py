"""Cleaning jobs over a folder of raw tables: one function per published result.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds
``listings_raw.parquet``, and returns a DataFrame. The stage jobs show one
step of the silver cleaning on its own; ``clean_listings_job`` runs them all.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.functions.text import canonical_city
from bayt.operators.joins import attach_row
from bayt.operators.quantiles import approx_quantiles, exact_quantiles, stack_values
from bayt.plans.listings import (
    CleaningConfig,
    coerce_types,
    dedup_rows,
    fill_dates,
    fill_with_global_mode,
    impute_districts,
    in_domain,
    label_transactions,
    prepare_base,
    transaction_stats,
    typed_rows,
)
from bayt.sources.bronze import bronze_listings
from bayt.session import materialize
from bayt.sources.tables import publish_run

log = logging.getLogger(__name__)


def read_listings_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/listings_raw.parquet")


def bronze_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_listings(read_listings_raw(spark, source_dir))


def dedup_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows without exact copies, keeping the first in file order."""
    bronze = bronze_rows(spark, source_dir)
    kept = materialize(dedup_rows(bronze))
    log.info("exact duplicates removed: %d", bronze.count() - kept.count())
    return kept


def coerce_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed dates and numbers of the de-duplicated rows; bad text becomes null."""
    return coerce_types(dedup_rows(bronze_rows(spark, source_dir)))


def fill_dates_ordered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publication dates filled from the previous row in file order."""
    cfg = CleaningConfig()
    typed = typed_rows(dedup_rows(bronze_rows(spark, source_dir)), cfg)
    return fill_dates(typed, cfg).select("line_no", "date_publication")


def canonicalize_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw city spelling with its canonical city."""
    raw = bronze_rows(spark, source_dir).select(F.col("ville").alias("raw_ville")).where(F.col("raw_ville").isNotNull())
    return raw.distinct().select("raw_ville", canonical_city("raw_ville").alias("ville"))


def impute_district_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts filled with the most frequent district of the listing's city."""
    cfg = CleaningConfig()
    typed = typed_rows(dedup_rows(bronze_rows(spark, source_dir)), cfg)
    return impute_districts(typed, cfg).select("line_no", "quartier")


def infer_property_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised property types, missing ones inferred from title keywords."""
    cfg = CleaningConfig()
    return typed_rows(dedup_rows(bronze_rows(spark, source_dir)), cfg).select("line_no", "type_bien")


def _prices(spark: SparkSession, source_dir: str, cfg: CleaningConfig) -> DataFrame:
    """Line number, transaction and price of the de-duplicated rows, written once for the passes that follow."""
    return materialize(typed_rows(dedup_rows(bronze_rows(spark, source_dir)), cfg).select("line_no", "transaction", "prix"))


def _labelled(spark: SparkSession, source_dir: str, cfg: CleaningConfig) -> DataFrame:
    typed = _prices(spark, source_dir, cfg)
    return label_transactions(typed, cfg, transaction_stats(typed, cfg))


def impute_transaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions normalised and imputed; rows neither sale nor rental are dropped."""
    cfg = CleaningConfig()
    labelled = _labelled(spark, source_dir, cfg)
    kept = labelled.where(in_domain(cfg)).select("line_no", "transaction")
    log.info("rows dropped by transaction: %d", labelled.count() - kept.count())
    return kept


def impute_global_mode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fallback variant: undecided transactions take the overall most frequent label."""
    cfg = CleaningConfig()
    labelled = fill_with_global_mode(_labelled(spark, source_dir, cfg))
    return labelled.where(in_domain(cfg)).select("line_no", "transaction")


def label_by_global_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploratory relabelling of every row from pooled price quantiles (P40 rental, P60 sale)."""
    cfg = CleaningConfig()
    typed = _prices(spark, source_dir, cfg)
    q = {float(r["prob"]): r["value"] for r in exact_quantiles(typed, "prix", [0.4, 0.6]).collect()}
    lo, hi = q.get(0.4), q.get(0.6)
    p = F.col("prix")
    label = F.lit(None).cast("string")
    if lo is not None:
        label = F.when(p <= F.lit(lo), F.lit(cfg.rental_label)).when(p >= F.lit(hi), F.lit(cfg.sale_label))
    labelled = typed.select("line_no", label.alias("transaction"))
    counts = labelled.agg(
        F.count_if(F.col("transaction") == cfg.rental_label).alias("r"),
        F.count_if(F.col("transaction") == cfg.sale_label).alias("s"),
    )
    fallback = F.when(F.col("s") > F.col("r"), F.lit(cfg.sale_label)).otherwise(F.lit(cfg.rental_label))
    return attach_row(labelled, counts.select(fallback.alias("_fb"))).select(
        "line_no", F.coalesce(F.col("transaction"), F.col("_fb")).alias("transaction")
    )


def transaction_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dropped for their transaction, with the reason (undecided or out_of_domain), written to quarantine."""
    res = prepare_base(bronze_rows(spark, source_dir))
    return publish_run(spark, "quarantine", {"transaction_rejects": res.rejects}).read(spark, "transaction_rejects")


def impute_rooms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bedrooms, bathrooms and floor filled with (city, type) medians, truncated to integers."""
    res = prepare_base(bronze_rows(spark, source_dir))
    return res.base.select("line_no", "nb_chambres", "nb_salles_bain", "etage")


def impute_year_built_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year built filled with the (city, type) mode."""
    res = prepare_base(bronze_rows(spark, source_dir))
    return res.base.select("line_no", "annee_construction")


def _price_stat_rows(res, approx: bool) -> DataFrame:
    """The named price statistics as rows of (stat, value, rows)."""
    spark = res.base.sparkSession
    cfg = CleaningConfig()
    t = F.col("transaction")
    typed_specs = {
        "rental_p60": (F.when(t == cfg.rental_label, F.col("prix")), cfg.rental_quantile),
        "sale_p40": (F.when(t == cfg.sale_label, F.col("prix")), cfg.sale_quantile),
    }
    base_specs = {
        "q1_vente": (F.when(t == cfg.sale_label, F.col("prix")), 0.25),
        "q3_vente": (F.when(t == cfg.sale_label, F.col("prix")), 0.75),
        "q1_location": (F.when(t == cfg.rental_label, F.col("prix")), 0.25),
        "q3_location": (F.when(t == cfg.rental_label, F.col("prix")), 0.75),
        "p99": (F.col("prix"), cfg.luxury_quantile),
        "q1": (F.col("prix"), 0.25),
        "q2": (F.col("prix"), 0.5),
        "q3": (F.col("prix"), 0.75),
        "max": (F.col("prix"), 1.0),
    }
    quant = approx_quantiles if approx else exact_quantiles
    parts = []
    for src, specs in ((res.typed, typed_specs), (res.base, base_specs)):
        stacked = stack_values(src, {k: c for k, (c, _) in specs.items()})
        probs = sorted({p for _, p in specs.values()} | {1.0})
        q = quant(stacked, "value", probs, by=["stat_group"])
        want = spark.createDataFrame([(k, float(p)) for k, (_, p) in specs.items()], "stat string, prob double")
        counts = stacked.groupBy("stat_group").agg(F.count("value").alias("rows"))
        names = want.join(counts, want["stat"] == counts["stat_group"], "left").select("stat", "prob", "rows")
        vals = q.select(F.col("stat_group").alias("stat"), "prob", "value")
        if approx:
            # The maximum is exact in the approximate report too.
            exact_max = stacked.groupBy("stat_group").agg(F.max("value").alias("_mx"))
            vals = vals.join(exact_max, vals["stat"] == exact_max["stat_group"], "left").select(
                "stat", "prob", F.when(F.col("prob") == 1.0, F.col("_mx")).otherwise(F.col("value")).alias("value")
            )
        parts.append(
            names.join(vals, ["stat", "prob"], "left").select(
                "stat", "value", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
            )
        )
    return parts[0].unionByName(parts[1])


def price_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact price statistics the cleaning uses, one row per statistic."""
    return _price_stat_rows(prepare_base(bronze_rows(spark, source_dir)), approx=False)


def price_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same statistics from ``percentile_approx``, for very large inputs (opt-in)."""
    return _price_stat_rows(prepare_base(bronze_rows(spark, source_dir)), approx=True)
