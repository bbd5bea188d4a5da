"""Silver-layer jobs over a folder of raw tables: the flags, features and bands of each listing.

Each reads the published silver table built from the same listings (building
it when none exists) and returns the columns of one cleaning stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.operators.quantiles import exact_quantiles
from bayt.plans.layers import silver_for
from bayt.plans.listings import CleaningConfig

log = logging.getLogger(__name__)


def silver_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_for(spark, source_dir)


def flag_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """IQR outlier flags: price per transaction, area and rooms globally."""
    return silver_rows(spark, source_dir).select(
        "line_no", "prix_outlier", "surface_outlier", "nb_chambres_outlier", "nb_salles_bain_outlier", "etage_outlier"
    )


def flag_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule flags: impossible rooms for the area, luxury, low price, small area."""
    return silver_rows(spark, source_dir).select(
        "line_no", "logic_anomaly", "luxury", "suspicious_price", "suspicious_surface"
    )


def flag_anomaly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit price, broken-ratio flag and overall anomaly flag."""
    return silver_rows(spark, source_dir).select("line_no", "prix_par_m2", "prix_par_m2_broken", "is_anomaly")


def derive_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated age and calendar parts; logs the count of future build years."""
    cfg = CleaningConfig()
    silver = silver_rows(spark, source_dir)
    log.info("future build years: %d", silver.where(F.col("annee_construction") > cfg.as_of_year).count())
    return silver.select("line_no", "age_estime", "year", "month", "quarter", "day")


def band_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area bands and price quartile bands."""
    return silver_rows(spark, source_dir).select("line_no", "categorie_surface", "categorie_prix")


def flag_price_outliers_global_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price outliers against one pooled fence, next to the per-transaction flag."""
    silver = silver_rows(spark, source_dir)
    q = {float(r["prob"]): r["value"] for r in exact_quantiles(silver, "prix", [0.25, 0.75]).collect()}
    p = F.col("prix")
    if not q:
        flag = F.lit(False)
    else:
        q1, q3 = q[0.25], q[0.75]
        iqr = q3 - q1
        flag = F.coalesce((p < F.lit(q1 - 1.5 * iqr)) | (p > F.lit(q3 + 1.5 * iqr)), F.lit(False))
    return silver.select("line_no", flag.alias("prix_outlier_global"), "prix_outlier")
