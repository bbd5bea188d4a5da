"""Report, check and profiling jobs over a folder of raw tables.

Each job takes ``(spark, source_dir)`` and returns its report as a DataFrame,
computed over the published silver and gold layers built from that folder's
``listings_raw`` (built and published first when none exists).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bayt.functions.text import canonical_city
from bayt.plans import measures as M
from bayt.plans import profile as P
from bayt.plans import quality as Q
from bayt.plans.cleaning_jobs import bronze_rows
from bayt.plans.comparables import comparable_listings
from bayt.plans.duplicates import duplicate_adverts
from bayt.plans.layers import silver_for, warehouse_for
from bayt.plans.price_index import constant_quality_index
from bayt.plans.price_model import estimate_prices
from bayt.plans.warehouse import Warehouse, flat_view
from bayt.plans.yields import rental_yields

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir)


def kpi_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts, averages, rates and clean prices of the whole warehouse, one row."""
    return M.kpi_overview(_warehouse(spark, source_dir))


def transaction_filter_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.transaction_filter_counts(_warehouse(spark, source_dir))


def price_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.price_by_city(_warehouse(spark, source_dir))


def city_rankings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.city_rankings(_warehouse(spark, source_dir))


def price_band_shares_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.price_band_shares_by_city(_warehouse(spark, source_dir))


def clean_unit_price_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.clean_unit_price_by_city(_warehouse(spark, source_dir))


def avg_area_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.avg_area_by_type(_warehouse(spark, source_dir))


def city_share_by_transaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.city_share_by_transaction(_warehouse(spark, source_dir))


def anomaly_rate_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: listings, anomalies, anomaly share and the clean average price."""
    return M.anomaly_rate_by_city(_warehouse(spark, source_dir))


def avg_price_by_district_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.avg_price_by_district(_warehouse(spark, source_dir))


def top_city_and_district_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.top_city_and_district(_warehouse(spark, source_dir))


def monthly_volume_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_volume_trend(_warehouse(spark, source_dir))


def monthly_price_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_price_trend(_warehouse(spark, source_dir))


def monthly_trend_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_trend_by_city(_warehouse(spark, source_dir))


def presentation_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.presentation_view(flat_view(_warehouse(spark, source_dir)))


# Measures a city-by-transaction report page shows.
GROUPING_MEASURES = [
    "total_listings", "avg_price", "median_price", "avg_area", "avg_unit_price", "sale_count", "rental_count",
    "rental_rate", "anomaly_count", "anomaly_rate", "luxury_count", "avg_sale_price", "avg_rental_price",
    "clean_avg_price", "clean_unit_price", "share_economy", "share_mid", "share_high_end", "share_top_band",
    "gap_to_market", "price_index", "city_share", "city_rank_price", "city_rank_volume", "districts_per_city",
    "city_count",
]


def monthly_trend_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trends for every combination of city, property type and transaction, totals included."""
    return M.monthly_trend_cube(_warehouse(spark, source_dir))


def monthly_anomaly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.monthly_anomaly_trend(_warehouse(spark, source_dir))


def quality_and_band_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.quality_and_band_measures(_warehouse(spark, source_dir))


def city_type_price_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and unit prices per city and property type, as pricing pages lay them out."""
    return M.city_type_price_matrix(_warehouse(spark, source_dir))


def comparable_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most similar listings of each listing, with their prices."""
    return comparable_listings(silver_for(spark, source_dir))


def estimate_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A market price for each listing, learned from the others."""
    return estimate_prices(silver_for(spark, source_dir))


def duplicate_adverts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which listings advertise the same property, and its lowest price."""
    return duplicate_adverts(silver_for(spark, source_dir))


def constant_quality_price_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index of sales and rentals that a changing mix of properties doesn't move."""
    return constant_quality_index(silver_for(spark, source_dir))


def measures_by_grouping_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Many measures at once for a city-by-transaction visual, with the dashboard's filter semantics."""
    return M.report(_warehouse(spark, source_dir), GROUPING_MEASURES, ["ville", "transaction"])


# ---------------------------------------------------------------- checks


def _silver_and_gold(spark: SparkSession, source_dir: str):
    return silver_for(spark, source_dir), warehouse_for(spark, source_dir)


def check_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, wh = _silver_and_gold(spark, source_dir)
    return Q.check_row_counts(silver, wh.fact)


def check_non_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_non_empty(_warehouse(spark, source_dir))


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_warehouse(spark, source_dir))


def check_required_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_required_columns(silver_for(spark, source_dir))


def check_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_ranges(silver_for(spark, source_dir))


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_warehouse(spark, source_dir).fact)


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, wh = _silver_and_gold(spark, source_dir)
    return Q.check_unique(silver, wh)


def warehouse_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, wh = _silver_and_gold(spark, source_dir)
    return Q.warehouse_summary(silver, wh)


def check_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared constraints of all 13 tables, and the decimals as they were before the load."""
    silver, wh = _silver_and_gold(spark, source_dir)
    return Q.check_constraints(wh, silver)


def load_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver values that the warehouse can't hold, before the load."""
    return Q.load_violations(silver_for(spark, source_dir))


def rental_yields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rental_yields(silver_for(spark, source_dir))


def run_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 50 checks, a verdict per family and overall; logs every check row and the summary."""
    silver, wh = _silver_and_gold(spark, source_dir)
    checks = Q.all_checks(silver, wh).cache()
    for r in checks.collect():
        log.info("check %s/%s observed=%s passed=%s", r["family"], r["check"], r["observed"], r["passed"])
    log.info("summary %s", Q.warehouse_summary(silver, wh).collect())
    return Q.validation_report(checks)


# ---------------------------------------------------------------- profiles


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.null_profile(bronze_rows(spark, source_dir))


def duplicate_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.duplicate_count(bronze_rows(spark, source_dir))


def value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.value_counts(silver_for(spark, source_dir), ["ville", "type_bien", "transaction"])


def describe_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.describe(silver_for(spark, source_dir))


def distinct_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.distinct_cities(silver_for(spark, source_dir), bronze_rows(spark, source_dir), canonical_city)


def flag_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.flag_counts(silver_for(spark, source_dir))


def inspect_range_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.inspect_range_breaks(silver_for(spark, source_dir), Q.RANGE_RULES)


def sample_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.sample_rows(silver_for(spark, source_dir), n=1000, seed=42)
