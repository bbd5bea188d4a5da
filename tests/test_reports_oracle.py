"""Measures, checks and profiles against the cross-check SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bayt.functions.text import canonical_city
from bayt.plans import measures as M
from bayt.plans import profile as P
from bayt.plans import quality as Q
from bayt.plans import report_jobs as jobs
from bayt.plans import report_sql as sql
from bayt.plans.warehouse import flat_view
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("kpi_overview", lambda c, wh: M.kpi_overview(wh), sql.KPI_OVERVIEW_SQL, None),
    ("transaction_filter_counts", lambda c, wh: M.transaction_filter_counts(wh), sql.TRANSACTION_FILTER_COUNTS_SQL, ["transaction"]),
    ("price_by_city", lambda c, wh: M.price_by_city(wh), sql.PRICE_BY_CITY_SQL, ["ville"]),
    ("city_rankings", lambda c, wh: M.city_rankings(wh), sql.CITY_RANKINGS_SQL, ["ville"]),
    ("price_band_shares_by_city", lambda c, wh: M.price_band_shares_by_city(wh), sql.PRICE_BAND_SHARES_BY_CITY_SQL, ["ville"]),
    ("clean_unit_price_by_city", lambda c, wh: M.clean_unit_price_by_city(wh), sql.CLEAN_UNIT_PRICE_BY_CITY_SQL, ["ville"]),
    ("anomaly_rate_by_city", lambda c, wh: M.anomaly_rate_by_city(wh), sql.ANOMALY_RATE_BY_CITY_SQL, ["ville"]),
    ("avg_area_by_type", lambda c, wh: M.avg_area_by_type(wh), sql.AVG_AREA_BY_TYPE_SQL, ["type_bien"]),
    ("city_share_by_transaction", lambda c, wh: M.city_share_by_transaction(wh), sql.CITY_SHARE_BY_TRANSACTION_SQL, ["ville", "transaction"]),
    ("avg_price_by_district", lambda c, wh: M.avg_price_by_district(wh), sql.AVG_PRICE_BY_DISTRICT_SQL, ["quartier"]),
    ("top_city_and_district", lambda c, wh: M.top_city_and_district(wh), sql.TOP_CITY_AND_DISTRICT_SQL, ["transaction"]),
    ("monthly_volume_trend", lambda c, wh: M.monthly_volume_trend(wh), sql.MONTHLY_VOLUME_TREND_SQL, ["year", "month"]),
    ("monthly_price_trend", lambda c, wh: M.monthly_price_trend(wh), sql.MONTHLY_PRICE_TREND_SQL, ["year", "month"]),
    ("monthly_trend_by_city", lambda c, wh: M.monthly_trend_by_city(wh), sql.MONTHLY_TREND_BY_CITY_SQL, ["ville", "year", "month"]),
    ("presentation_view", lambda c, wh: M.presentation_view(flat_view(wh)), sql.PRESENTATION_VIEW_SQL, ["annonce_id"]),
    ("check_row_counts", lambda c, wh: Q.check_row_counts(c.silver, wh.fact), sql.CHECK_ROW_COUNTS_SQL, ["check"]),
    ("check_non_empty", lambda c, wh: Q.check_non_empty(wh), sql.CHECK_NON_EMPTY_SQL, ["check"]),
    ("check_foreign_keys", lambda c, wh: Q.check_foreign_keys(wh), sql.CHECK_FOREIGN_KEYS_SQL, ["check"]),
    ("check_required_columns", lambda c, wh: Q.check_required_columns(c.silver), sql.CHECK_REQUIRED_COLUMNS_SQL, ["check"]),
    ("check_ranges", lambda c, wh: Q.check_ranges(c.silver), sql.CHECK_RANGES_SQL, ["check"]),
    ("check_not_null", lambda c, wh: Q.check_not_null(wh.fact), sql.CHECK_NOT_NULL_SQL, ["check"]),
    ("check_unique", lambda c, wh: Q.check_unique(c.silver, wh), sql.CHECK_UNIQUE_SQL, ["check"]),
    ("warehouse_summary", lambda c, wh: Q.warehouse_summary(c.silver, wh), sql.WAREHOUSE_SUMMARY_SQL, None),
    ("run_validation", lambda c, wh: Q.validation_report(Q.all_checks(c.silver, wh)), sql.RUN_VALIDATION_SQL, ["family"]),
    ("null_profile", lambda c, wh: P.null_profile(c.bronze), sql.NULL_PROFILE_SQL, ["column_name"]),
    ("duplicate_count", lambda c, wh: P.duplicate_count(c.bronze), sql.DUPLICATE_COUNT_SQL, None),
    ("value_counts", lambda c, wh: P.value_counts(c.silver, ["ville", "type_bien", "transaction"]), sql.VALUE_COUNTS_SQL, ["column_name", "value"]),
    ("describe_numeric", lambda c, wh: P.describe(c.silver), sql.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    ("distinct_cities", lambda c, wh: P.distinct_cities(c.silver, c.bronze, canonical_city), sql.DISTINCT_CITIES_SQL, ["ville"]),
    ("flag_counts", lambda c, wh: P.flag_counts(c.silver), sql.FLAG_COUNTS_SQL, None),
    ("inspect_range_breaks", lambda c, wh: P.inspect_range_breaks(c.silver, Q.RANGE_RULES), sql.INSPECT_RANGE_BREAKS_SQL, ["line_no", "rule"]),
    ("sample_rows", lambda c, wh: P.sample_rows(c.silver), sql.SAMPLE_ROWS_SQL, ["line_no"]),
]


@pytest.mark.parametrize("name,pick,query,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(cleaned, warehouse, sf001, name, pick, query, key):
    assert_same_rows(pick(cleaned, warehouse), duckdb_frame(query, sf001), key)


def test_report_job_end_to_end(spark, sf001):
    assert_same_rows(jobs.city_rankings_job(spark, sf001), duckdb_frame(sql.CITY_RANKINGS_SQL, sf001), ["ville"])
