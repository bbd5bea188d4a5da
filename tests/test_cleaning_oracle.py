"""The silver cleaning stages against the cross-check SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from bayt.plans import cleaning_jobs as jobs
from bayt.plans import listings_sql as sql
from bayt.plans import silver_jobs
from bayt.plans.cleaning_jobs import bronze_rows
from bayt.plans.listings import CleaningConfig, clean_listings, coerce_types, typed_rows
from tests.oracle import assert_same_rows, duckdb_frame

JOB_CASES = [
    ("dedup_exact", jobs.dedup_exact_job, sql.DEDUP_EXACT_SQL, ["line_no"]),
    ("fill_dates_ordered", jobs.fill_dates_ordered_job, sql.FILL_DATES_ORDERED_SQL, ["line_no"]),
    ("canonicalize_city", jobs.canonicalize_city_job, sql.CANONICALIZE_CITY_SQL, ["raw_ville"]),
    ("impute_district", jobs.impute_district_job, sql.IMPUTE_DISTRICT_SQL, ["line_no"]),
    ("impute_transaction", jobs.impute_transaction_job, sql.IMPUTE_TRANSACTION_SQL, ["line_no"]),
    ("price_quantiles", jobs.price_quantiles_job, sql.PRICE_QUANTILES_SQL, ["stat"]),
]


@pytest.mark.parametrize("name,job,query,key", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_matches_sql(spark, sf001, name, job, query, key):
    assert_same_rows(job(spark, sf001), duckdb_frame(query, sf001), key)


def _silver_cols(*cols):
    return lambda res: res.silver.select("line_no", *cols)


RESULT_CASES = [
    ("coerce_types", lambda res: coerce_types(res.dedup), sql.COERCE_TYPES_SQL),
    ("infer_property_type", lambda res: typed_rows(res.dedup, CleaningConfig()).select("line_no", "type_bien"),
     sql.INFER_PROPERTY_TYPE_SQL),
    ("transaction_rejects", lambda res: res.rejects, sql.TRANSACTION_REJECTS_SQL),
    ("impute_rooms", lambda res: res.base.select("line_no", "nb_chambres", "nb_salles_bain", "etage"), sql.IMPUTE_ROOMS_SQL),
    ("impute_year_built", lambda res: res.base.select("line_no", "annee_construction"), sql.IMPUTE_YEAR_BUILT_SQL),
    ("flag_outliers", _silver_cols("prix_outlier", "surface_outlier", "nb_chambres_outlier", "nb_salles_bain_outlier",
                                   "etage_outlier"), sql.FLAG_OUTLIERS_SQL),
    ("flag_rules", _silver_cols("logic_anomaly", "luxury", "suspicious_price", "suspicious_surface"), sql.FLAG_RULES_SQL),
    ("flag_anomaly", _silver_cols("prix_par_m2", "prix_par_m2_broken", "is_anomaly"), sql.FLAG_ANOMALY_SQL),
    ("derive_features", _silver_cols("age_estime", "year", "month", "quarter", "day"), sql.DERIVE_FEATURES_SQL),
    ("band_listings", _silver_cols("categorie_surface", "categorie_prix"), sql.BAND_LISTINGS_SQL),
    ("clean_listings", lambda res: res.silver, sql.CLEAN_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,pick,query", RESULT_CASES, ids=[c[0] for c in RESULT_CASES])
def test_stage_matches_sql(cleaned, sf001, name, pick, query):
    assert_same_rows(pick(cleaned), duckdb_frame(query, sf001), ["line_no"])


def test_global_price_fence_matches_sql(spark, sf001):
    assert_same_rows(silver_jobs.flag_price_outliers_global_job(spark, sf001),
                     duckdb_frame(sql.FLAG_PRICE_OUTLIERS_GLOBAL_SQL, sf001), ["line_no"])


def test_silver_on_odd_tables_matches_sql(spark, data_root):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    res = clean_listings(bronze_rows(spark, folder))
    assert_same_rows(res.silver, duckdb_frame(sql.CLEAN_LISTINGS_SQL, folder), ["line_no"])
    assert_same_rows(res.rejects, duckdb_frame(sql.TRANSACTION_REJECTS_SQL, folder), ["line_no"])
