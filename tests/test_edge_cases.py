"""Hand-worked cases of the cleaning, warehouse and measure rules, on rows the tests build.

Listing rows here are made up for the tests; they mimic the dirt of real exports
(padding, accents, tokens for missing values, repeated rows).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bayt.functions.parse import parse_iso_date, parse_number
from bayt.functions.text import canonical_city, null_missing
from bayt.plans.listings import CleaningConfig, clean_listings, label_transactions, TransactionStats, infer_from_keywords
from bayt.plans.measures import measure_model, measures, monthly_price_trend, monthly_volume_trend
from bayt.plans.schema import LISTING_COLUMNS
from bayt.plans.warehouse import DuplicateListingError, build_fact_compat, build_warehouse

BRONZE_SCHEMA = "line_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)


def bronze(spark, rows):
    """Rows given as dicts of listing columns; missing keys are null."""
    data = [(i + 1, *[r.get(c) for c in LISTING_COLUMNS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def listing(**kw):
    base = dict(annonce_id=None, date_publication="2024-01-15", titre="Appartement", ville="Rabat", quartier="Agdal",
                type_bien="appartement", transaction="vente", prix="1000000", surface="100", nb_chambres="3",
                nb_salles_bain="2", etage="1", annee_construction="2000")
    base.update(kw)
    return base


def test_city_spellings(spark):
    df = spark.createDataFrame([(" FÈS ",), ("Grand Casa",), ("Salé",), ("El  Jadida",), ("casa",), ("Rabat ",),
                                ("Marrakesh",), (None,)], "v string")
    got = [r[0] for r in df.select(canonical_city("v")).collect()]
    assert got == ["fes", "casablanca", "sale", "el  jadida", "casablanca", "rabat", "marrakesh", None]
    again = spark.createDataFrame([(g,) for g in got], "v string").select(canonical_city("v")).collect()
    assert [r[0] for r in again] == got


def test_tokens_numbers_and_dates(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("sur demande",), ("",), ("3.0",), ("850000 DH",), ("1 250 000",),
                                ("-1",), ("inf",), ("2024-02-29 10:11:12",), ("01/02/2024",), ("2024-13-45",)], "v string")
    rows = df.select(null_missing("v").alias("m"), parse_number("v").alias("n"), parse_iso_date("v").alias("d")).collect()
    assert [r["m"] for r in rows[:4]] == [None, " NA", "sur demande", None]
    assert [r["n"] for r in rows[4:9]] == [3.0, None, None, -1.0, None]
    assert [r["d"] for r in rows[9:]] == [dt.date(2024, 2, 29), None, None]


def test_type_keywords_follow_list_order(spark):
    df = spark.createDataFrame([("Duplex ou villa",), ("Bureaux",), ("Appart",), (None,)], "t string")
    kw = list(CleaningConfig().type_keywords)
    got = [r[0] for r in df.select(infer_from_keywords(F.lit(None).cast("string"), F.col("t"), kw)).collect()]
    assert got == ["villa", "bureau", None, None]


def test_transaction_imputation_example(spark):
    df = spark.createDataFrame([(1, None, 2000.0), (2, None, 2001.0), (3, None, 1000000.0), (4, None, None)],
                               "line_no long, transaction string, prix double")
    out = label_transactions(df, CleaningConfig(), TransactionStats(4000.0, 3, 500000.0, 3))
    assert [r["transaction"] for r in out.orderBy("line_no").collect()] == ["location", None, "vente", None]


def test_cleaning_on_odd_rows(spark):
    rows = [
        listing(annonce_id="A1", date_publication=None, prix="1 250 000", ville=" CASA "),
        listing(annonce_id="A1", date_publication=None, prix="1 250 000", ville=" CASA "),
        listing(annonce_id="A2", date_publication="2024-03-05", quartier=None, ville="Rabat"),
        listing(annonce_id="A3", date_publication="hier", transaction=" LOCATION", prix="4000", nb_chambres=None),
        listing(annonce_id="A4", transaction="echange"),
        listing(annonce_id=None, transaction=None, prix=None),
        listing(annonce_id="A6", surface="0", prix="5000"),
    ]
    res = clean_listings(bronze(spark, rows))
    silver = {r["line_no"]: r for r in res.silver.collect()}
    assert 2 not in silver
    assert silver[1]["ville"] == "casablanca" and silver[1]["prix"] is None
    assert silver[1]["date_publication"] == dt.date(2024, 3, 5)
    assert silver[4]["date_publication"] == dt.date(2024, 3, 5)
    assert silver[3]["quartier"] == "Agdal"
    assert silver[4]["transaction"] == "location"
    assert 5 not in silver and 6 not in silver
    assert silver[7]["prix_par_m2"] is None and silver[7]["prix_par_m2_broken"] is False
    rejects = {r["line_no"]: r["reason"] for r in res.rejects.collect()}
    assert rejects == {5: "out_of_domain", 6: "undecided"}


def test_repeated_listing_id_fails(spark):
    rows = [listing(annonce_id="A1", prix="100"), listing(annonce_id="A1", prix="200")]
    silver = clean_listings(bronze(spark, rows)).silver
    with pytest.raises(DuplicateListingError):
        build_warehouse(silver)


def test_compat_category_loses_non_luxury_facts(spark):
    # Prices 1..100: the top quartile band holds 76..100, of which only 100 is above P99.
    rows = [listing(annonce_id=f"B{p:03d}", prix=str(p), surface="200") for p in range(1, 101)]
    silver = clean_listings(bronze(spark, rows)).silver
    wh = build_warehouse(silver)
    facts, compat = build_fact_compat(silver)
    lost = compat.agg(F.sum("lost_facts")).collect()[0][0]
    assert lost == 24
    assert facts.count() == wh.fact.count() - lost
    assert wh.fact.count() + wh.rejects.count() == silver.count()


def test_measures_filter_override_and_trends(spark):
    rows = [listing(annonce_id=f"S{i}", date_publication="2024-01-10") for i in range(3)]
    rows += [listing(annonce_id=f"R{i}", transaction="location", prix="8000", date_publication="2024-03-02")
             for i in range(2)]
    wh = build_warehouse(clean_listings(bronze(spark, rows)).silver)
    m = measure_model(wh)
    by_tx = {r["transaction"]: r for r in measures(m, ["sale_count", "rental_count", "total_listings"],
                                                   ["transaction"]).collect()}
    assert {t: (r["sale_count"], r["rental_count"]) for t, r in by_tx.items()} == {"vente": (3, 2), "location": (3, 2)}
    vol = {(r["year"], r["month"]): r for r in monthly_volume_trend(wh).collect()}
    assert [vol[(2024, m)]["total_listings"] for m in (1, 2, 3)] == [3, 0, 2]
    assert vol[(2024, 1)]["volume_mom"] is None and vol[(2024, 2)]["volume_mom"] == -1.0
    assert vol[(2024, 3)]["volume_mom"] is None and vol[(2024, 3)]["volume_ytd"] == 5
    price = {(r["year"], r["month"]): r for r in monthly_price_trend(wh).collect()}
    assert price[(2024, 2)]["avg_price"] is None
    assert price[(2024, 3)]["price_moving_avg_3m"] == pytest.approx((1000000 + 8000) / 2)


def test_measures_filters_keep_baselines_and_fixed_transactions(spark):
    rows = [listing(annonce_id=f"A{i}", ville="Agadir", prix="10") for i in range(3)]
    rows += [listing(annonce_id="B0", ville="Tanger", prix="50", transaction="location")]
    wh = build_warehouse(clean_listings(bronze(spark, rows)).silver)
    m = measure_model(wh)
    only_tanger = measures(m, ["avg_price", "gap_to_market", "city_rank_price", "city_share"], ["ville"],
                           where={"ville": "tanger"}).collect()
    assert len(only_tanger) == 1
    r = only_tanger[0]
    assert (r["avg_price"], r["gap_to_market"], r["city_rank_price"], r["city_share"]) == (50.0, 30.0, 1, 0.25)
    rentals = measures(m, ["total_listings", "sale_count"], [], where={"transaction": "location"}).collect()[0]
    assert (rentals["total_listings"], rentals["sale_count"]) == (1, 3)


def test_measures_replace_a_grouping_by_the_column_they_fix(spark):
    rows = [("economique", False, 10.0), ("economique", True, 90.0), ("moyen", False, 30.0)]
    m = spark.createDataFrame(rows, "prix_category string, is_anomaly boolean, prix double")
    bands = measures(m, ["share_economy"], ["prix_category"]).collect()
    assert {r[0]: r[1] for r in bands} == {"economique": 1.0, "moyen": 2.0}
    flags = measures(m, ["anomaly_count", "clean_avg_price"], ["is_anomaly"]).collect()
    assert {tuple(r) for r in flags} == {(False, 1, 20.0), (True, 1, 20.0)}
    assert measures(m, ["anomaly_count", "total_listings"], where={"is_anomaly": False}).collect()[0][:] == (1, 2)
