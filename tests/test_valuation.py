"""Comparables, price estimates, yields, load checks and drift against plain computations."""

from __future__ import annotations

import statistics

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from bayt.plans.drift import silver_drift
from bayt.plans.price_model import estimate_prices
from bayt.plans.quality import check_constraints, load_violations
from bayt.plans.warehouse import Warehouse
from bayt.plans.yields import rental_yields


@pytest.fixture(scope="module")
def silver(spark, cleaned):
    from bayt.session import materialize

    return materialize(cleaned.silver)


def test_estimates_beat_the_plain_median_and_never_see_their_own_price(silver):
    got = estimate_prices(silver).toPandas().set_index("line_no").sort_index()
    rows = silver.select("line_no", "transaction", "is_anomaly").toPandas().set_index("line_no").sort_index().join(got)
    assert len(got) == len(rows) and (got.estimated_price > 0).all()
    priced = rows[(rows.prix > 0) & ~rows.is_anomaly]
    plain = priced.groupby("transaction").prix.transform("median")
    error, plain_error = (np.median(abs(p - priced.prix) / priced.prix) for p in (priced.estimated_price, plain))
    assert error <= 0.95 * plain_error
    line = int(priced.index[0])
    changed = silver.withColumn("prix", F.when(F.col("line_no") == line, F.col("prix") * 1.5).otherwise(F.col("prix")))
    assert estimate_prices(changed).where(F.col("line_no") == line).first()["estimated_price"] == pytest.approx(got.estimated_price[line], rel=1e-9)


def test_estimates_without_prices(silver):
    none = silver.limit(20).withColumn("prix", F.lit(None).cast("double"))
    assert {r["estimated_price"] for r in estimate_prices(none).collect()} == {1.0}


def test_yields_by_hand(spark, silver):
    rows = [("Rabat", "Agdal", "villa", "vente", 9000.0), ("Rabat", "Agdal", "villa", "vente", 11000.0), ("Rabat", "Agdal", "villa", "location", 50.0),
            ("Rabat", "Hassan", "villa", "vente", 1.0), (None, None, None, "vente", 5.0)]
    schema = "ville string, quartier string, type_bien string, transaction string, prix_par_m2 double"
    got = {r["quartier"]: r for r in rental_yields(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"Agdal", None} and got["Agdal"]["gross_yield"] == pytest.approx(0.06) and got[None]["sales"] == 3
    every = {}
    for r in silver.where("prix_par_m2 > 0").collect():
        for district in (r["quartier"], None):
            every.setdefault((r["ville"] or "unknown", district, r["type_bien"] or "unknown"), {}).setdefault(r["transaction"], []).append(r["prix_par_m2"])
    expected = {k: 12 * statistics.median(v["location"]) / statistics.median(v["vente"]) for k, v in every.items() if len(v) == 2}
    assert {(r["ville"], r["quartier"], r["type_bien"]): r["gross_yield"] for r in rental_yields(silver).collect()} == pytest.approx(expected)


def test_values_that_gold_cannot_hold_are_listed(silver):
    line = silver.where("annonce_id is not null").orderBy("line_no").first()["line_no"]
    here = F.col("line_no") == line
    broken = silver.withColumn("prix", F.when(here, F.lit(1e14)).otherwise(F.col("prix"))).withColumn("ville", F.when(here, F.lit("é" * 101)).otherwise(F.col("ville")))
    broken = broken.unionByName(broken.where(here).withColumn("line_no", F.lit(-1).cast("long")))
    found = {(r["line_no"], r["column_name"], r["rule"]) for r in load_violations(broken).where(F.col("line_no").isin(line, -1)).collect()}
    assert found == {(n, c, rule) for n in (line, -1) for c, rule in (("prix", "range"), ("ville", "length"), ("annonce_id", "unique"))}
    assert load_violations(silver).where("rule <> 'not_null'").count() == 0


def test_constraints_fail_on_broken_tables(silver, warehouse):
    def failed(wh, rows=silver):
        return {(r["family"], r["check"]) for r in check_constraints(wh, rows).where("not passed").collect()}

    assert failed(warehouse) == set()
    fact = warehouse.fact
    one = fact.limit(1)
    orphan = one.withColumn("date_id", F.lit(-5).cast("long")).withColumn("bien_id", F.lit(None).cast("long"))
    broken = Warehouse({**warehouse.tables, "fact_annonces": fact.unionByName(orphan)}, warehouse.rejects)
    assert failed(broken, silver.withColumn("surface", F.lit(1e9))) == {
        ("primary_key", "fact_annonces.annonce_id"), ("foreign_key", "fact_annonces.date_id->dim_date.date_id"), ("not_null", "fact_annonces.bien_id"),
        ("decimal_range", "fact_annonces.surface")}


def test_drift_is_symmetric_and_quiet_on_equal_runs(silver):
    other = silver.withColumn("etage", F.when(F.col("line_no") % 2 == 0, F.col("etage"))).withColumn("prix", F.col("prix") * 2)
    there = {r["metric"]: r for r in silver_drift(silver, other).collect()}
    back = {r["metric"]: r["change"] for r in silver_drift(other, silver).collect()}
    assert len(there) == 37 and all(r["change"] == -back[m] for m, r in there.items())
    assert {m for m, r in there.items() if r["drifted"]} == {"null_share.etage", "prix_p25", "prix_p50", "prix_p75"}
    assert not any(r["drifted"] for r in silver_drift(silver, silver).collect())
    empty = {r["metric"]: r for r in silver_drift(silver, silver.limit(0)).collect()}
    assert empty["rows"]["current"] == 0 and empty["prix_p50"]["current"] is None and empty["prix_p50"]["drifted"]
