"""The like-for-like price index against a plain least-squares fit, and its laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bayt.plans.price_index import constant_quality_index
from bayt.session import materialize

SCHEMA = "transaction string, ville string, type_bien string, date_publication date, surface double, prix double"


def _index(silver):
    return {(r["transaction"], r["year"], r["month"]): r["price_index"] for r in constant_quality_index(silver).collect()}


def _fit(rows):
    """Month effects of one transaction by normal equations with a column for every effect but the first of each kind."""
    kinds = [lambda r: r["ville"], lambda r: r["type_bien"], lambda r: (r["date_publication"].year, r["date_publication"].month)]
    levels = [sorted({of(r) for r in rows}, key=lambda v: (v is not None, v)) for of in kinds]
    place, width = {}, 2
    for kind, values in enumerate(levels):
        for value in values[1:]:
            place[kind, value] = width
            width += 1
    system = [[0.0] * (width + 1) for _ in range(width)]
    for r in rows:
        entries = [(0, 1.0), (1, math.log(r["surface"]) - 4)] + [(place[k, of(r)], 1.0) for k, of in enumerate(kinds) if (k, of(r)) in place]
        for i, x in entries:
            for j, z in entries:
                system[i][j] += x * z
            system[i][width] += x * math.log(r["prix"])
    for k in range(width):
        pivot = system[k][k]
        system[k] = [v / pivot for v in system[k]]
        for i in range(width):
            if i != k and system[i][k]:
                factor = system[i][k]
                system[i] = [v - factor * p for v, p in zip(system[i], system[k])]
    return {month: 100 * math.exp(system[place[2, month]][width]) if (2, month) in place else 100.0 for month in levels[2]}


@pytest.fixture(scope="module")
def silver(cleaned):
    return materialize(cleaned.silver.select(*[c.split()[0] for c in SCHEMA.split(", ")]))


def test_index_equals_a_plain_fit(silver):
    rows = silver.where("prix > 0 and surface > 0 and date_publication is not null").collect()
    expected = {(t, *month): value for t in ("vente", "location") for month, value in _fit([r for r in rows if r["transaction"] == t]).items()}
    assert _index(silver) == pytest.approx(expected, rel=1e-6)
    assert sum(r["listings"] for r in constant_quality_index(silver).collect()) == len(rows)


def test_city_levels_do_not_matter_and_a_month_moves_alone(silver):
    plain = _index(silver)
    city = silver.where("ville is not null").first()["ville"]
    dearer = silver.withColumn("prix", F.when(F.col("ville") == city, 7 * F.col("prix")).otherwise(F.col("prix")))
    assert _index(dearer) == pytest.approx(plain, rel=1e-6)
    month = max(k for k in plain if k[0] == "vente")
    here = (F.col("transaction") == "vente") & (F.year("date_publication") == month[1]) & (F.month("date_publication") == month[2])
    doubled = silver.withColumn("prix", F.when(here, 2 * F.col("prix")).otherwise(F.col("prix")))
    assert _index(doubled) == pytest.approx({**plain, month: 2 * plain[month]}, rel=1e-6)


def test_months_that_nothing_connects_have_no_index(spark):
    # Made-up sales: March shares a city with January, February only has a city of its own. One rental; odd rows take no part.
    rows = [("vente", "rabat", "villa", "2024-01-05", 50.0, 100.0), ("vente", "rabat", "villa", "2024-01-06", 100.0, 200.0), ("vente", "rabat", "villa", "2024-03-01", 50.0, 150.0),
            ("vente", "fes", "villa", "2024-02-01", 50.0, 100.0), ("location", None, None, "2024-02-01", 9.0, 3.0),
            ("vente", "rabat", "villa", "2023-01-01", 0.0, 5.0), ("vente", "rabat", "villa", None, 5.0, 5.0), ("vente", "rabat", "villa", "2023-01-01", 5.0, None)]
    silver = spark.createDataFrame(rows, SCHEMA.replace("publication date", "publication string")).withColumn("date_publication", F.to_date("date_publication"))
    got = _index(silver)
    assert got.pop(("vente", 2024, 2)) is None
    assert got == pytest.approx({("vente", 2024, 1): 100, ("vente", 2024, 3): 150, ("location", 2024, 2): 100})
    assert _index(silver.limit(0)) == {}


def test_one_area_per_city_says_nothing_about_areas(spark):
    # Made-up sales whose area follows from the city, and whose area changes with the month.
    rows = [("vente", "rabat", "villa", "2024-01-05", 50.0, 100.0), ("vente", "rabat", "villa", "2024-02-05", 50.0, 300.0), ("vente", "fes", "villa", "2024-01-05", 70.0, 10.0)]
    parsed = spark.createDataFrame(rows, SCHEMA.replace("publication date", "publication string")).withColumn("date_publication", F.to_date("date_publication"))
    assert _index(parsed) == pytest.approx({("vente", 2024, 1): 100, ("vente", 2024, 2): 300})
    grown = parsed.withColumn("surface", F.col("surface") * F.month("date_publication"))
    assert _index(grown) == {("vente", 2024, 1): pytest.approx(100), ("vente", 2024, 2): None}
