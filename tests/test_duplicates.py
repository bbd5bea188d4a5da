"""Duplicate adverts against a comparison of all pairs."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from bayt.plans.duplicates import MATCHING_ADVERTS_SQL, advert_links, duplicate_adverts, title_words
from bayt.session import materialize

SCHEMA = "line_no long, transaction string, ville string, type_bien string, surface double, nb_chambres int, prix double, titre string"


def _expected(silver):
    """Smallest line, size and lowest price of each row's property, from all matching pairs."""
    con = duckdb.connect()
    con.register("silver", silver.toPandas())
    prices = {r["line_no"]: r["prix"] for r in silver.collect()}
    root = {line: line for line in prices}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in con.execute(MATCHING_ADVERTS_SQL).fetchall():
        a, b = sorted((find(a), find(b)))
        root[b] = a
    groups = {}
    for line in prices:
        groups.setdefault(find(line), []).append(line)
    return {line: (first, len(lines), min((prices[x] for x in lines if prices[x] is not None), default=None)) for first, lines in groups.items() for line in lines}


def _found(silver):
    rows = duplicate_adverts(silver).collect()
    found = {r["line_no"]: (r["property_line_no"], r["adverts"], r["lowest_price"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_properties_equal_a_comparison_of_all_pairs(cleaned):
    silver = materialize(cleaned.silver.select(*[c.split()[0] for c in SCHEMA.split(", ")]))
    expected = _expected(silver)
    assert any(n > 1 for _, n, _ in expected.values())
    assert _found(silver) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_one_place_with_many_like_titles_and_close_prices(spark, seed):
    # Made-up adverts: most of one place and size, titles of nearly equal words, prices in long chains, and rows that lack a value.
    rng = random.Random(seed)
    words = ["Villa", "vue", "mer", "calme", "jardin", "piscine", "garage", "neuf", "Agdal"]
    rows = []
    for i in range(400):
        title = " ".join(rng.sample(words, rng.choice([1, 5, 8, 9, 9, 9])))
        row = [i, "vente", "rabat", "villa", 80.0, 2, float(round(100000 * 1.03 ** rng.randint(0, 60))), title]
        if rng.random() < 0.15:
            row[rng.randrange(1, 8)] = None
        rows.append(tuple(row))
    rows += [(900, "vente", "fes", "villa", 80.0, 2, 100.0, "Vue mer"), (901, "vente", "fes", "villa", 80.0, 2, 95.0, "MER, vue!"),
             (902, "vente", "fes", "villa", 80.0, 2, 90.2, "mer vue"), (903, "vente", "fes", "villa", 80.0, 2, 0.0, "mer vue"), (904, "vente", "fes", "villa", 80.0, 2, 95.0, "?!")]
    silver = spark.createDataFrame(rows, SCHEMA)
    found = _found(silver)
    assert found == _expected(silver)
    assert found[901] == (900, 2, 95.0) and found[902] == (902, 1, 90.2)


def test_titles_without_case_accents_and_order(spark):
    rows = spark.createDataFrame([("Été à Fès 2",), ("FES, ete a... 2 ÉTÉ",), ("?!",), (None,)], "titre string")
    assert [r[0] for r in rows.select(title_words("titre")).collect()] == [["2", "a", "ete", "fes"]] * 2 + [[], None]


def test_no_adverts(spark):
    assert duplicate_adverts(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = spark.createDataFrame([(1, None, None, None, None, None, None, None)], SCHEMA)
    assert _found(lone.where(F.lit(True))) == {1: (1, 1, None)}


def test_adverts_are_compared_by_the_short_name_of_their_place(spark):
    rows = [(i, "vente", "rabat", "villa", 80.0, 2, ["mer", "vue"], step, price, price) for i, step, price in ((1, 3, 118.0), (2, 4, 123.0), (3, 5, 130.0), (4, 9, 160.0))]
    adverts = spark.createDataFrame(rows, "advert long, transaction string, ville string, type_bien string, surface double, nb_chambres int, words array<string>, step long, low double, high double")
    links = advert_links(adverts)
    assert {tuple(r) for r in links.collect()} == {(1, 2)}
    # The pairs are looked for without moving the columns that make up a place.
    assert "ville" not in links._jdf.queryExecution().optimizedPlan().toString()
