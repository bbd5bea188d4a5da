"""Monthly trends by hand and under every grouping."""

from __future__ import annotations

import datetime as dt

import pytest

from bayt.plans import measures as M
from bayt.plans import report_sql as sql
from bayt.plans.trends import SEGMENT, daily_totals, monthly_trends, trend_cube
from tests.oracle import assert_same_rows, duckdb_frame


def _model(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), *rest) for d, *rest in rows],
                                 "date_publication date, ville string, type_bien string, transaction string, prix double")


def test_three_month_average_covers_whole_months(spark):
    days = [("2023-11-30", 1000.0), ("2023-12-01", 10.0), ("2024-01-31", 20.0), ("2024-02-29", 30.0), ("2024-02-29", 50.0), ("2024-04-30", 70.0)]
    rows = {(r["year"], r["month"]): r for r in monthly_trends(daily_totals(_model(spark, [(d, "a", "b", "c", p) for d, p in days]))).collect()}
    assert rows[2024, 2]["price_moving_avg_3m"] == pytest.approx((10 + 20 + 40) / 3)
    assert rows[2024, 4]["price_moving_avg_3m"] == pytest.approx((40 + 70) / 2)  # 31 January is a fourth month away
    assert rows[2024, 3]["total_listings"] == 0 and rows[2024, 3]["avg_price"] is None and rows[2024, 3]["volume_mom"] == -1
    assert rows[2024, 2]["avg_price_ytd"] == pytest.approx(100 / 3) and rows[2024, 4]["volume_qtd"] == 1


def test_cube_equals_the_trends_of_each_segment(spark):
    places = [("Rabat", "villa", "vente"), ("Rabat", "studio", "location"), ("Fes", "villa", "vente")]
    rows = [(f"202{y}-{m:02d}-1{k}", *places[(y + m + k) % 3], None if m == 5 else float(100 * m + k)) for y in (3, 4) for m in (1, 2, 5, 9) for k in range(3) if (y, m) != (3, 1) or k]
    model = _model(spark, rows)
    cube = trend_cube(daily_totals(model, SEGMENT)).toPandas()
    seen = 0
    for ville, kind, deal in [(None, None, None), ("Rabat", None, None), (None, "villa", None), ("Fes", "villa", "vente"), (None, None, "location")]:
        part, mine = model, cube
        for c, v in zip(SEGMENT, (ville, kind, deal)):
            part = part if v is None else part.where(part[c] == v)
            mine = mine[mine[c].isna()] if v is None else mine[mine[c] == v]
        assert_same_rows(monthly_trends(daily_totals(part)), mine.drop(columns=SEGMENT).reset_index(drop=True), ["year", "month"])
        seen += len(mine)
    assert 0 < seen < len(cube)


def test_time_and_place_measures_under_a_grouping(warehouse, sf001):
    names = ["total_listings", "volume_ytd", "price_yoy", "top_city", "top_district"]
    all_years = M.report(warehouse, names, ["transaction", "year", "month"]).toPandas()
    model = M.measure_model(warehouse)
    one = M.measures(model, names, ["transaction", "year", "month"], where={"year": 2024, "transaction": "vente"})
    expected = all_years[(all_years.year == 2024) & (all_years.transaction == "vente")]
    assert expected[expected.price_yoy.isna()].month.tolist() == [8]  # August 2023 has no listings
    assert_same_rows(one, expected, ["month"])
    trend = M.monthly_volume_trend(warehouse).toPandas().set_index(["year", "month"])
    by_month = M.report(warehouse, ["volume_ytd"], ["year", "month"]).toPandas().set_index(["year", "month"])
    assert (by_month.volume_ytd == trend.volume_ytd[by_month.index]).all()
    with pytest.raises(ValueError):
        M.measures(model, ["volume_ytd"], ["ville"])


def test_cube_totals_equal_the_monthly_queries(warehouse):
    cube = M.monthly_trend_cube(warehouse).toPandas()
    total = cube[cube[SEGMENT].isna().all(axis=1)].reset_index(drop=True)
    for trend in (M.monthly_volume_trend(warehouse), M.monthly_price_trend(warehouse)):
        assert_same_rows(trend, total[trend.columns], ["year", "month"])
    by_city = cube[cube.ville.notna() & cube.type_bien.isna() & cube.transaction.isna()].groupby(["year", "month"]).total_listings.sum()
    assert (total.set_index(["year", "month"]).total_listings.reindex(by_city.index) == by_city).all()


def test_anomaly_trend_matches_sql(warehouse, sf001):
    assert_same_rows(M.monthly_anomaly_trend(warehouse), duckdb_frame(sql.MONTHLY_ANOMALY_TREND_SQL, sf001), ["year", "month"])


def test_quality_measures_ignore_the_column_they_fix(warehouse):
    rows = M.quality_and_band_measures(warehouse).toPandas().set_index(["column_name", "member"])
    kpi = M.kpi_overview(warehouse).first()
    assert set(rows.loc["is_anomaly"].anomaly_count) == {kpi["anomaly_count"]} and set(rows.loc["luxury"].luxury_count) == {kpi["luxury_count"]}
    bands = rows.loc["prix_category"]
    assert bands.loc["moyen", "share_economy"] == pytest.approx(bands.loc["economique", "total_listings"] / bands.loc["moyen", "total_listings"])
    assert rows.loc["prix_category"].total_listings.sum() == kpi["total_listings"] and rows.top_city.notna().all()


def test_price_matrix_adds_up(warehouse):
    matrix = M.city_type_price_matrix(warehouse).toPandas().set_index("ville").sort_index()
    cities = M.price_by_city(warehouse).toPandas().set_index("ville").sort_index()
    counts = [c for c in matrix if c.endswith("_listings") and c != "total_listings"]
    assert len(counts) == 9 and (matrix[counts].sum(axis=1) == matrix.total_listings).all()
    assert (matrix.total_listings == cities.total_listings).all() and matrix.total_avg_unit_price.tolist() == pytest.approx(cities.avg_unit_price.tolist())
