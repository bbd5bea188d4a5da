"""Report measures over the warehouse: counts, averages, shares, ranks, baselines and trends.

The measure model is the fact table with the dimension attributes a report
groups or filters on, keeping facts whose unit price is null or above 0.
Every measure is a distributed aggregate over that model; windows only run
over aggregated results (one row per city, or per calendar month), never over
fact rows.

Filter semantics follow the dashboard formulas:

* a measure that fixes a column (sale_count a transaction, share_economy a price
  band, anomaly_count the anomaly flag) replaces any grouping or filter on it;
* an all-cities baseline (gap_to_market, price_index, city_share, ranks)
  clears only the city grouping and keeps the other keys;
* a count of nothing is 0; an average of nothing, or a ratio over 0, is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import attach_row, join_null_safe
from bayt.operators.quantiles import exact_quantiles
from bayt.plans.trends import PRICE_TRENDS, SEGMENT, VOLUME_TRENDS, daily_totals, month_index, monthly_anomalies, monthly_trends, trend_cube
from bayt.plans.warehouse import Warehouse
from bayt.session import materialize

SALE, RENTAL = "vente", "location"
PRICE_BANDS = {"share_economy": "economique", "share_mid": "moyen", "share_high_end": "haut_standing",
               "share_top_band": "luxe"}


def measure_model(wh: Warehouse, *columns: str) -> DataFrame:
    """Facts with their dimension attributes; facts with a unit price of 0 or below are left out.

    ``columns`` names the wanted columns (all by default). Only the dimensions that hold
    them are joined, so most reports skip the anomaly table, which is as long as the facts.
    """
    t = wh.tables
    loc = (
        t["dim_localisation"].join(t["subdim_ville"], "ville_id").join(t["subdim_quartier"], "quartier_id")
        .select("localisation_id", "ville", "quartier")
    )
    bien = t["dim_bien"].join(t["subdim_type_bien"], "type_id").select("bien_id", "type_bien")
    anomalies = t["dim_anomalies"].join(
        F.broadcast(t["subdim_anomalie_detail"].select("detail_id", "prix_par_m2_broken")), "detail_id"
    ).select("anomalie_id", "is_anomaly", "prix_par_m2_broken").where("is_anomaly or prix_par_m2_broken")  # other facts get false without a row
    m = t["fact_annonces"].where(F.col("prix_par_m2").isNull() | (F.col("prix_par_m2") > 0))
    dimensions = [
        (anomalies, "anomalie_id", "left"),  # the only one as long as the facts: joined while these are narrow
        (t["dim_date"], "date_id", "inner"), (loc, "localisation_id", "inner"), (bien, "bien_id", "inner"),
        (t["dim_transaction"], "transaction_id", "inner"), (F.broadcast(t["dim_category"]), "prix_category_id", "inner"),
    ]
    for dimension, key, how in dimensions:
        if not columns or set(columns) & set(dimension.columns):
            # Dimensions joined from several tables are written: their size is known then, and small ones don't shuffle the facts.
            m = m.join(materialize(dimension) if key in ("localisation_id", "bien_id") else dimension, key, how)
    attributes = {
        **{c: F.col(c) for c in ("annonce_id", "date_publication")},
        **{c: F.col(c).cast("int") for c in ("year", "month", "quarter")},
        **{c: F.col(c) for c in ("ville", "quartier", "type_bien", "transaction", "prix_category", "surface_category", "luxury")},
        **{c: F.coalesce(c, F.lit(False)) for c in ("is_anomaly", "prix_par_m2_broken")},
        **{c: F.col(c).cast("double") for c in FACT_VALUES},
    }
    return m.select(*[value.alias(c) for c, value in attributes.items() if not columns or c in columns])


FACT_VALUES = ("prix", "surface", "prix_par_m2")
# Plain aggregates: name -> aggregate expression over model rows.
AGGREGATES = {
    "total_listings": lambda: F.count(F.lit(1)),
    "avg_price": lambda: F.avg("prix"),
    "avg_area": lambda: F.avg("surface"),
    "avg_unit_price": lambda: F.avg("prix_par_m2"),
    "cities": lambda: F.count_distinct("ville"),
}
# Measures that fix columns: name -> (value of each fixed column, the column averaged or None to count listings).
FIXED: dict[str, tuple[dict[str, str | bool], str | None]] = {
    "sale_count": ({"transaction": SALE}, None),
    "rental_count": ({"transaction": RENTAL}, None),
    "avg_sale_price": ({"transaction": SALE}, "prix"),
    "avg_rental_price": ({"transaction": RENTAL}, "prix"),
    "anomaly_count": ({"is_anomaly": True}, None),
    "luxury_count": ({"luxury": True}, None),
    "clean_avg_price": ({"is_anomaly": False}, "prix"),
    "clean_unit_price": ({"is_anomaly": False, "prix_par_m2_broken": False}, "prix_par_m2"),
    "clean_listings": ({"is_anomaly": False, "prix_par_m2_broken": False}, None),
    **{name: ({"prix_category": band}, None) for name, band in PRICE_BANDS.items()},
}
# Ratios of two measures of the same row.
RATIOS = {
    "rental_rate": ("rental_count", "total_listings"),
    "anomaly_rate": ("anomaly_count", "total_listings"),
    **{name: (name, "total_listings") for name in PRICE_BANDS},
}
# Measures over all cities: need 'ville' in the grouping.
CITY_BASELINES = {"gap_to_market", "price_index", "city_share", "city_rank_price", "city_rank_volume"}
TOP_PLACES = {"top_city", "top_district"}
# Measures against earlier months: need 'year' and 'month' in the grouping.
TIME_MEASURES = {*VOLUME_TRENDS, *PRICE_TRENDS}
CALENDAR = {"year", "quarter", "month", "date_publication"}
ALL_MEASURES = (
    list(AGGREGATES) + list(FIXED) + ["rental_rate", "anomaly_rate", "median_price", "city_count",
                                                   "districts_per_city"] + sorted(CITY_BASELINES) + sorted(TOP_PLACES) + sorted(TIME_MEASURES)
)


def _apply_where(model: DataFrame, where: dict | None, skip: set[str] = frozenset()) -> DataFrame:
    for col, pred in (where or {}).items():
        if col in skip:
            continue
        if isinstance(pred, Column):
            model = model.where(pred)
        elif isinstance(pred, (list, tuple, set)):
            model = model.where(F.col(col).isin(list(pred)))
        else:
            model = model.where(F.col(col) == F.lit(pred))
    return model


def measures(model: DataFrame, names: list[str], by: list[str] | None = None, where: dict | None = None,
             wh: Warehouse | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Evaluate ``names`` per ``by`` group under ``where`` filters (column -> value, list or Column).

    Returns one row per group that has model rows, with one column per measure.
    ``wh`` is needed for the dimension counts ``city_count`` and ``districts_per_city``.
    ``prices`` are the rows of ``model`` with the columns that the median price needs, where these take fewer joins.
    Measures that fix a column ignore a grouping by it and the filter listed under
    its name; all-cities baselines and ranks are computed before a city filter,
    which then selects rows. Measures against earlier months need ``year`` and ``month`` in
    ``by``, follow all other keys and filters, and look beyond filters on time.
    """
    by = list(by or [])
    where = dict(where or {})
    baselines = CITY_BASELINES & set(names)
    # All-cities baselines see every city: a city filter applies after them.
    city_filter = {"ville": where.pop("ville")} if baselines and "ville" in where else {}
    rows = _apply_where(model, where)
    # Base aggregates of the row itself, including those ratios and baselines need.
    need = set(names)
    for n in names:
        if n in RATIOS:
            need.update(RATIOS[n])
    if need & {"gap_to_market", "city_rank_price"}:
        need.update({"avg_price", "total_listings"})
    if need & {"city_share", "city_rank_volume"}:
        need.add("total_listings")
    if "price_index" in need:
        need.update({"avg_unit_price", "_sum_unit", "_n_unit"})
    if "gap_to_market" in need:
        need.update({"_sum_price", "_n_price"})
    extra = {"_sum_price": F.sum("prix"), "_n_price": F.count("prix"), "_sum_unit": F.sum("prix_par_m2"),
             "_n_unit": F.count("prix_par_m2")}
    aggs = [AGGREGATES[n]().alias(n) for n in AGGREGATES if n in need]
    aggs += [extra[n].alias(n) for n in extra if n in need]
    # Measures that fix a column are part of the same aggregate, unless the column is grouped or
    # filtered: those are aggregated without that key and filter, and joined back.
    cleared: dict[frozenset, list[str]] = {}
    for n in FIXED:
        if n in need:
            cleared.setdefault(frozenset(FIXED[n][0]) & {*by, *where}, []).append(n)
    aggs += [_fixed_agg(n).alias(n) for n in cleared.pop(frozenset(), [])]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("total_listings")]
    out = rows.groupBy(*by).agg(*aggs)
    for columns, fixed in cleared.items():
        keys = [k for k in by if k not in columns]
        apart = _apply_where(model, where, skip=columns).groupBy(*keys).agg(*[_fixed_agg(n).alias(n) for n in fixed])
        out = join_null_safe(out, apart, keys, "left")
        for n in fixed:
            if FIXED[n][1] is None:
                out = out.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("long"))
    for n, (a, b) in RATIOS.items():
        if n in need:
            out = out.withColumn(n, F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")))
    if "median_price" in need:
        med = exact_quantiles(rows if prices is None else _apply_where(prices, where), "prix", [0.5], by=by).select(*by, F.col("value").alias("median_price"))
        out = join_null_safe(out, med, by, "left")
    if need & TOP_PLACES:
        out = join_null_safe(out, top_places(rows, by).select(*by, *sorted(need & TOP_PLACES)), by, "left")
    if trends := need & TIME_MEASURES:
        if not {"year", "month"} <= set(by):
            raise ValueError("time measures need a grouping by year and month")
        # A month is compared with months outside a filter on time as well.
        groups = [k for k in by if k not in CALENDAR]
        found = monthly_trends(daily_totals(_apply_where(model, where, skip=CALENDAR), groups), groups)
        out = join_null_safe(out, found.select(*groups, "year", "month", *sorted(trends)), [*groups, "year", "month"], "left")
    if "city_count" in need:
        if wh is None:
            raise ValueError("city_count needs the warehouse")
        n_cities = wh.tables["subdim_ville"].agg(F.count(F.lit(1)).alias("city_count"))
        out = attach_row(out, n_cities)
    if "districts_per_city" in need:
        if wh is None or "ville" not in by:
            raise ValueError("districts_per_city needs the warehouse and a grouping by ville")
        per_city = (
            wh.tables["dim_localisation"].join(wh.tables["subdim_ville"], "ville_id")
            .groupBy("ville").agg(F.count(F.lit(1)).alias("districts_per_city"))
        )
        out = out.join(per_city, "ville", "left").withColumn(
            "districts_per_city", F.coalesce("districts_per_city", F.lit(0)).cast("long")
        )
    if baselines:
        if "ville" not in by:
            raise ValueError("city baselines need a grouping by ville")
        others = [k for k in by if k != "ville"]
        # One row per city and other keys: small enough for a window per other-key group.
        w = Window.partitionBy(*others) if others else Window.partitionBy(F.lit(0))
        if "gap_to_market" in baselines:
            market = F.try_divide(F.sum("_sum_price").over(w), F.sum("_n_price").over(w).cast("double"))
            out = out.withColumn("gap_to_market", F.col("avg_price") - market)
        if "price_index" in baselines:
            market_u = F.try_divide(F.sum("_sum_unit").over(w), F.sum("_n_unit").over(w).cast("double"))
            out = out.withColumn("price_index", F.try_divide(F.col("avg_unit_price"), market_u))
        if "city_share" in baselines:
            out = out.withColumn(
                "city_share", F.try_divide(F.col("total_listings").cast("double"), F.sum("total_listings").over(w).cast("double"))
            )
        if "city_rank_price" in baselines:
            r = F.dense_rank().over(w.orderBy(F.col("avg_price").desc_nulls_last()))
            out = out.withColumn("city_rank_price", F.when(F.col("avg_price").isNotNull(), r).cast("int"))
        if "city_rank_volume" in baselines:
            out = out.withColumn(
                "city_rank_volume", F.dense_rank().over(w.orderBy(F.col("total_listings").desc())).cast("int")
            )
    out = _apply_where(out, city_filter)
    for n in ("total_listings", "anomaly_count", "luxury_count", "clean_listings", "cities"):
        if n in out.columns:
            out = out.withColumn(n, F.col(n).cast("long"))
    return out.select(*by, *names)


def _fixed_agg(name: str) -> Column:
    values, averaged = FIXED[name]
    holds = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()])
    return F.avg(F.when(holds, F.col(averaged))) if averaged else F.count_if(holds)


def report(wh: Warehouse, names: list[str], by: list[str]) -> DataFrame:
    """Measures of the whole warehouse per ``by`` group, joining only the dimensions that they need."""
    need = {*names, *(part for n in names for part in RATIOS.get(n, ()))}
    columns = {*FACT_VALUES, *by, *(c for n in need if n in FIXED for c in FIXED[n][0])}
    if need & {"cities", *TOP_PLACES}:
        columns.add("ville")
    if "top_district" in need:
        columns.add("quartier")
    if need & TIME_MEASURES:
        columns.add("date_publication")
    model = measure_model(wh, *columns)
    if columns & {"is_anomaly", "prix_par_m2_broken"} and any(set(by) & set(FIXED[n][0]) for n in need if n in FIXED):
        # Measures that fix a grouped column take a pass of their own: the long anomaly table is joined once for all passes.
        model = materialize(model)
    return measures(model, names, by, wh=wh, prices=measure_model(wh, *by, "prix"))


KPI_MEASURES = [
    "total_listings", "avg_price", "median_price", "avg_area", "avg_unit_price", "city_count", "sale_count",
    "rental_count", "rental_rate", "anomaly_count", "anomaly_rate", "luxury_count", "avg_sale_price",
    "avg_rental_price", "clean_avg_price", "clean_unit_price",
]


def kpi_overview(wh: Warehouse) -> DataFrame:
    return report(wh, KPI_MEASURES, [])


def transaction_filter_counts(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "sale_count", "rental_count", "rental_rate", "avg_sale_price",
                       "avg_rental_price"], ["transaction"])


def price_by_city(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "avg_price", "median_price", "avg_unit_price", "gap_to_market",
                       "price_index"], ["ville"])


def city_rankings(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "avg_price", "city_rank_price", "city_rank_volume", "city_share",
                       "districts_per_city"], ["ville"])


def price_band_shares_by_city(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", *PRICE_BANDS], ["ville"])


def clean_unit_price_by_city(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "clean_listings", "clean_unit_price"], ["ville"])


def avg_area_by_type(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "avg_area", "avg_price"], ["type_bien"])


def city_share_by_transaction(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "city_share", "city_rank_volume"], ["ville", "transaction"])


def anomaly_rate_by_city(wh: Warehouse) -> DataFrame:
    """Data quality per city: listings, anomalies and their share, and the average price without anomalies."""
    return report(wh, ["total_listings", "anomaly_count", "anomaly_rate", "clean_avg_price"], ["ville"])


def avg_price_by_district(wh: Warehouse) -> DataFrame:
    return report(wh, ["total_listings", "avg_price", "cities"], ["quartier"])


def top_places(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the city with most listings and the district with the highest average price; ties take the first by name."""
    cities = rows.groupBy(*{**dict.fromkeys(by), "ville": None}).agg(F.count(F.lit(1)).alias("_n"))
    districts = rows.groupBy(*{**dict.fromkeys(by), "quartier": None}).agg(F.avg("prix").alias("_p")).where("_p is not null")
    city = cities.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("ville").alias("v"))).alias("c"))
    district = districts.groupBy(*by).agg(F.min(F.struct((-F.col("_p")).alias("k"), F.col("quartier").alias("v"))).alias("d"))
    both = join_null_safe(city, district, by, "left")
    return both.select(*by, F.col("c.v").alias("top_city"), (-F.col("c.k")).cast("long").alias("top_city_listings"),
                       F.col("d.v").alias("top_district"), (-F.col("d.k")).cast("double").alias("top_district_avg_price"))


def top_city_and_district(wh: Warehouse) -> DataFrame:
    """Per transaction and overall (transaction null): the busiest city and the priciest district."""
    model = measure_model(wh, "transaction", "ville", "quartier", "prix")
    overall = top_places(model, []).withColumn("transaction", F.lit(None).cast("string"))
    return top_places(model, ["transaction"]).unionByName(overall)


#: Measures that quality pages show next to the columns they fix.
QUALITY_MEASURES = ["total_listings", "anomaly_count", "anomaly_rate", "luxury_count", *PRICE_BANDS, "clean_avg_price", "clean_unit_price", "top_city", "top_district"]


def quality_and_band_measures(wh: Warehouse) -> DataFrame:
    """Quality and price-band measures grouped by each of the columns that they fix, one row per column and member."""
    columns = ["is_anomaly", "prix_par_m2_broken", "luxury", "prix_category"]
    model = materialize(measure_model(wh, *columns, "ville", "quartier", *FACT_VALUES))
    parts = [measures(model, QUALITY_MEASURES, [c]).select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("member"), *QUALITY_MEASURES) for c in columns]
    return reduce(DataFrame.unionByName, parts)


#: Property types with columns of their own in the price matrix; all others are pooled.
MATRIX_TYPES = ["appartement", "villa", "terrain", "duplex", "bureau", "studio", "riad", "local commercial"]


def city_type_price_matrix(wh: Warehouse) -> DataFrame:
    """Per city, the listings, average price and average unit price of each property type, of all others and in total."""
    kind = F.col("type_bien")
    members = {t.replace(" ", "_"): kind == t for t in MATRIX_TYPES} | {"other": ~kind.isin(MATRIX_TYPES), "total": F.lit(True)}
    columns = []
    for name, holds in members.items():
        columns += [F.count_if(holds).alias(f"{name}_listings"), F.avg(F.when(holds, F.col("prix"))).alias(f"{name}_avg_price"),
                    F.avg(F.when(holds, F.col("prix_par_m2"))).alias(f"{name}_avg_unit_price")]
    return measure_model(wh, "ville", "type_bien", "prix", "prix_par_m2").groupBy("ville").agg(*columns)


# ---------------------------------------------------------------- trends


def monthly_volume_trend(wh: Warehouse) -> DataFrame:
    model = measure_model(wh, "date_publication", "prix")
    return monthly_trends(materialize(daily_totals(model))).select("year", "month", "total_listings", *VOLUME_TRENDS)


def monthly_price_trend(wh: Warehouse) -> DataFrame:
    model = measure_model(wh, "date_publication", "prix")
    return monthly_trends(materialize(daily_totals(model))).select("year", "month", "avg_price", *PRICE_TRENDS)


def monthly_trend_cube(wh: Warehouse) -> DataFrame:
    """Monthly volume and price trends for every combination of city, property type and transaction."""
    model = measure_model(wh, *SEGMENT, "date_publication", "prix")
    return trend_cube(materialize(daily_totals(model, SEGMENT))).select(
        *SEGMENT, "year", "month", "total_listings", *VOLUME_TRENDS, "avg_price", *PRICE_TRENDS)


def monthly_anomaly_trend(wh: Warehouse) -> DataFrame:
    return monthly_anomalies(measure_model(wh, "year", "month", "is_anomaly"))


def monthly_trend_by_city(wh: Warehouse) -> DataFrame:
    m = measure_model(wh, "ville", "year", "month", "prix")
    # One pass over the facts; the rest reads one row per city and month.
    agg = materialize(m.groupBy("ville", month_index(F.col("year"), F.col("month")).alias("mi")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prix").alias("avg_price")
    ))
    bounds = agg.agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
    # Each city with facts, exploded over the months of the span (one small bounds row broadcast).
    grid = attach_row(agg.select("ville").distinct(), bounds).select("ville", F.explode(F.sequence("lo", "hi")).alias("mi"))
    g = join_null_safe(grid, agg, ["ville", "mi"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("ville").orderBy("mi")
    prior = F.coalesce(F.lag("n", 12).over(w), F.lit(0)).cast("long")
    g = g.withColumn("volume_prior_year", prior)
    return g.select(
        "ville", (F.floor(F.col("mi") / 12)).cast("int").alias("year"), (F.col("mi") % 12 + 1).cast("int").alias("month"),
        F.col("n").alias("total_listings"), "avg_price", "volume_prior_year",
        F.try_divide((F.col("n") - F.col("volume_prior_year")).cast("double"),
                     F.col("volume_prior_year").cast("double")).alias("volume_yoy"),
    )


def presentation_view(flat: DataFrame) -> DataFrame:
    """Report-ready rows: positive ratios only, period labels, French month labels, band order, district names."""
    months = ["janv.", "févr.", "mars", "avr.", "mai", "juin", "juil.", "août", "sept.", "oct.", "nov.", "déc."]
    bands = ["economique", "moyen", "haut_standing", "luxe"]
    f = flat.where(F.col("prix_par_m2").isNull() | (F.col("prix_par_m2") > 0))
    label = F.element_at(F.array(*[F.lit(x) for x in months]), F.col("month"))
    return f.select(
        F.col("annonce_id").cast("string").alias("annonce_id"), "date_publication",
        *[F.col(c).cast("int").alias(c) for c in ("year", "quarter", "month", "day")],
        "ville",
        F.when(F.col("quartier") == "unknown", F.lit("Non spécifié")).otherwise(F.col("quartier")).alias("quartier"),
        "type_bien", "transaction", "prix_category", "surface_category",
        F.col("luxury").cast("boolean").alias("luxury"), F.col("is_anomaly").cast("boolean").alias("is_anomaly"),
        *[F.col(c).cast("double").alias(c) for c in ("prix", "surface", "prix_par_m2")],
        F.concat(F.col("year").cast("string"), F.lit(" T"), F.col("quarter").cast("string")).alias("periode_label"),
        F.concat(label, F.lit(" "), F.col("year").cast("string")).alias("mois_label"),
        (F.col("year") * 100 + F.col("month")).cast("int").alias("mois_tri"),
        F.coalesce(F.array_position(F.array(*[F.lit(b) for b in bands]), F.col("prix_category")).cast("int"), F.lit(0)).alias("ordre_prix"),
    )
