"""Cross-check SQL (DuckDB dialect) for the measures, checks and profiles, over a view ``listings_raw``.

Written independently of the Spark jobs, one plain aggregate or join per
rule, for comparison on small inputs.
"""

from __future__ import annotations

from bayt.plans.listings_sql import CANONICAL_CITY_EXPR, SILVER_STEPS_SQL
from bayt.plans.warehouse_sql import GOLD_STEPS_SQL

_LISTING = [
    "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction",
    "prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction",
]

# Gold steps plus the measure model: facts with dimension attributes, unit price null or positive.
MODEL_STEPS_SQL = GOLD_STEPS_SQL + """,
model AS (
  SELECT f.annonce_id, d.date_publication, d.year, d.month, d.quarter, l.ville, l.quartier, b.type_bien,
         t.transaction, c.prix_category, c.surface_category, c.luxury, a.is_anomaly, j.prix_par_m2_broken,
         CAST(f.prix AS DOUBLE) AS prix, CAST(f.surface AS DOUBLE) AS surface, CAST(f.prix_par_m2 AS DOUBLE) AS prix_par_m2
  FROM fact_annonces f
  JOIN dim_date d USING (date_id) JOIN loc_nk l USING (localisation_id) JOIN bien_nk b USING (bien_id)
  JOIN dim_transaction t USING (transaction_id) JOIN dim_category c USING (prix_category_id)
  JOIN dim_anomalies a USING (anomalie_id) JOIN subdim_anomalie_detail j ON j.detail_id = a.detail_id
  WHERE f.prix_par_m2 IS NULL OR f.prix_par_m2 > 0
),
bounds AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM model),
spine AS (
  SELECT mi, CAST(floor(mi / 12) AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(lo, hi)) AS mi FROM bounds WHERE lo IS NOT NULL)
)
"""

KPI_OVERVIEW_SQL = MODEL_STEPS_SQL + """
SELECT count(*) AS total_listings, avg(prix) AS avg_price, quantile_cont(prix, 0.5) AS median_price,
  avg(surface) AS avg_area, avg(prix_par_m2) AS avg_unit_price,
  (SELECT count(*) FROM subdim_ville) AS city_count,
  count(*) FILTER (WHERE transaction = 'vente') AS sale_count,
  count(*) FILTER (WHERE transaction = 'location') AS rental_count,
  (count(*) FILTER (WHERE transaction = 'location')) / NULLIF(count(*), 0)::DOUBLE AS rental_rate,
  count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
  (count(*) FILTER (WHERE is_anomaly)) / NULLIF(count(*), 0)::DOUBLE AS anomaly_rate,
  count(*) FILTER (WHERE luxury) AS luxury_count,
  avg(prix) FILTER (WHERE transaction = 'vente') AS avg_sale_price,
  avg(prix) FILTER (WHERE transaction = 'location') AS avg_rental_price,
  avg(prix) FILTER (WHERE NOT is_anomaly) AS clean_avg_price,
  avg(prix_par_m2) FILTER (WHERE NOT is_anomaly AND NOT prix_par_m2_broken) AS clean_unit_price
FROM model"""

TRANSACTION_FILTER_COUNTS_SQL = MODEL_STEPS_SQL + """,
g AS (SELECT count(*) FILTER (WHERE transaction = 'vente') AS sc, count(*) FILTER (WHERE transaction = 'location') AS rc,
             avg(prix) FILTER (WHERE transaction = 'vente') AS sp, avg(prix) FILTER (WHERE transaction = 'location') AS rp
      FROM model)
SELECT m.transaction, count(*) AS total_listings, any_value(g.sc) AS sale_count, any_value(g.rc) AS rental_count,
       any_value(g.rc) / count(*)::DOUBLE AS rental_rate, any_value(g.sp) AS avg_sale_price, any_value(g.rp) AS avg_rental_price
FROM model m CROSS JOIN g GROUP BY m.transaction"""

PRICE_BY_CITY_SQL = MODEL_STEPS_SQL + """
SELECT ville, count(*) AS total_listings, avg(prix) AS avg_price, quantile_cont(prix, 0.5) AS median_price,
  avg(prix_par_m2) AS avg_unit_price,
  avg(prix) - (SELECT avg(prix) FROM model) AS gap_to_market,
  avg(prix_par_m2) / NULLIF((SELECT avg(prix_par_m2) FROM model), 0) AS price_index
FROM model GROUP BY ville"""

CITY_RANKINGS_SQL = MODEL_STEPS_SQL + """,
c AS (SELECT ville, count(*) AS n, avg(prix) AS p FROM model GROUP BY ville)
SELECT ville, n AS total_listings, p AS avg_price,
  CAST(CASE WHEN p IS NOT NULL THEN dense_rank() OVER (ORDER BY p DESC NULLS LAST) END AS INTEGER) AS city_rank_price,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS city_rank_volume,
  n / (SELECT count(*) FROM model)::DOUBLE AS city_share,
  (SELECT count(*) FROM loc_nk l WHERE l.ville = c.ville) AS districts_per_city
FROM c"""

PRICE_BAND_SHARES_BY_CITY_SQL = MODEL_STEPS_SQL + """
SELECT ville, count(*) AS total_listings,
  count(*) FILTER (WHERE prix_category = 'economique') / count(*)::DOUBLE AS share_economy,
  count(*) FILTER (WHERE prix_category = 'moyen') / count(*)::DOUBLE AS share_mid,
  count(*) FILTER (WHERE prix_category = 'haut_standing') / count(*)::DOUBLE AS share_high_end,
  count(*) FILTER (WHERE prix_category = 'luxe') / count(*)::DOUBLE AS share_top_band
FROM model GROUP BY ville"""

CLEAN_UNIT_PRICE_BY_CITY_SQL = MODEL_STEPS_SQL + """
SELECT ville, count(*) AS total_listings,
  count(*) FILTER (WHERE NOT is_anomaly AND NOT prix_par_m2_broken) AS clean_listings,
  avg(prix_par_m2) FILTER (WHERE NOT is_anomaly AND NOT prix_par_m2_broken) AS clean_unit_price
FROM model GROUP BY ville"""

ANOMALY_RATE_BY_CITY_SQL = MODEL_STEPS_SQL + """
SELECT ville, count(*) AS total_listings, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
  count(*) FILTER (WHERE is_anomaly) / count(*)::DOUBLE AS anomaly_rate,
  avg(prix) FILTER (WHERE NOT is_anomaly) AS clean_avg_price
FROM model GROUP BY ville"""

AVG_AREA_BY_TYPE_SQL = MODEL_STEPS_SQL + """
SELECT type_bien, count(*) AS total_listings, avg(surface) AS avg_area, avg(prix) AS avg_price FROM model GROUP BY type_bien"""

CITY_SHARE_BY_TRANSACTION_SQL = MODEL_STEPS_SQL + """,
c AS (SELECT ville, transaction, count(*) AS n FROM model GROUP BY ville, transaction)
SELECT ville, transaction, n AS total_listings,
  n / (SELECT count(*) FROM model m WHERE m.transaction = c.transaction)::DOUBLE AS city_share,
  CAST(dense_rank() OVER (PARTITION BY transaction ORDER BY n DESC) AS INTEGER) AS city_rank_volume
FROM c"""

AVG_PRICE_BY_DISTRICT_SQL = MODEL_STEPS_SQL + """
SELECT quartier, count(*) AS total_listings, avg(prix) AS avg_price, count(DISTINCT ville) AS cities FROM model GROUP BY quartier"""

TOP_CITY_AND_DISTRICT_SQL = MODEL_STEPS_SQL + """,
tx AS (SELECT DISTINCT transaction FROM model UNION ALL SELECT NULL),
cn AS (SELECT t.transaction, m.ville, count(*) AS n FROM tx t JOIN model m ON t.transaction IS NULL OR m.transaction = t.transaction GROUP BY ALL),
dp AS (SELECT t.transaction, m.quartier, avg(m.prix) AS p FROM tx t JOIN model m ON t.transaction IS NULL OR m.transaction = t.transaction GROUP BY ALL),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction ORDER BY n DESC, ville) AS rn FROM cn) WHERE rn = 1),
td AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction ORDER BY p DESC, quartier) AS rn FROM dp WHERE p IS NOT NULL) WHERE rn = 1)
SELECT t.transaction, tc.ville AS top_city, tc.n AS top_city_listings, td.quartier AS top_district, td.p AS top_district_avg_price
FROM tx t LEFT JOIN tc ON tc.transaction IS NOT DISTINCT FROM t.transaction
LEFT JOIN td ON td.transaction IS NOT DISTINCT FROM t.transaction"""

MONTHLY_VOLUME_TREND_SQL = MODEL_STEPS_SQL + """,
cnt AS (SELECT year * 12 + month - 1 AS mi, count(*) AS n FROM model GROUP BY 1),
s AS (SELECT spine.*, coalesce(cnt.n, 0) AS n FROM spine LEFT JOIN cnt USING (mi))
SELECT s.year, s.month, s.n AS total_listings,
  (s.n - coalesce(p.n, 0)) / NULLIF(coalesce(p.n, 0), 0)::DOUBLE AS volume_mom,
  (SELECT sum(x.n) FROM s x WHERE x.year = s.year AND x.mi <= s.mi) AS volume_ytd,
  (SELECT sum(x.n) FROM s x WHERE x.year = s.year AND (x.month - 1) // 3 = (s.month - 1) // 3 AND x.mi <= s.mi) AS volume_qtd,
  coalesce(y.n, 0) AS volume_prior_year,
  (s.n - coalesce(y.n, 0)) / NULLIF(coalesce(y.n, 0), 0)::DOUBLE AS volume_yoy,
  s.n - coalesce(y.n, 0) AS volume_delta_yoy
FROM s LEFT JOIN s p ON p.mi = s.mi - 1 LEFT JOIN s y ON y.mi = s.mi - 12"""

MONTHLY_PRICE_TREND_SQL = MODEL_STEPS_SQL + """,
pm AS (SELECT year * 12 + month - 1 AS mi, sum(prix) AS sp, count(prix) AS cp FROM model GROUP BY 1),
s AS (SELECT spine.*, coalesce(pm.sp, 0) AS sp, coalesce(pm.cp, 0) AS cp FROM spine LEFT JOIN pm USING (mi)),
daily AS (SELECT date_publication AS d, avg(prix) AS dm FROM model WHERE prix IS NOT NULL GROUP BY 1),
mov AS (
  SELECT s.mi, avg(daily.dm) AS mv FROM s JOIN daily
    ON year(daily.d) * 12 + month(daily.d) - 1 BETWEEN s.mi - 2 AND s.mi
  GROUP BY s.mi
)
SELECT s.year, s.month, s.sp / NULLIF(s.cp, 0) AS avg_price,
  (SELECT sum(x.sp) FROM s x WHERE x.year = s.year AND x.mi <= s.mi) / NULLIF((SELECT sum(x.cp) FROM s x WHERE x.year = s.year AND x.mi <= s.mi), 0) AS avg_price_ytd,
  (s.sp / NULLIF(s.cp, 0) - y.sp / NULLIF(y.cp, 0)) / NULLIF(y.sp / NULLIF(y.cp, 0), 0) AS price_yoy,
  mov.mv AS price_moving_avg_3m
FROM s LEFT JOIN s y ON y.mi = s.mi - 12 LEFT JOIN mov ON mov.mi = s.mi"""

MONTHLY_TREND_BY_CITY_SQL = MODEL_STEPS_SQL + """,
grid AS (SELECT c.ville, spine.mi, spine.year, spine.month FROM (SELECT DISTINCT ville FROM model) c CROSS JOIN spine),
agg AS (SELECT ville, year * 12 + month - 1 AS mi, count(*) AS n, avg(prix) AS p FROM model GROUP BY ALL),
g AS (SELECT grid.*, coalesce(agg.n, 0) AS n, agg.p FROM grid LEFT JOIN agg ON agg.ville = grid.ville AND agg.mi = grid.mi)
SELECT g.ville, g.year, g.month, g.n AS total_listings, g.p AS avg_price, coalesce(y.n, 0) AS volume_prior_year,
  (g.n - coalesce(y.n, 0)) / NULLIF(coalesce(y.n, 0), 0)::DOUBLE AS volume_yoy
FROM g LEFT JOIN g y ON y.ville = g.ville AND y.mi = g.mi - 12"""

MONTHLY_ANOMALY_TREND_SQL = MODEL_STEPS_SQL + """,
cnt AS (SELECT year * 12 + month - 1 AS mi, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS a FROM model GROUP BY 1),
s AS (SELECT spine.*, coalesce(cnt.n, 0) AS n, coalesce(cnt.a, 0) AS a, cnt.a / cnt.n::DOUBLE AS r FROM spine LEFT JOIN cnt USING (mi))
SELECT s.year, s.month, s.n AS total_listings, s.a AS anomaly_count, s.r AS anomaly_rate,
  (s.a - coalesce(y.a, 0)) / NULLIF(coalesce(y.a, 0), 0)::DOUBLE AS anomaly_count_yoy, (s.r - y.r) / NULLIF(y.r, 0) AS anomaly_rate_yoy
FROM s LEFT JOIN s y ON y.mi = s.mi - 12"""

PRESENTATION_VIEW_SQL = GOLD_STEPS_SQL + """
SELECT annonce_id, date_publication, year, quarter, month, day, ville,
  CASE WHEN quartier = 'unknown' THEN 'Non spécifié' ELSE quartier END AS quartier,
  type_bien, transaction, prix_category, surface_category, luxury, is_anomaly, prix, surface, prix_par_m2,
  CAST(year AS VARCHAR) || ' T' || CAST(quarter AS VARCHAR) AS periode_label,
  ['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', 'sept.', 'oct.', 'nov.', 'déc.'][month] || ' ' || CAST(year AS VARCHAR) AS mois_label,
  CAST(year * 100 + month AS INTEGER) AS mois_tri,
  CAST(CASE prix_category WHEN 'economique' THEN 1 WHEN 'moyen' THEN 2 WHEN 'haut_standing' THEN 3 WHEN 'luxe' THEN 4 ELSE 0 END AS INTEGER) AS ordre_prix
FROM flat WHERE prix_par_m2 IS NULL OR prix_par_m2 > 0"""

# ---------------------------------------------------------------- checks

CHECK_ROW_COUNTS_SQL = GOLD_STEPS_SQL + """
SELECT 'volume' AS family, 'fact_vs_silver' AS "check", s.n AS silver_rows, f.n AS fact_rows, s.n - f.n AS observed,
       f.n > 0 AND f.n <= s.n AS passed
FROM (SELECT count(*) AS n FROM silver) s, (SELECT count(*) AS n FROM fact_annonces) f"""

CHECK_NON_EMPTY_SQL = GOLD_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT 'volume' AS family, '{t}' AS \"check\", count(*) AS observed, count(*) > 0 AS passed FROM {t}"
    for t in ["dim_date", "dim_localisation", "dim_bien", "dim_transaction", "dim_category", "dim_anomalies",
              "subdim_ville", "subdim_quartier", "subdim_type_bien"]
)

_FK = [("date_id", "dim_date"), ("localisation_id", "dim_localisation"), ("bien_id", "dim_bien"),
       ("transaction_id", "dim_transaction"), ("prix_category_id", "dim_category"), ("anomalie_id", "dim_anomalies")]
CHECK_FOREIGN_KEYS_SQL = GOLD_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT 'foreign_keys' AS family, '{c}' AS \"check\", count(*) AS observed, count(*) = 0 AS passed "
    f"FROM fact_annonces f WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} d WHERE d.{c} = f.{c})"
    for c, p in _FK
)

_RANGES = [("prix > 0", "prix <= 0"), ("surface > 0", "surface <= 0"), ("age_estime >= 0", "age_estime < 0"),
           ("prix_par_m2 > 0", "prix_par_m2 <= 0"), ("nb_chambres >= 0", "nb_chambres < 0"), ("no negative price", "prix < 0")]
CHECK_RANGES_SQL = SILVER_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT 'ranges' AS family, '{n}' AS \"check\", count(*) AS observed, count(*) = 0 AS passed FROM silver WHERE {cond}"
    for n, cond in _RANGES
)

_NN = ["annonce_id", "date_id", "localisation_id", "bien_id", "transaction_id", "prix_category_id", "prix", "surface"]
CHECK_NOT_NULL_SQL = GOLD_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT 'nulls' AS family, '{c}' AS \"check\", count(*) AS observed, count(*) = 0 AS passed FROM fact_annonces WHERE {c} IS NULL"
    for c in _NN
)

CHECK_UNIQUE_SQL = GOLD_STEPS_SQL + """
SELECT 'duplicates' AS family, 'silver_annonce_id' AS "check", count(*) - count(DISTINCT annonce_id) AS observed,
       count(*) - count(DISTINCT annonce_id) = 0 AS passed FROM silver
UNION ALL SELECT 'duplicates', 'fact_annonce_id', count(*) - count(DISTINCT annonce_id), count(*) - count(DISTINCT annonce_id) = 0 FROM fact_annonces
UNION ALL SELECT 'duplicates', 'subdim_ville', count(*) - count(DISTINCT ville), count(*) - count(DISTINCT ville) = 0 FROM subdim_ville"""

_REQUIRED = [
    "prix_par_m2", "prix_par_m2_broken", "age_estime", "categorie_prix", "categorie_surface", "year", "month",
    "quarter", "day", "is_anomaly", "luxury", "suspicious_price", "suspicious_surface", "prix_outlier",
    "surface_outlier", "nb_chambres_outlier", "etage_outlier",
]
CHECK_REQUIRED_COLUMNS_SQL = SILVER_STEPS_SQL + """
SELECT 'columns' AS family, name AS "check", CAST(count(c.column_name) AS BIGINT) AS observed, count(c.column_name) > 0 AS passed
FROM (SELECT unnest([""" + ", ".join(f"'{c}'" for c in _REQUIRED) + """]) AS name) r
LEFT JOIN (SELECT column_name FROM (DESCRIBE SELECT * FROM silver)) c ON c.column_name = r.name
GROUP BY name"""

WAREHOUSE_SUMMARY_SQL = GOLD_STEPS_SQL + """
SELECT (SELECT count(*) FROM silver) AS silver_rows, count(*) AS fact_rows,
  count(*) FILTER (WHERE a.is_anomaly) AS anomalies,
  100.0 * count(*) FILTER (WHERE a.is_anomaly) / NULLIF(count(*), 0) AS anomaly_pct,
  (SELECT count(*) FROM subdim_ville) AS cities, (SELECT count(*) FROM dim_date) AS dates,
  min(f.prix) AS min_price, max(f.prix) AS max_price,
  CAST(round(avg(CAST(f.prix AS DOUBLE))) AS DECIMAL(15,0)) AS avg_price
FROM fact_annonces f LEFT JOIN dim_anomalies a USING (anomalie_id)"""

RUN_VALIDATION_SQL = GOLD_STEPS_SQL + f""",
checks AS (
  {CHECK_ROW_COUNTS_SQL[len(GOLD_STEPS_SQL):].replace('"check", s.n AS silver_rows, f.n AS fact_rows, s.n - f.n AS observed', '"check", s.n - f.n AS observed')}
  UNION ALL {CHECK_NON_EMPTY_SQL[len(GOLD_STEPS_SQL):]}
  UNION ALL {CHECK_FOREIGN_KEYS_SQL[len(GOLD_STEPS_SQL):]}
  UNION ALL {CHECK_RANGES_SQL[len(SILVER_STEPS_SQL):]}
  UNION ALL {CHECK_NOT_NULL_SQL[len(GOLD_STEPS_SQL):]}
  UNION ALL {CHECK_UNIQUE_SQL[len(GOLD_STEPS_SQL):]}
  UNION ALL SELECT 'columns', unnest([{", ".join(f"'{c}'" for c in _REQUIRED)}]), 1, true
)
SELECT family, count(*) AS checks, count(*) FILTER (WHERE NOT passed) AS failed, count(*) FILTER (WHERE NOT passed) = 0 AS passed
FROM checks GROUP BY family
UNION ALL SELECT 'overall', count(*), count(*) FILTER (WHERE NOT passed), count(*) FILTER (WHERE NOT passed) = 0 FROM checks"""

# ---------------------------------------------------------------- profiles

NULL_PROFILE_SQL = SILVER_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) / NULLIF(count(*), 0)::DOUBLE AS null_share FROM bronze"
    for c in _LISTING
)

DUPLICATE_COUNT_SQL = SILVER_STEPS_SQL + f"""
SELECT (SELECT count(*) FROM bronze) AS rows, CAST(13 AS INTEGER) AS columns,
  (SELECT count(*) FROM bronze) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_LISTING)} FROM bronze)) AS duplicate_rows,
  (SELECT count(annonce_id) - count(DISTINCT annonce_id) FROM bronze) AS duplicate_ids"""

VALUE_COUNTS_SQL = SILVER_STEPS_SQL + """,
vc AS (
  SELECT 'ville' AS column_name, ville AS value, count(*) AS n FROM silver GROUP BY ville
  UNION ALL SELECT 'type_bien', type_bien, count(*) FROM silver GROUP BY type_bien
  UNION ALL SELECT 'transaction', transaction, count(*) FROM silver GROUP BY transaction
)
SELECT column_name, value, n AS count, n / (SELECT count(*) FROM silver)::DOUBLE AS share,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS position
FROM vc"""

_DESCRIBED = ["prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction", "prix_par_m2", "age_estime"]
DESCRIBE_NUMERIC_SQL = SILVER_STEPS_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM silver"
    for c in _DESCRIBED
)

DISTINCT_CITIES_SQL = SILVER_STEPS_SQL + """,
sp AS (SELECT canon, count(*) AS n FROM (
  SELECT DISTINCT ville AS raw, """ + CANONICAL_CITY_EXPR + """ AS canon FROM bronze WHERE ville IS NOT NULL) GROUP BY canon)
SELECT v.ville, CAST(row_number() OVER (ORDER BY v.ville) AS INTEGER) AS position, coalesce(sp.n, 0) AS spellings
FROM (SELECT DISTINCT ville FROM silver WHERE ville IS NOT NULL) v LEFT JOIN sp ON sp.canon = v.ville"""

FLAG_COUNTS_SQL = SILVER_STEPS_SQL + """
SELECT count(*) AS rows, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  count(*) FILTER (WHERE prix_par_m2_broken) AS broken_ratios, count(*) FILTER (WHERE annee_construction > 2026) AS future_years,
  count(*) FILTER (WHERE prix IS NOT NULL AND surface = 0) AS undefined_ratios, count(*) FILTER (WHERE luxury) AS luxury
FROM silver"""

INSPECT_RANGE_BREAKS_SQL = SILVER_STEPS_SQL + "\n" + " UNION ALL ".join(
    [f"SELECT line_no, '{n}' AS rule, annonce_id, CAST({cond.split()[0]} AS DOUBLE) AS value FROM silver WHERE {cond}"
     for n, cond in _RANGES]
    + ["SELECT line_no, 'min surface', annonce_id, surface FROM silver WHERE surface = (SELECT min(surface) FROM silver)"]
)

SAMPLE_ROWS_SQL = SILVER_STEPS_SQL + """
SELECT line_no, annonce_id, ville, transaction, prix FROM silver
ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no LIMIT 1000"""
