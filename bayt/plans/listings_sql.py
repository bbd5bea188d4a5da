"""Cross-check SQL (DuckDB dialect) for the silver cleaning, over a view named ``listings_raw``.

These statements state the cleaning rules a second, independent way, one
window or aggregate per rule, for tests that compare them with the Spark job on
small inputs. They hold whole tables in single windows and are not meant to run
at scale.
"""

from __future__ import annotations

from bayt.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\s\x{00A0}\x{0085}\x{000B}\x{001C}-\x{001F}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    t = _trim(c)
    pat = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
    return f"CASE WHEN regexp_full_match({t}, '{pat}') THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"


_COLS = [
    "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction",
    "prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction",
]
_NUMS = ["prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction"]
_city = (
    f"CASE WHEN strip_accents(lower({_trim('ville')})) = 'casa' THEN 'casablanca' "
    f"WHEN contains(strip_accents(lower({_trim('ville')})), 'casa') THEN 'casablanca' "
    f"ELSE strip_accents(lower({_trim('ville')})) END"
)
# The canonical city of the raw ``ville`` column.
CANONICAL_CITY_EXPR = _city
_type_guess = (
    "CASE WHEN contains(lower(titre), 'villa') THEN 'villa' WHEN contains(lower(titre), 'appartement') THEN 'appartement' "
    "WHEN contains(lower(titre), 'terrain') THEN 'terrain' WHEN contains(lower(titre), 'duplex') THEN 'duplex' "
    "WHEN contains(lower(titre), 'bureau') THEN 'bureau' END"
)

# Bronze to the 32 silver columns, as a chain of named steps.
SILVER_STEPS_SQL = f"""
WITH bronze AS (
  SELECT line_no, source_file, {", ".join(_tok(c) for c in _COLS)} FROM listings_raw
),
dedup AS (
  SELECT min(line_no) AS line_no, {", ".join(_COLS)} FROM bronze GROUP BY {", ".join(_COLS)}
),
typed AS (
  SELECT line_no, annonce_id, {_date('date_publication')} AS date_publication, titre,
         {_city} AS ville, quartier,
         coalesce(lower({_trim('type_bien')}), {_type_guess}) AS type_bien,
         lower({_trim('transaction')}) AS transaction,
         {", ".join(_num(c) + " AS " + c for c in _NUMS)}
  FROM dedup
),
filled AS (
  SELECT * REPLACE (coalesce(date_publication,
      last_value(date_publication IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(date_publication IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS date_publication)
  FROM typed
),
district_counts AS (
  SELECT ville, quartier, count(*) AS c FROM typed WHERE quartier IS NOT NULL GROUP BY ville, quartier
),
district_mode AS (
  SELECT ville, quartier AS q_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY ville ORDER BY c DESC, quartier) AS rn FROM district_counts
  ) WHERE rn = 1
),
with_district AS (
  SELECT f.* REPLACE (coalesce(f.quartier, m.q_mode, 'unknown') AS quartier)
  FROM filled f LEFT JOIN district_mode m ON f.ville IS NOT DISTINCT FROM m.ville
),
tx_stats AS (
  SELECT quantile_cont(prix, 0.6) FILTER (WHERE transaction = 'location') AS r,
         quantile_cont(prix, 0.4) FILTER (WHERE transaction = 'vente') AS s
  FROM typed
),
labelled AS (
  SELECT w.* REPLACE (coalesce(w.transaction,
      CASE WHEN w.prix <= 0.5 * t.r THEN 'location' WHEN w.prix >= 2 * t.s THEN 'vente' END) AS transaction)
  FROM with_district w CROSS JOIN tx_stats t
),
kept AS (
  SELECT * FROM labelled WHERE transaction IN ('vente', 'location')
),
room_medians AS (
  SELECT ville, type_bien,
         quantile_cont(nb_chambres, 0.5) AS m_ch, quantile_cont(nb_salles_bain, 0.5) AS m_sb,
         quantile_cont(etage, 0.5) AS m_et
  FROM kept GROUP BY ville, type_bien
),
year_counts AS (
  SELECT ville, type_bien, annee_construction, count(*) AS c FROM kept
  WHERE annee_construction IS NOT NULL GROUP BY ville, type_bien, annee_construction
),
year_mode AS (
  SELECT ville, type_bien, annee_construction AS y_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY ville, type_bien ORDER BY c DESC, annee_construction) AS rn FROM year_counts
  ) WHERE rn = 1
),
base AS (
  SELECT k.line_no, k.annonce_id, k.date_publication, k.titre, k.ville, k.quartier, k.type_bien, k.transaction,
         k.prix, k.surface,
         CAST(trunc(coalesce(k.nb_chambres, m.m_ch)) AS INTEGER) AS nb_chambres,
         CAST(trunc(coalesce(k.nb_salles_bain, m.m_sb)) AS INTEGER) AS nb_salles_bain,
         CAST(trunc(coalesce(k.etage, m.m_et)) AS INTEGER) AS etage,
         CAST(trunc(coalesce(k.annee_construction, y.y_mode)) AS INTEGER) AS annee_construction
  FROM kept k
  LEFT JOIN room_medians m ON k.ville IS NOT DISTINCT FROM m.ville AND k.type_bien IS NOT DISTINCT FROM m.type_bien
  LEFT JOIN year_mode y ON k.ville IS NOT DISTINCT FROM y.ville AND k.type_bien IS NOT DISTINCT FROM y.type_bien
),
fences AS (
  SELECT
    quantile_cont(prix, 0.25) FILTER (WHERE transaction = 'vente') AS pv1,
    quantile_cont(prix, 0.75) FILTER (WHERE transaction = 'vente') AS pv3,
    quantile_cont(prix, 0.25) FILTER (WHERE transaction = 'location') AS pl1,
    quantile_cont(prix, 0.75) FILTER (WHERE transaction = 'location') AS pl3,
    quantile_cont(surface, 0.25) AS s1, quantile_cont(surface, 0.75) AS s3,
    quantile_cont(nb_chambres, 0.25) AS c1, quantile_cont(nb_chambres, 0.75) AS c3,
    quantile_cont(nb_salles_bain, 0.25) AS b1, quantile_cont(nb_salles_bain, 0.75) AS b3,
    quantile_cont(etage, 0.25) AS e1, quantile_cont(etage, 0.75) AS e3,
    quantile_cont(prix, 0.99) AS p99,
    quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.5) AS q2, quantile_cont(prix, 0.75) AS q3,
    max(prix) AS pmax
  FROM base
),
flagged AS (
  SELECT b.*,
    coalesce(CASE WHEN b.transaction = 'vente' THEN b.prix < f.pv1 - 1.5 * (f.pv3 - f.pv1) OR b.prix > f.pv3 + 1.5 * (f.pv3 - f.pv1)
                  ELSE b.prix < f.pl1 - 1.5 * (f.pl3 - f.pl1) OR b.prix > f.pl3 + 1.5 * (f.pl3 - f.pl1) END, false) AS prix_outlier,
    coalesce(b.surface < f.s1 - 1.5 * (f.s3 - f.s1) OR b.surface > f.s3 + 1.5 * (f.s3 - f.s1), false) AS surface_outlier,
    coalesce(b.nb_chambres < f.c1 - 1.5 * (f.c3 - f.c1) OR b.nb_chambres > f.c3 + 1.5 * (f.c3 - f.c1), false) AS nb_chambres_outlier,
    coalesce(b.nb_salles_bain < f.b1 - 1.5 * (f.b3 - f.b1) OR b.nb_salles_bain > f.b3 + 1.5 * (f.b3 - f.b1), false) AS nb_salles_bain_outlier,
    coalesce(b.etage < f.e1 - 1.5 * (f.e3 - f.e1) OR b.etage > f.e3 + 1.5 * (f.e3 - f.e1), false) AS etage_outlier,
    coalesce((b.nb_salles_bain = 0 AND b.surface > 30) OR (b.nb_chambres = 0 AND b.surface > 40), false) AS logic_anomaly,
    coalesce(b.prix > f.p99, false) AS luxury,
    coalesce(b.prix < 5000, false) AS suspicious_price,
    coalesce(b.surface < 15, false) AS suspicious_surface,
    CASE WHEN b.surface <> 0 THEN round_even(b.prix / b.surface * 100, 0) / 100 END AS prix_par_m2,
    CASE WHEN b.annee_construction IS NOT NULL THEN CAST(greatest(0, 2026 - b.annee_construction) AS INTEGER) END AS age_estime,
    CASE WHEN b.surface > 0 AND b.surface <= 80 THEN 'petit' WHEN b.surface > 80 AND b.surface <= 150 THEN 'moyen'
         WHEN b.surface > 150 THEN 'grand' END AS categorie_surface,
    CAST(year(b.date_publication) AS INTEGER) AS year, monthname(b.date_publication) AS month,
    'Q' || CAST(quarter(b.date_publication) AS VARCHAR) AS quarter, CAST(day(b.date_publication) AS INTEGER) AS day,
    CASE WHEN b.prix >= 0 AND b.prix <= f.q1 THEN 'economique' WHEN b.prix > f.q1 AND b.prix <= f.q2 THEN 'moyen'
         WHEN b.prix > f.q2 AND b.prix <= f.q3 THEN 'haut_standing' WHEN b.prix > f.q3 AND b.prix <= f.pmax THEN 'luxe' END AS categorie_prix
  FROM base b CROSS JOIN fences f
),
silver AS (
  SELECT line_no, annonce_id, date_publication, titre, ville, quartier, type_bien, transaction, prix, surface,
    nb_chambres, nb_salles_bain, etage, annee_construction, prix_outlier, surface_outlier, nb_chambres_outlier,
    nb_salles_bain_outlier, etage_outlier, logic_anomaly, luxury, suspicious_price, suspicious_surface,
    (prix_outlier OR surface_outlier OR nb_chambres_outlier OR nb_salles_bain_outlier OR etage_outlier
     OR logic_anomaly OR suspicious_price OR suspicious_surface) AS is_anomaly,
    prix_par_m2, coalesce(prix_par_m2 < 100, false) AS prix_par_m2_broken, age_estime, categorie_surface,
    year, month, quarter, day, categorie_prix
  FROM flagged
)
"""

# Rows left after removing exact copies.
DEDUP_EXACT_SQL = SILVER_STEPS_SQL + f"SELECT line_no, {', '.join(_COLS)} FROM dedup"
# Typed dates and numbers of the kept rows.
COERCE_TYPES_SQL = SILVER_STEPS_SQL + f"SELECT line_no, date_publication, {', '.join(_NUMS)} FROM typed"
# Dates filled in line order.
FILL_DATES_ORDERED_SQL = SILVER_STEPS_SQL + "SELECT line_no, date_publication FROM filled"
# Raw city spelling to canonical city.
CANONICALIZE_CITY_SQL = SILVER_STEPS_SQL + f"SELECT DISTINCT ville AS raw_ville, {_city} AS ville FROM bronze WHERE ville IS NOT NULL"
# Districts filled by city mode.
IMPUTE_DISTRICT_SQL = SILVER_STEPS_SQL + "SELECT line_no, quartier FROM with_district"
# Normalised and inferred property types.
INFER_PROPERTY_TYPE_SQL = SILVER_STEPS_SQL + "SELECT line_no, type_bien FROM typed"
# Imputed transactions of the kept rows.
IMPUTE_TRANSACTION_SQL = SILVER_STEPS_SQL + "SELECT line_no, transaction FROM kept"
# Rooms filled with group medians and truncated.
IMPUTE_ROOMS_SQL = SILVER_STEPS_SQL + "SELECT line_no, nb_chambres, nb_salles_bain, etage FROM base"
# Year built filled with the group mode.
IMPUTE_YEAR_BUILT_SQL = SILVER_STEPS_SQL + "SELECT line_no, annee_construction FROM base"
# Rows the transaction filter drops, with the reason.
TRANSACTION_REJECTS_SQL = SILVER_STEPS_SQL + """
SELECT l.line_no, l.annonce_id, l.transaction,
       CASE WHEN l.transaction IS NULL THEN 'undecided' ELSE 'out_of_domain' END AS reason, l.prix
FROM labelled l WHERE l.transaction IS NULL OR l.transaction NOT IN ('vente', 'location')"""
# The five IQR flags.
FLAG_OUTLIERS_SQL = SILVER_STEPS_SQL + (
    "SELECT line_no, prix_outlier, surface_outlier, nb_chambres_outlier, nb_salles_bain_outlier, etage_outlier FROM silver"
)
# The rule flags.
FLAG_RULES_SQL = SILVER_STEPS_SQL + "SELECT line_no, logic_anomaly, luxury, suspicious_price, suspicious_surface FROM silver"
# Unit price, broken ratio and the anomaly flag.
FLAG_ANOMALY_SQL = SILVER_STEPS_SQL + "SELECT line_no, prix_par_m2, prix_par_m2_broken, is_anomaly FROM silver"
# Age and calendar parts.
DERIVE_FEATURES_SQL = SILVER_STEPS_SQL + "SELECT line_no, age_estime, year, month, quarter, day FROM silver"
# Area and price bands.
BAND_LISTINGS_SQL = SILVER_STEPS_SQL + "SELECT line_no, categorie_surface, categorie_prix FROM silver"
# The whole silver table.
CLEAN_LISTINGS_SQL = SILVER_STEPS_SQL + "SELECT * FROM silver"
# Exact price statistics used by the cleaning.
PRICE_QUANTILES_SQL = SILVER_STEPS_SQL + """
SELECT 'rental_p60' AS stat, quantile_cont(prix, 0.6) FILTER (WHERE transaction = 'location') AS value,
       count(prix) FILTER (WHERE transaction = 'location') AS rows FROM typed
UNION ALL SELECT 'sale_p40', quantile_cont(prix, 0.4) FILTER (WHERE transaction = 'vente'),
       count(prix) FILTER (WHERE transaction = 'vente') FROM typed
UNION ALL SELECT 'q1_vente', quantile_cont(prix, 0.25) FILTER (WHERE transaction = 'vente'), count(prix) FILTER (WHERE transaction = 'vente') FROM base
UNION ALL SELECT 'q3_vente', quantile_cont(prix, 0.75) FILTER (WHERE transaction = 'vente'), count(prix) FILTER (WHERE transaction = 'vente') FROM base
UNION ALL SELECT 'q1_location', quantile_cont(prix, 0.25) FILTER (WHERE transaction = 'location'), count(prix) FILTER (WHERE transaction = 'location') FROM base
UNION ALL SELECT 'q3_location', quantile_cont(prix, 0.75) FILTER (WHERE transaction = 'location'), count(prix) FILTER (WHERE transaction = 'location') FROM base
UNION ALL SELECT 'p99', quantile_cont(prix, 0.99), count(prix) FROM base
UNION ALL SELECT 'q1', quantile_cont(prix, 0.25), count(prix) FROM base
UNION ALL SELECT 'q2', quantile_cont(prix, 0.5), count(prix) FROM base
UNION ALL SELECT 'q3', quantile_cont(prix, 0.75), count(prix) FROM base
UNION ALL SELECT 'max', max(prix), count(prix) FROM base"""
# Price outliers against one pooled fence, next to the per-transaction flag.
FLAG_PRICE_OUTLIERS_GLOBAL_SQL = SILVER_STEPS_SQL + """,
g AS (SELECT quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.75) AS q3 FROM base)
SELECT s.line_no, coalesce(s.prix < g.q1 - 1.5 * (g.q3 - g.q1) OR s.prix > g.q3 + 1.5 * (g.q3 - g.q1), false) AS prix_outlier_global,
       s.prix_outlier
FROM silver s CROSS JOIN g"""
