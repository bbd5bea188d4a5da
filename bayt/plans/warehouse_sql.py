"""Cross-check SQL (DuckDB dialect) for the gold warehouse, stated over the silver SQL steps.

Each constant is a complete statement over a view named ``listings_raw``,
written independently of the Spark job for comparison on small inputs.
"""

from __future__ import annotations

from bayt.plans.listings_sql import SILVER_STEPS_SQL

_FLAGS = (
    "prix_outlier, surface_outlier, nb_chambres_outlier, nb_salles_bain_outlier, etage_outlier, "
    "logic_anomaly, suspicious_price, suspicious_surface, prix_par_m2_broken"
)

# Silver steps followed by the 13 gold tables and the fact rejects.
GOLD_STEPS_SQL = SILVER_STEPS_SQL + f""",
sk AS (
  SELECT line_no, annonce_id, date_publication, transaction, annee_construction, nb_chambres, nb_salles_bain, etage,
         age_estime, coalesce(ville, 'unknown') AS ville, coalesce(quartier, 'unknown') AS quartier,
         coalesce(type_bien, 'unknown') AS type_bien, coalesce(categorie_prix, 'unknown') AS prix_category,
         coalesce(categorie_surface, 'unknown') AS surface_category, coalesce(luxury, false) AS luxury,
         coalesce(is_anomaly, false) AS is_anomaly, {_FLAGS}, prix, surface, prix_par_m2
  FROM silver
),
subdim_ville AS (SELECT CAST(row_number() OVER (ORDER BY ville) AS BIGINT) AS ville_id, ville FROM (SELECT DISTINCT ville FROM sk)),
subdim_quartier AS (SELECT CAST(row_number() OVER (ORDER BY quartier) AS BIGINT) AS quartier_id, quartier FROM (SELECT DISTINCT quartier FROM sk)),
subdim_type_bien AS (SELECT CAST(row_number() OVER (ORDER BY type_bien) AS BIGINT) AS type_id, type_bien FROM (SELECT DISTINCT type_bien FROM sk)),
subdim_construction AS (
  SELECT CAST(row_number() OVER (ORDER BY annee_construction) AS BIGINT) AS construction_id, annee_construction
  FROM (SELECT DISTINCT annee_construction FROM sk WHERE annee_construction IS NOT NULL)
),
subdim_caracteristique AS (
  SELECT CAST(row_number() OVER (ORDER BY nb_chambres, nb_salles_bain, etage) AS BIGINT) AS caracteristique_id,
         nb_chambres, nb_salles_bain, etage
  FROM (SELECT DISTINCT nb_chambres, nb_salles_bain, etage FROM sk
        WHERE nb_chambres IS NOT NULL AND nb_salles_bain IS NOT NULL AND etage IS NOT NULL)
),
subdim_anomalie_detail AS (
  SELECT CAST(row_number() OVER (ORDER BY {_FLAGS}) AS BIGINT) AS detail_id, {_FLAGS}
  FROM (SELECT DISTINCT {_FLAGS} FROM sk)
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date_publication) AS BIGINT) AS date_id, date_publication,
         CAST(year(date_publication) AS INTEGER) AS year, CAST(quarter(date_publication) AS INTEGER) AS quarter,
         CAST(month(date_publication) AS INTEGER) AS month, CAST(day(date_publication) AS INTEGER) AS day
  FROM (SELECT DISTINCT date_publication FROM sk WHERE date_publication IS NOT NULL)
),
loc_nk AS (
  SELECT CAST(row_number() OVER (ORDER BY p.ville, p.quartier) AS BIGINT) AS localisation_id, v.ville_id, q.quartier_id,
         p.ville, p.quartier
  FROM (SELECT DISTINCT ville, quartier FROM sk) p
  JOIN subdim_ville v ON v.ville = p.ville JOIN subdim_quartier q ON q.quartier = p.quartier
),
dim_localisation AS (SELECT localisation_id, ville_id, quartier_id FROM loc_nk),
dim_transaction AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction) AS BIGINT) AS transaction_id, transaction
  FROM (SELECT DISTINCT transaction FROM sk WHERE transaction IS NOT NULL)
),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY prix_category, surface_category, luxury) AS BIGINT) AS prix_category_id,
         prix_category, surface_category, luxury
  FROM (SELECT DISTINCT prix_category, surface_category, luxury FROM sk)
),
bien_nk AS (
  SELECT CAST(row_number() OVER (ORDER BY b.type_bien, b.annee_construction, b.nb_chambres, b.nb_salles_bain, b.etage) AS BIGINT) AS bien_id,
         t.type_id, c.construction_id, r.caracteristique_id, b.age_estime,
         b.type_bien, b.annee_construction, b.nb_chambres, b.nb_salles_bain, b.etage
  FROM (SELECT type_bien, annee_construction, nb_chambres, nb_salles_bain, etage, min(age_estime) AS age_estime FROM sk
        WHERE annee_construction IS NOT NULL AND nb_chambres IS NOT NULL AND nb_salles_bain IS NOT NULL AND etage IS NOT NULL
        GROUP BY ALL) b
  JOIN subdim_type_bien t ON t.type_bien = b.type_bien
  JOIN subdim_construction c ON c.annee_construction = b.annee_construction
  JOIN subdim_caracteristique r ON r.nb_chambres = b.nb_chambres AND r.nb_salles_bain = b.nb_salles_bain AND r.etage = b.etage
),
dim_bien AS (SELECT bien_id, type_id, construction_id, caracteristique_id, age_estime FROM bien_nk),
dim_anomalies AS (
  SELECT CAST(row_number() OVER (ORDER BY s.annonce_id) AS BIGINT) AS anomalie_id, s.annonce_id, s.is_anomaly, j.detail_id
  FROM sk s JOIN subdim_anomalie_detail j USING ({_FLAGS})
  WHERE s.annonce_id IS NOT NULL
),
fact_rejects AS (
  SELECT line_no, annonce_id,
    CASE WHEN annonce_id IS NULL THEN 'annonce_id' WHEN date_publication IS NULL THEN 'date_publication'
         WHEN nb_chambres IS NULL THEN 'nb_chambres' WHEN nb_salles_bain IS NULL THEN 'nb_salles_bain'
         WHEN etage IS NULL THEN 'etage' WHEN annee_construction IS NULL THEN 'annee_construction' END AS reason
  FROM sk
  WHERE annonce_id IS NULL OR date_publication IS NULL OR nb_chambres IS NULL OR nb_salles_bain IS NULL
     OR etage IS NULL OR annee_construction IS NULL
),
eligible AS (SELECT * FROM sk WHERE line_no NOT IN (SELECT line_no FROM fact_rejects)),
fact_annonces AS (
  SELECT e.annonce_id, d.date_id, l.localisation_id, b.bien_id, t.transaction_id, a.anomalie_id, c.prix_category_id,
         CAST(round_even(e.prix * 100, 0) / 100 AS DECIMAL(15,2)) AS prix,
         CAST(round_even(e.surface * 100, 0) / 100 AS DECIMAL(10,2)) AS surface,
         CAST(round_even(e.prix_par_m2 * 100, 0) / 100 AS DECIMAL(12,2)) AS prix_par_m2
  FROM eligible e
  JOIN dim_date d ON d.date_publication = e.date_publication
  JOIN loc_nk l ON l.ville = e.ville AND l.quartier = e.quartier
  JOIN bien_nk b ON b.type_bien = e.type_bien AND b.annee_construction = e.annee_construction
       AND b.nb_chambres = e.nb_chambres AND b.nb_salles_bain = e.nb_salles_bain AND b.etage = e.etage
  JOIN dim_transaction t ON t.transaction = e.transaction
  JOIN dim_anomalies a ON a.annonce_id = e.annonce_id
  JOIN dim_category c ON c.prix_category = e.prix_category AND c.surface_category = e.surface_category AND c.luxury = e.luxury
),
flat AS (
  SELECT f.annonce_id, d.date_publication, d.year, d.quarter, d.month, d.day, l.ville, l.quartier, b.type_bien,
         t.transaction, b.annee_construction, b.nb_chambres, b.nb_salles_bain, b.etage, b.age_estime,
         c.prix_category, c.surface_category, c.luxury, a.is_anomaly,
         CAST(f.prix AS DOUBLE) AS prix, CAST(f.surface AS DOUBLE) AS surface, CAST(f.prix_par_m2 AS DOUBLE) AS prix_par_m2
  FROM fact_annonces f
  JOIN dim_date d USING (date_id) JOIN loc_nk l USING (localisation_id) JOIN bien_nk b USING (bien_id)
  JOIN dim_transaction t USING (transaction_id) JOIN dim_category c USING (prix_category_id)
  JOIN dim_anomalies a USING (anomalie_id)
)
"""

# The fact table.
BUILD_WAREHOUSE_SQL = GOLD_STEPS_SQL + "SELECT * FROM fact_annonces"
# The five lookup dimensions.
DIM_LOOKUPS_SQL = GOLD_STEPS_SQL + """
SELECT 'subdim_ville' AS dimension, ville AS value, ville_id AS id FROM subdim_ville
UNION ALL SELECT 'subdim_quartier', quartier, quartier_id FROM subdim_quartier
UNION ALL SELECT 'subdim_type_bien', type_bien, type_id FROM subdim_type_bien
UNION ALL SELECT 'subdim_construction', CAST(annee_construction AS VARCHAR), construction_id FROM subdim_construction
UNION ALL SELECT 'dim_transaction', transaction, transaction_id FROM dim_transaction"""
DIM_ROOMS_SQL = GOLD_STEPS_SQL + "SELECT * FROM subdim_caracteristique"
DIM_DATE_SQL = GOLD_STEPS_SQL + "SELECT * FROM dim_date"
DIM_LOCALISATION_SQL = GOLD_STEPS_SQL + "SELECT * FROM dim_localisation"
DIM_BIEN_SQL = GOLD_STEPS_SQL + "SELECT * FROM dim_bien"
DIM_CATEGORY_SQL = GOLD_STEPS_SQL + "SELECT * FROM dim_category"
DIM_JUNK_FLAGS_SQL = GOLD_STEPS_SQL + "SELECT * FROM subdim_anomalie_detail"
DIM_ANOMALIES_SQL = GOLD_STEPS_SQL + "SELECT * FROM dim_anomalies"
FACT_REJECTS_SQL = GOLD_STEPS_SQL + "SELECT * FROM fact_rejects"
# The 22-column flat view.
EXPORT_FLAT_CSV_SQL = GOLD_STEPS_SQL + "SELECT * FROM flat"
# The band-pair category dimension and the facts it loses.
DIM_CATEGORY_COMPAT_SQL = GOLD_STEPS_SQL + """,
pairs AS (SELECT prix_category, surface_category, bool_or(luxury) AS luxury FROM sk GROUP BY ALL),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY prix_category, surface_category) AS BIGINT) AS prix_category_id, * FROM pairs)
SELECT n.prix_category_id, n.prix_category, n.surface_category, n.luxury,
       CAST((SELECT count(*) FROM eligible e WHERE e.prix_category = n.prix_category
             AND e.surface_category = n.surface_category AND e.luxury <> n.luxury) AS BIGINT) AS lost_facts
FROM numbered n"""
# Facts keyed through the band-pair category dimension.
BUILD_FACT_COMPAT_SQL = GOLD_STEPS_SQL + """,
pairs AS (SELECT prix_category, surface_category, bool_or(luxury) AS luxury FROM sk GROUP BY ALL),
numbered AS (SELECT CAST(row_number() OVER (ORDER BY prix_category, surface_category) AS BIGINT) AS cid, * FROM pairs)
SELECT f.annonce_id, f.date_id, f.localisation_id, f.bien_id, f.transaction_id, f.anomalie_id, n.cid AS prix_category_id,
       f.prix, f.surface, f.prix_par_m2
FROM fact_annonces f JOIN dim_category c USING (prix_category_id)
JOIN numbered n ON n.prix_category = c.prix_category AND n.surface_category = c.surface_category AND n.luxury = c.luxury"""
# The clustered fact rows with their publication year.
WRITE_CLUSTERED_FACT_SQL = GOLD_STEPS_SQL + """
SELECT f.*, d.year AS pub_year FROM fact_annonces f JOIN dim_date d USING (date_id)"""
