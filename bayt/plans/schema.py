"""Column lists and the cleaning configuration of the listings warehouse."""

from __future__ import annotations

from dataclasses import dataclass

# The 13 listing columns of an export, in file order.
LISTING_COLUMNS = [
    "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction",
    "prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction",
]
NUMERIC_COLUMNS = ["prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction"]
ROOM_COLUMNS = ["nb_chambres", "nb_salles_bain", "etage"]

# The five IQR outlier flags, in silver order.
OUTLIER_FLAGS = ["prix_outlier", "surface_outlier", "nb_chambres_outlier", "nb_salles_bain_outlier", "etage_outlier"]
# Flags whose OR is is_anomaly (luxury and the broken ratio are not part of it).
ANOMALY_FLAGS = OUTLIER_FLAGS + ["logic_anomaly", "suspicious_price", "suspicious_surface"]
# The nine detail flags of the anomaly junk dimension.
DETAIL_FLAGS = ANOMALY_FLAGS + ["prix_par_m2_broken"]

# The 32 silver columns after line_no, in table order.
SILVER_COLUMNS = [
    "line_no", "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction",
    "prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction",
    "prix_outlier", "surface_outlier", "nb_chambres_outlier", "nb_salles_bain_outlier", "etage_outlier",
    "logic_anomaly", "luxury", "suspicious_price", "suspicious_surface", "is_anomaly",
    "prix_par_m2", "prix_par_m2_broken", "age_estime", "categorie_surface",
    "year", "month", "quarter", "day", "categorie_prix",
]


@dataclass(frozen=True)
class CleaningConfig:
    """Thresholds and labels of the silver cleaning; defaults are the listings site's rules."""

    # Property types looked for in a title, in priority order.
    type_keywords: tuple[str, ...] = ("villa", "appartement", "terrain", "duplex", "bureau")
    sale_label: str = "vente"
    rental_label: str = "location"
    # A missing transaction is a rental at or below rental_factor x the rental quantile,
    # else a sale at or above sale_factor x the sale quantile.
    rental_quantile: float = 0.6
    rental_factor: float = 0.5
    sale_quantile: float = 0.4
    sale_factor: float = 2.0
    # 'drop' removes undecided transactions; 'mode' gives them the overall most frequent label.
    fallback: str = "drop"
    unknown_district: str = "unknown"
    iqr_k: float = 1.5
    luxury_quantile: float = 0.99
    suspicious_price: float = 5000.0
    suspicious_surface: float = 15.0
    no_bathroom_area: float = 30.0
    no_bedroom_area: float = 40.0
    broken_ratio: float = 100.0
    # Area bands: (0, 80] petit, (80, 150] moyen, above grand.
    surface_edges: tuple[float, float] = (80.0, 150.0)
    surface_labels: tuple[str, str, str] = ("petit", "moyen", "grand")
    # Price bands by global quartiles, lowest first.
    price_labels: tuple[str, str, str, str] = ("economique", "moyen", "haut_standing", "luxe")
    as_of_year: int = 2026
    # Ordinals per range of the ordered date fill; None sizes the ranges from the data.
    fill_range_width: int | None = None
