"""The gold warehouse: a snowflake of 12 dimension tables and one fact table built from silver.

Surrogate keys number each dimension from 1 in natural-key order, so a rebuild
from the same silver rows gives the same keys. Small dimensions with a proven
size bound (two transaction labels, at most 40 category triples, at most 512
flag combinations) are numbered in one window; all others use the distributed
sort-and-offset numbering. The per-listing anomaly dimension is as large as
the fact table: its key is assigned once on the silver rows and carried into
the facts rather than joined back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.operators.ordered import SINGLE_TASK_ROWS, number_rows, number_rows_bounded, number_rows_distributed
from bayt.plans.schema import DETAIL_FLAGS, ROOM_COLUMNS
from bayt.session import materialize

UNKNOWN = "unknown"

# Columns whose null keeps a silver row out of the fact table, in reason order.
FACT_REQUIRED = ["annonce_id", "date_publication", "nb_chambres", "nb_salles_bain", "etage", "annee_construction"]

# Length limits of the text columns of gold, in characters.
TEXT_LIMITS = {
    ("subdim_ville", "ville"): 100,
    ("subdim_quartier", "quartier"): 200,
    ("subdim_type_bien", "type_bien"): 50,
    ("dim_transaction", "transaction"): 20,
    ("dim_category", "prix_category"): 30,
    ("dim_category", "surface_category"): 20,
    ("dim_anomalies", "annonce_id"): 20,
    ("fact_annonces", "annonce_id"): 20,
}

DIMENSION_TABLES = [
    "subdim_ville", "subdim_quartier", "subdim_type_bien", "subdim_construction", "subdim_caracteristique",
    "subdim_anomalie_detail", "dim_date", "dim_localisation", "dim_transaction", "dim_category",
    "dim_anomalies", "dim_bien",
]

# Foreign keys of the model: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_annonces", "date_id", "dim_date", "date_id"),
    ("fact_annonces", "localisation_id", "dim_localisation", "localisation_id"),
    ("fact_annonces", "bien_id", "dim_bien", "bien_id"),
    ("fact_annonces", "transaction_id", "dim_transaction", "transaction_id"),
    ("fact_annonces", "prix_category_id", "dim_category", "prix_category_id"),
    ("fact_annonces", "anomalie_id", "dim_anomalies", "anomalie_id"),
    ("dim_localisation", "ville_id", "subdim_ville", "ville_id"),
    ("dim_localisation", "quartier_id", "subdim_quartier", "quartier_id"),
    ("dim_bien", "type_id", "subdim_type_bien", "type_id"),
    ("dim_bien", "construction_id", "subdim_construction", "construction_id"),
    ("dim_bien", "caracteristique_id", "subdim_caracteristique", "caracteristique_id"),
    ("dim_anomalies", "detail_id", "subdim_anomalie_detail", "detail_id"),
]

# Primary keys and natural (unique) keys of each table.
PRIMARY_KEYS = {
    "subdim_ville": ["ville_id"], "subdim_quartier": ["quartier_id"], "subdim_type_bien": ["type_id"],
    "subdim_construction": ["construction_id"], "subdim_caracteristique": ["caracteristique_id"],
    "subdim_anomalie_detail": ["detail_id"], "dim_date": ["date_id"], "dim_localisation": ["localisation_id"],
    "dim_transaction": ["transaction_id"], "dim_category": ["prix_category_id"], "dim_anomalies": ["anomalie_id"],
    "dim_bien": ["bien_id"], "fact_annonces": ["annonce_id"],
}
NATURAL_KEYS = {
    "subdim_ville": ["ville"], "subdim_quartier": ["quartier"], "subdim_type_bien": ["type_bien"],
    "subdim_construction": ["annee_construction"], "subdim_caracteristique": ROOM_COLUMNS,
    "subdim_anomalie_detail": DETAIL_FLAGS, "dim_date": ["date_publication"],
    "dim_localisation": ["ville_id", "quartier_id"], "dim_transaction": ["transaction"],
    "dim_category": ["prix_category", "surface_category", "luxury"], "dim_anomalies": ["annonce_id"],
    "dim_bien": ["type_id", "construction_id", "caracteristique_id"],
}
# Decimal measures of the fact table: (column, precision, scale).
FACT_DECIMALS = [("prix", 15, 2), ("surface", 10, 2), ("prix_par_m2", 12, 2)]


class DuplicateListingError(ValueError):
    """Two silver rows share a listing id, so the fact table would have a repeated key."""


@dataclass
class Warehouse:
    """The 13 gold tables, plus the fact rejects."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_annonces"]


def keyed_silver(silver: DataFrame) -> DataFrame:
    """Silver with the natural keys gold uses: a null city, district, type or band becomes unknown."""
    unk = F.lit(UNKNOWN)
    return silver.select(
        "line_no", "annonce_id", "date_publication", "transaction", "annee_construction", *ROOM_COLUMNS, "age_estime",
        F.coalesce("ville", unk).alias("ville"),
        F.coalesce("quartier", unk).alias("quartier"),
        F.coalesce("type_bien", unk).alias("type_bien"),
        F.coalesce("categorie_prix", unk).alias("prix_category"),
        F.coalesce("categorie_surface", unk).alias("surface_category"),
        F.coalesce("luxury", F.lit(False)).alias("luxury"),
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
        *[F.coalesce(f, F.lit(False)).alias(f) for f in DETAIL_FLAGS],
        "prix", "surface", "prix_par_m2",
    )


def check_unique_ids(silver: DataFrame) -> None:
    """Raise before anything is published when a non-null listing id appears twice."""
    dup = silver.where(F.col("annonce_id").isNotNull()).groupBy("annonce_id").count().where(F.col("count") > 1)
    first = dup.limit(1).collect()
    if first:
        raise DuplicateListingError(f"listing id {first[0]['annonce_id']!r} appears {first[0]['count']} times in silver")


def lookup_dimension(values: DataFrame, value_col: str, id_col: str, max_rows: int | None = None) -> DataFrame:
    """Distinct non-null values numbered from 1 in ascending order."""
    d = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return number_rows(d, [value_col], id_col, max_rows=max_rows).select(id_col, value_col)


def dim_date(sk: DataFrame, max_rows: int | None = None) -> DataFrame:
    dates = lookup_dimension(sk, "date_publication", "date_id", max_rows)
    d = F.col("date_publication")
    return dates.select(
        "date_id", "date_publication", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
    )


def dim_rooms(sk: DataFrame, max_rows: int | None = None) -> DataFrame:
    triples = sk.select(*ROOM_COLUMNS).dropna().distinct()
    return number_rows(triples, ROOM_COLUMNS, "caracteristique_id", max_rows=max_rows).select(
        "caracteristique_id", *ROOM_COLUMNS
    )


def dim_junk(sk: DataFrame) -> DataFrame:
    """Observed combinations of the nine detail flags; at most 2^9 rows."""
    combos = sk.select(*DETAIL_FLAGS).distinct()
    return number_rows_bounded(combos, DETAIL_FLAGS, "detail_id").select("detail_id", *DETAIL_FLAGS)


def dim_category(sk: DataFrame) -> DataFrame:
    """One row per (price band, area band, luxury); at most 5 x 4 x 2 rows."""
    triples = sk.select("prix_category", "surface_category", "luxury").distinct()
    return number_rows_bounded(triples, ["prix_category", "surface_category", "luxury"], "prix_category_id").select(
        "prix_category_id", "prix_category", "surface_category", "luxury"
    )


def dim_category_compat(sk: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per band pair, luxury if any listing of the pair is; counts the facts a 3-column join drops."""
    pairs = sk.groupBy("prix_category", "surface_category").agg(F.bool_or("luxury").alias("luxury"))
    numbered = number_rows_bounded(pairs, ["prix_category", "surface_category"], "prix_category_id")
    lost = (
        facts.alias("f")
        .join(F.broadcast(numbered).alias("p"), ["prix_category", "surface_category"])
        .where(F.col("f.luxury") != F.col("p.luxury"))
        .groupBy("prix_category", "surface_category")
        .agg(F.count(F.lit(1)).alias("lost_facts"))
    )
    return numbered.join(lost, ["prix_category", "surface_category"], "left").select(
        "prix_category_id", "prix_category", "surface_category", "luxury",
        F.coalesce("lost_facts", F.lit(0)).cast("long").alias("lost_facts"),
    )


def _decimal(c: str, precision: int, scale: int) -> Column:
    """The value as a decimal rounded half to even; one that the decimal can't hold fails the build instead of becoming null."""
    f = float(10**scale)
    value = F.rint(F.col(c) * f) / f
    too_large = F.raise_error(F.concat(F.lit(f"{c} of listing "), F.col("annonce_id"), F.lit(" is too large for the warehouse: "), value.cast("string")))
    return F.when(F.abs(value) >= 10.0 ** (precision - scale), too_large).otherwise(value.try_cast(f"decimal({precision},{scale})")).alias(c)


def _keyed_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The location and property dimensions with their natural keys, from their written tables.

    Both are written, so that joins with the facts know their size and needn't shuffle the facts for small ones.
    """
    loc = (
        tables["dim_localisation"].join(tables["subdim_ville"], "ville_id").join(tables["subdim_quartier"], "quartier_id")
        .select("localisation_id", "ville", "quartier")
    )
    bien = (
        tables["dim_bien"].join(tables["subdim_type_bien"], "type_id")
        .join(tables["subdim_construction"], "construction_id")
        .join(tables["subdim_caracteristique"], "caracteristique_id")
        .select("bien_id", "type_bien", "annee_construction", *ROOM_COLUMNS, "age_estime")
    )
    return materialize(loc), materialize(bien)


#: Silver columns whose observed combinations the dimensions are drawn from.
KEY_SETS = {
    "place": ["ville", "quartier"],
    "property": ["type_bien", "annee_construction", *ROOM_COLUMNS],
    "date": ["date_publication"],
    "transaction": ["transaction"],
    "category": ["prix_category", "surface_category", "luxury"],
    "detail": DETAIL_FLAGS,
}


def observed_keys(sk: DataFrame) -> dict[str, DataFrame]:
    """The distinct combinations of each key set, from one pass over the listings.

    Grouping sets combine equal keys before the shuffle, and the result is written once.
    Every table also has ``age_estime``, the smallest age of its combination.
    """
    columns = [c for keys in KEY_SETS.values() for c in keys]
    grouped = sk.groupingSets(list(KEY_SETS.values()), *columns)
    found = materialize(grouped.agg(F.grouping_id().alias("_set"), F.min("age_estime").alias("age_estime")))

    def of(keys: list[str]) -> DataFrame:
        # A grouping id has a bit for each column, set where the column is not part of the key set.
        number = int("".join("0" if c in keys else "1" for c in columns), 2)
        return found.where(F.col("_set") == number).select(*keys, "age_estime")

    return {name: of(keys) for name, keys in KEY_SETS.items()}


def build_dimensions(sk: DataFrame, persist) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the 12 dimension tables in dependency order; return them and the numbered listing rows.

    All but the per-listing dimension come from the table of observed keys, and later steps
    read the written tables, so no dimension is derived twice. The numbered listing rows
    (their dimension ids, bands and measures plus ``anomalie_id``) are written once too and
    feed both the anomaly dimension and the facts.
    """
    t: dict[str, DataFrame] = {}
    # No dimension has more rows than silver: one count bounds them all.
    n = sk.count()
    keys = observed_keys(sk)
    t["subdim_ville"] = persist(lookup_dimension(keys["place"], "ville", "ville_id", n), "subdim_ville")
    t["subdim_quartier"] = persist(lookup_dimension(keys["place"], "quartier", "quartier_id", n), "subdim_quartier")
    t["subdim_type_bien"] = persist(lookup_dimension(keys["property"], "type_bien", "type_id", n), "subdim_type_bien")
    t["subdim_construction"] = persist(
        lookup_dimension(keys["property"], "annee_construction", "construction_id", n).select(
            "construction_id", F.col("annee_construction").cast("int").alias("annee_construction")
        ),
        "subdim_construction",
    )
    t["subdim_caracteristique"] = persist(dim_rooms(keys["property"], n), "subdim_caracteristique")
    t["subdim_anomalie_detail"] = persist(dim_junk(keys["detail"]), "subdim_anomalie_detail")
    t["dim_date"] = persist(dim_date(keys["date"], n), "dim_date")
    pairs = number_rows(keys["place"].select("ville", "quartier"), ["ville", "quartier"], "localisation_id", max_rows=n)
    t["dim_localisation"] = persist(
        pairs.join(t["subdim_ville"], "ville").join(t["subdim_quartier"], "quartier")
        .select("localisation_id", "ville_id", "quartier_id"),
        "dim_localisation",
    )
    # The transaction domain is two labels after the silver filter.
    t["dim_transaction"] = persist(
        number_rows_bounded(keys["transaction"].where(F.col("transaction").isNotNull()), ["transaction"], "transaction_id")
        .select("transaction_id", "transaction"),
        "dim_transaction",
    )
    t["dim_category"] = persist(dim_category(keys["category"]), "dim_category")
    whole = keys["property"].dropna(subset=["annee_construction", *ROOM_COLUMNS])
    bien = (
        number_rows(whole, KEY_SETS["property"], "bien_id", max_rows=n)
        .join(t["subdim_type_bien"], "type_bien")
        .join(t["subdim_construction"], "annee_construction")
        .join(t["subdim_caracteristique"], ROOM_COLUMNS)
    )
    t["dim_bien"] = persist(
        bien.select("bien_id", "type_id", "construction_id", "caracteristique_id",
                    F.col("age_estime").cast("int").alias("age_estime")),
        "dim_bien",
    )
    # Per-listing anomaly rows, numbered by listing id; the junk dimension is at most 512 rows.
    with_detail = sk.where(F.col("annonce_id").isNotNull()).join(F.broadcast(t["subdim_anomalie_detail"]), DETAIL_FLAGS)
    listed = resolve_keys(with_detail, t)
    if n > SINGLE_TASK_ROWS:
        # The distributed numbering has written these rows already.
        numbered = number_rows_distributed(listed, ["annonce_id"], "anomalie_id")
    else:
        numbered = materialize(number_rows_bounded(listed, ["annonce_id"], "anomalie_id"))
    t["dim_anomalies"] = persist(numbered.select("anomalie_id", "annonce_id", "is_anomaly", "detail_id"), "dim_anomalies")
    return t, numbered


def fact_rejects(sk: DataFrame) -> DataFrame:
    """Silver rows that cannot be facts, with the first missing required column."""
    reason = F.lit(None).cast("string")
    for c in reversed(FACT_REQUIRED):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return sk.select("line_no", "annonce_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def resolve_keys(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Listing rows with ids in place of their date, place, property and transaction.

    ``is_fact`` is false for rows that lack a required column; these keep their place, with null ids.
    """
    loc, bien = _keyed_tables(tables)
    is_fact = F.lit(True)
    for c in FACT_REQUIRED:
        is_fact = is_fact & F.col(c).isNotNull()
    return (
        rows.withColumn("is_fact", is_fact)
        .join(tables["dim_date"].select("date_id", "date_publication"), "date_publication", "left")
        .join(loc, ["ville", "quartier"], "left")
        .join(bien.drop("age_estime"), ["type_bien", "annee_construction", *ROOM_COLUMNS], "left")
        .join(tables["dim_transaction"], "transaction", "left")
        .select("annonce_id", "is_anomaly", "detail_id", "is_fact", "date_id", "localisation_id", "bien_id", "transaction_id",
                "prix_category", "surface_category", "luxury", *[c for c, _, _ in FACT_DECIMALS])
    )


def resolve_facts(numbered: DataFrame, tables: dict[str, DataFrame], category: DataFrame | None = None) -> DataFrame:
    """Fact rows with all six keys: those of the numbered listing rows and the category's."""
    cat = category if category is not None else tables["dim_category"]
    f = (
        numbered.where("is_fact and transaction_id is not null")
        .join(F.broadcast(cat.select("prix_category_id", "prix_category", "surface_category", "luxury")),
              ["prix_category", "surface_category", "luxury"])
    )
    return f.select(
        "annonce_id", "date_id", "localisation_id", "bien_id", "transaction_id", "anomalie_id", "prix_category_id",
        *[_decimal(c, pr, sc) for c, pr, sc in FACT_DECIMALS],
    )


def build_warehouse(silver: DataFrame, check_ids: bool = True, persist=None) -> Warehouse:
    """Silver rows to the 13 gold tables; fails on a repeated listing id before anything is built.

    ``persist(df, name)`` stores one table and returns it read back; by default
    each table is written once to the checkpoint folder, so reports over the
    warehouse scan plain tables instead of re-deriving the keys.
    """
    if check_ids:
        check_unique_ids(silver)
    persist = persist or (lambda df, name: materialize(df))
    sk = keyed_silver(silver)
    tables, numbered = build_dimensions(sk, persist)
    tables["fact_annonces"] = persist(resolve_facts(numbered, tables), "fact_annonces")
    return Warehouse(tables, persist(fact_rejects(sk), "fact_rejects"))


def build_fact_compat(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact table as a band-pair category dimension makes it, with that dimension.

    Listings whose luxury flag differs from their pair's find no category row
    and are lost; ``lost_facts`` counts them per pair.
    """
    sk = keyed_silver(silver)
    tables, numbered = build_dimensions(sk, lambda df, name: materialize(df))
    compat = materialize(dim_category_compat(sk, numbered.where("is_fact")))
    return resolve_facts(numbered, tables, category=compat), compat


def dim_lookups(wh: Warehouse) -> DataFrame:
    """The five lookup dimensions as (dimension, value, id) rows."""
    t = wh.tables
    parts = [
        t["subdim_ville"].select(F.lit("subdim_ville").alias("dimension"), F.col("ville").alias("value"), F.col("ville_id").alias("id")),
        t["subdim_quartier"].select(F.lit("subdim_quartier"), F.col("quartier"), F.col("quartier_id")),
        t["subdim_type_bien"].select(F.lit("subdim_type_bien"), F.col("type_bien"), F.col("type_id")),
        t["subdim_construction"].select(F.lit("subdim_construction"), F.col("annee_construction").cast("string"), F.col("construction_id")),
        t["dim_transaction"].select(F.lit("dim_transaction"), F.col("transaction"), F.col("transaction_id")),
    ]
    out = parts[0]
    for q in parts[1:]:
        out = out.union(q)
    return out


def flat_view(wh: Warehouse) -> DataFrame:
    """Facts joined back to every dimension: the 22-column flat view (detail flags left out)."""
    t = wh.tables
    loc, bien = _keyed_tables(t)
    f = (
        t["fact_annonces"]
        # The only other table of this size: joined while the rows are narrow.
        .join(t["dim_anomalies"].select("anomalie_id", "is_anomaly"), "anomalie_id")
        .join(t["dim_date"], "date_id")
        .join(loc, "localisation_id")
        .join(bien, "bien_id")
        .join(t["dim_transaction"], "transaction_id")
        .join(F.broadcast(t["dim_category"]), "prix_category_id")
    )
    return f.select(
        "annonce_id", "date_publication",
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"), F.col("day").cast("int").alias("day"),
        "ville", "quartier", "type_bien", "transaction",
        F.col("annee_construction").cast("int").alias("annee_construction"),
        *[F.col(c).cast("int").alias(c) for c in ROOM_COLUMNS],
        F.col("age_estime").cast("int").alias("age_estime"),
        "prix_category", "surface_category", "luxury", "is_anomaly",
        *[F.col(c).cast("double").alias(c) for c in ("prix", "surface", "prix_par_m2")],
    )


def clustered_fact(wh: Warehouse) -> DataFrame:
    """Fact rows with ``pub_year``, the year of the fact's date."""
    years = wh.tables["dim_date"].select("date_id", F.col("year").cast("int").alias("pub_year"))
    return wh.fact.join(years, "date_id", "left").select(*wh.fact.columns, "pub_year")
