"""The silver cleaning job: bronze listings to the 32-column silver table.

The job runs three dependent rounds of statistics, each over the rows its
stage sees, and cuts the lineage at each round so that joining a statistic back
does not recompute the steps before it:

* round A over de-duplicated rows: the ordered date fill, district modes per
  city and the rental and sale price quantiles used to impute transactions;
* round B over the rows kept after the transaction filter: room medians and
  year-built modes per (city, type);
* round C over those imputed rows: IQR fences, the luxury percentile and the
  price-band quartiles.

Group statistics are distributed aggregates joined back; global statistics are
a handful of numbers brought to the driver and inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.functions.parse import parse_iso_date, parse_number, to_int_truncated
from bayt.functions.text import canonical_city, normalize_label
from bayt.operators.dedup import dedup_exact
from bayt.operators.joins import attach_row
from bayt.operators.impute import fill_group_mode, fill_group_typical, group_mode, infer_from_keywords
from bayt.operators.ordered import fill_ordered
from bayt.operators.quantiles import approx_quantiles, collect_stats, exact_quantiles, stack_values
from bayt.plans.schema import (
    ANOMALY_FLAGS,
    LISTING_COLUMNS,
    NUMERIC_COLUMNS,
    ROOM_COLUMNS,
    SILVER_COLUMNS,
    CleaningConfig,
)
from bayt.session import materialize

GROUP_KEYS = ["ville", "type_bien"]


def dedup_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows without exact copies: the first of each set equal on the 13 listing columns."""
    return dedup_exact(bronze, LISTING_COLUMNS, "line_no").select("line_no", *LISTING_COLUMNS)


def coerce_types(rows: DataFrame) -> DataFrame:
    """Parse the publication date and the six numeric columns; unparseable text is null."""
    cols = [F.col("line_no"), parse_iso_date("date_publication").alias("date_publication")]
    cols += [parse_number(c).alias(c) for c in NUMERIC_COLUMNS]
    return rows.select(*cols)


def typed_rows(rows: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """De-duplicated rows with typed values, canonical city, inferred type and normalised transaction.

    Districts and titles keep their bronze text.
    """
    kw = list(cfg.type_keywords)
    return rows.select(
        "line_no",
        "annonce_id",
        parse_iso_date("date_publication").alias("date_publication"),
        "titre",
        canonical_city("ville").alias("ville"),
        "quartier",
        infer_from_keywords(normalize_label("type_bien"), F.col("titre"), kw).alias("type_bien"),
        normalize_label("transaction").alias("transaction"),
        *[parse_number(c).alias(c) for c in NUMERIC_COLUMNS],
    )


def fill_dates(typed: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """Fill missing dates from the nearest earlier row by line number (leading gaps from the nearest later).

    Rows with a date only lend it to others: of these, line number and date alone are put in order.
    The filled rows are written, and the others are read from where they are.
    """
    missing = F.col("date_publication").isNull()
    rest = F.struct(*[c for c in typed.columns if c not in ("line_no", "date_publication")])
    ordered = typed.select("line_no", "date_publication", F.when(missing, rest).alias("_rest"))
    filled = fill_ordered(ordered, "date_publication", "line_no", cfg.fill_range_width).where("_rest is not null")
    return typed.where(~missing).unionByName(materialize(filled.select("line_no", "date_publication", "_rest.*")))


def impute_districts(typed: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """Fill a missing district with its city's most frequent district, or the unknown member."""
    return fill_group_mode(typed, "quartier", ["ville"], default=cfg.unknown_district)


@dataclass
class TransactionStats:
    rental_quantile: float | None
    rental_rows: int
    sale_quantile: float | None
    sale_rows: int


def transaction_stats(typed: DataFrame, cfg: CleaningConfig) -> TransactionStats:
    """The rental and sale price quantiles over rows whose transaction is known."""
    t = F.col("transaction")
    stacked = stack_values(
        typed,
        {
            "rental": F.when(t == cfg.rental_label, F.col("prix")),
            "sale": F.when(t == cfg.sale_label, F.col("prix")),
        },
    )
    probs = sorted({cfg.rental_quantile, cfg.sale_quantile})
    stats = collect_stats(exact_quantiles(stacked, "value", probs, by=["stat_group"]))
    r = stats.get(("rental", float(cfg.rental_quantile)), (None, 0))
    s = stats.get(("sale", float(cfg.sale_quantile)), (None, 0))
    return TransactionStats(r[0], r[1], s[0], s[1])


def _lit_or_null(x: float | None) -> Column:
    return F.lit(x).cast("double") if x is not None else F.lit(None).cast("double")


def label_transactions(typed: DataFrame, cfg: CleaningConfig, stats: TransactionStats) -> DataFrame:
    """Impute a missing transaction from price: rental if cheap, sale if expensive, else undecided (null)."""
    p = F.col("prix")
    rental_cut = _lit_or_null(stats.rental_quantile) * F.lit(cfg.rental_factor)
    sale_cut = _lit_or_null(stats.sale_quantile) * F.lit(cfg.sale_factor)
    guess = F.when(p <= rental_cut, F.lit(cfg.rental_label)).when(p >= sale_cut, F.lit(cfg.sale_label))
    return typed.withColumn("transaction", F.coalesce(F.col("transaction"), guess))


def fill_with_global_mode(labelled: DataFrame) -> DataFrame:
    """Give undecided transactions the overall most frequent label (ties take the smallest)."""
    mode = materialize(group_mode(labelled, "transaction", [], "_mode"))
    return attach_row(labelled, mode).withColumn(
        "transaction", F.coalesce(F.col("transaction"), F.col("_mode"))
    ).drop("_mode")


def in_domain(cfg: CleaningConfig) -> Column:
    return F.col("transaction").isin(cfg.sale_label, cfg.rental_label)


def transaction_rejects(labelled: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """Rows the transaction filter drops, with the reason: undecided or out_of_domain."""
    reason = F.when(F.col("transaction").isNull(), F.lit("undecided")).otherwise(F.lit("out_of_domain"))
    return labelled.where(~F.coalesce(in_domain(cfg), F.lit(False))).select(
        "line_no", "annonce_id", "transaction", reason.alias("reason"), "prix"
    )


def impute_rooms_and_year(kept: DataFrame) -> DataFrame:
    """Room medians and year-built modes per (city, type) over kept rows; then truncate to integers."""
    out = fill_group_typical(kept, ROOM_COLUMNS, ["annee_construction"], GROUP_KEYS)
    for c in ROOM_COLUMNS + ["annee_construction"]:
        out = out.withColumn(c, to_int_truncated(c))
    return out


@dataclass
class PriceStats:
    """Exact statistics of round C, each with the number of values it used."""

    values: dict[tuple[str, float], tuple[float | None, int]] = field(default_factory=dict)

    def get(self, group: str, prob: float) -> float | None:
        return self.values.get((group, float(prob)), (None, 0))[0]

    def rows(self, group: str) -> int:
        for (g, _), (_, n) in self.values.items():
            if g == group:
                return n
        return 0


def round_c_stats(base: DataFrame, cfg: CleaningConfig, approx: bool = False) -> PriceStats:
    """Quartiles per transaction and global for price; global quartiles of area and rooms; P99 and max price."""
    t = F.col("transaction")
    specs = {
        "prix_vente": F.when(t == cfg.sale_label, F.col("prix")),
        "prix_location": F.when(t == cfg.rental_label, F.col("prix")),
        "prix": F.col("prix"),
        "surface": F.col("surface"),
        "nb_chambres": F.col("nb_chambres"),
        "nb_salles_bain": F.col("nb_salles_bain"),
        "etage": F.col("etage"),
    }
    probs = [0.25, 0.5, 0.75, cfg.luxury_quantile, 1.0]
    stacked = stack_values(base, specs)
    if approx:
        q = approx_quantiles(stacked, "value", probs, by=["stat_group"])
    else:
        q = exact_quantiles(stacked, "value", probs, by=["stat_group"])
    return PriceStats(collect_stats(q))


def _iqr_flag(value: Column, q1: float | None, q3: float | None, k: float) -> Column:
    if q1 is None or q3 is None:
        return F.lit(False)
    iqr = q3 - q1
    lo, hi = q1 - k * iqr, q3 + k * iqr
    return F.coalesce((value < F.lit(lo)) | (value > F.lit(hi)), F.lit(False))


def outlier_flags(cfg: CleaningConfig, st: PriceStats) -> dict[str, Column]:
    t, p = F.col("transaction"), F.col("prix")
    k = cfg.iqr_k
    prix_flag = F.when(t == cfg.sale_label, _iqr_flag(p, st.get("prix_vente", 0.25), st.get("prix_vente", 0.75), k)).when(
        t == cfg.rental_label, _iqr_flag(p, st.get("prix_location", 0.25), st.get("prix_location", 0.75), k)
    )
    flags = {"prix_outlier": F.coalesce(prix_flag, F.lit(False))}
    for c in ["surface", "nb_chambres", "nb_salles_bain", "etage"]:
        flags[f"{c}_outlier"] = _iqr_flag(F.col(c), st.get(c, 0.25), st.get(c, 0.75), k)
    return flags


def rule_flags(cfg: CleaningConfig, st: PriceStats) -> dict[str, Column]:
    s, p = F.col("surface"), F.col("prix")
    logic = ((F.col("nb_salles_bain") == 0) & (s > cfg.no_bathroom_area)) | (
        (F.col("nb_chambres") == 0) & (s > cfg.no_bedroom_area)
    )
    p99 = st.get("prix", cfg.luxury_quantile)
    return {
        "logic_anomaly": F.coalesce(logic, F.lit(False)),
        "luxury": F.coalesce(p > _lit_or_null(p99), F.lit(False)),
        "suspicious_price": F.coalesce(p < cfg.suspicious_price, F.lit(False)),
        "suspicious_surface": F.coalesce(s < cfg.suspicious_surface, F.lit(False)),
    }


def unit_price(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half to even to ``scale`` decimals; null when either is null or den is 0."""
    f = float(10**scale)
    return F.when(den != 0, F.rint(F.try_divide(num, den) * f) / f)


def surface_band(cfg: CleaningConfig) -> Column:
    s = F.col("surface")
    a, b = cfg.surface_edges
    small, mid, big = cfg.surface_labels
    return F.when((s > 0) & (s <= a), small).when((s > a) & (s <= b), mid).when(s > b, big)


def price_band(cfg: CleaningConfig, st: PriceStats) -> Column:
    p = F.col("prix")
    q1, q2, q3, mx = (_lit_or_null(st.get("prix", q)) for q in (0.25, 0.5, 0.75, 1.0))
    l1, l2, l3, l4 = cfg.price_labels
    return (
        F.when((p >= 0) & (p <= q1), l1)
        .when((p > q1) & (p <= q2), l2)
        .when((p > q2) & (p <= q3), l3)
        .when((p > q3) & (p <= mx), l4)
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    return {
        "year": F.year(date),
        "month": F.date_format(date, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        "day": F.dayofmonth(date),
    }


def age_from_year(year: Column, as_of_year: int) -> Column:
    return F.when(year.isNotNull(), F.greatest(F.lit(0), F.lit(as_of_year) - year)).cast("int")


def derive_silver(base: DataFrame, cfg: CleaningConfig, st: PriceStats) -> DataFrame:
    """Flags, unit price, age, calendar parts and bands over the imputed base rows, in silver order."""
    flags = {**outlier_flags(cfg, st), **rule_flags(cfg, st)}
    d = base.select("*", *[c.alias(n) for n, c in flags.items()])
    is_anomaly = F.lit(False)
    for f in ANOMALY_FLAGS:
        is_anomaly = is_anomaly | F.col(f)
    ratio = unit_price(F.col("prix"), F.col("surface"))
    cal = calendar_parts(F.col("date_publication"))
    d = d.select(
        "*",
        is_anomaly.alias("is_anomaly"),
        ratio.alias("prix_par_m2"),
        age_from_year(F.col("annee_construction"), cfg.as_of_year).alias("age_estime"),
        surface_band(cfg).alias("categorie_surface"),
        *[c.alias(n) for n, c in cal.items()],
        price_band(cfg, st).alias("categorie_prix"),
    )
    d = d.withColumn("prix_par_m2_broken", F.coalesce(F.col("prix_par_m2") < cfg.broken_ratio, F.lit(False)))
    return d.select(*SILVER_COLUMNS)


@dataclass
class CleaningResult:
    """Silver rows plus every intermediate a report or check may want."""

    bronze: DataFrame
    dedup: DataFrame
    typed: DataFrame
    labelled: DataFrame
    rejects: DataFrame
    base: DataFrame
    silver: DataFrame
    tx_stats: TransactionStats
    price_stats: PriceStats
    counts: dict = field(default_factory=dict)


def prepare_base(bronze: DataFrame, cfg: CleaningConfig | None = None) -> CleaningResult:
    """Rounds A and B: de-duplicate, type, fill, normalise, impute and filter by transaction.

    The returned result has no silver rows yet (``silver`` is the imputed base).
    """
    cfg = cfg or CleaningConfig()
    dedup = dedup_rows(bronze)
    # Round A: statistics over de-duplicated rows.
    typed = materialize(typed_rows(dedup, cfg))
    tx = transaction_stats(typed, cfg)
    a = impute_districts(fill_dates(typed, cfg), cfg)
    labelled = label_transactions(a, cfg, tx)
    if cfg.fallback == "mode":
        labelled = fill_with_global_mode(labelled)
    # Not written again: all that these rows lack in the typed ones is in small tables by now.
    kept = labelled.where(in_domain(cfg))
    rejects = transaction_rejects(labelled, cfg)
    # Round B: group statistics over kept rows only. These are written; the rows are joined with them as they are read.
    base = impute_rooms_and_year(kept)
    return CleaningResult(bronze, dedup, typed, labelled, rejects, base, base, tx, PriceStats())


def clean_listings(bronze: DataFrame, cfg: CleaningConfig | None = None, approx: bool = False) -> CleaningResult:
    """Bronze listings (``line_no`` plus the 13 text columns) to silver.

    ``line_no`` is the file order used by keep-first de-duplication and the date
    fill; pass any unique ordinal with that meaning.
    """
    cfg = cfg or CleaningConfig()
    res = prepare_base(bronze, cfg)
    # Round C: fences, percentile and band edges over the imputed rows.
    res.price_stats = round_c_stats(res.base, cfg, approx=approx)
    res.silver = derive_silver(res.base, cfg, res.price_stats)
    return res


def clean_counts(res: CleaningResult) -> dict:
    """Bronze rows, rows removed as duplicates, rows dropped by transaction and silver rows (three count jobs)."""
    if not res.counts:
        bronze_rows = res.bronze.count()
        typed_rows_n = res.typed.count()
        kept = res.base.count()
        res.counts = {
            "bronze_rows": bronze_rows,
            "duplicates_removed": bronze_rows - typed_rows_n,
            "transaction_dropped": typed_rows_n - kept,
            "silver_rows": kept,
        }
    return res.counts
