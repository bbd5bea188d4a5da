"""Data-quality checks of the warehouse, as report rows ``(family, check, observed, passed)``.

All scalar checks on one table share one aggregate, so a family costs one scan
per table; foreign keys are anti joins that skip null child keys. Every check
runs even when another fails, and ``run_validation`` reports each family and
an overall verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.operators.joins import attach_row
from bayt.plans.warehouse import (
    FACT_DECIMALS,
    FACT_REQUIRED,
    FOREIGN_KEYS,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    TEXT_LIMITS,
    Warehouse,
)

CHECK_SCHEMA = "family string, check string, observed bigint, passed boolean"

NON_EMPTY_TABLES = [
    "dim_date", "dim_localisation", "dim_bien", "dim_transaction", "dim_category", "dim_anomalies",
    "subdim_ville", "subdim_quartier", "subdim_type_bien",
]
FACT_KEY_PARENTS = [(c, p, pc) for (child, c, p, pc) in FOREIGN_KEYS if child == "fact_annonces"]
REQUIRED_SILVER_COLUMNS = [
    "prix_par_m2", "prix_par_m2_broken", "age_estime", "categorie_prix", "categorie_surface", "year", "month",
    "quarter", "day", "is_anomaly", "luxury", "suspicious_price", "suspicious_surface", "prix_outlier",
    "surface_outlier", "nb_chambres_outlier", "etage_outlier",
]
# Range rules on silver: (name, column, predicate that breaks the rule).
RANGE_RULES = [
    ("prix > 0", "prix", lambda c: c <= 0),
    ("surface > 0", "surface", lambda c: c <= 0),
    ("age_estime >= 0", "age_estime", lambda c: c < 0),
    ("prix_par_m2 > 0", "prix_par_m2", lambda c: c <= 0),
    ("nb_chambres >= 0", "nb_chambres", lambda c: c < 0),
    ("no negative price", "prix", lambda c: c < 0),
]
NOT_NULL_FACT_COLUMNS = [
    "annonce_id", "date_id", "localisation_id", "bien_id", "transaction_id", "prix_category_id", "prix", "surface",
]


def _rows(spark: SparkSession, family: str, items: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row ``observed`` frames into check rows."""
    parts = [
        df.select(F.lit(family).alias("family"), F.lit(name).alias("check"), F.col("observed").cast("long").alias("observed"))
        for name, df in items
    ]
    out = reduce(lambda a, b: a.unionByName(b), parts) if parts else spark.createDataFrame([], CHECK_SCHEMA)
    return out.withColumn("passed", F.col("observed") == 0)


def check_row_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    j = attach_row(s, f)
    return j.select(
        F.lit("volume").alias("family"), F.lit("fact_vs_silver").alias("check"), "silver_rows", "fact_rows",
        (F.col("silver_rows") - F.col("fact_rows")).alias("observed"),
        ((F.col("fact_rows") > 0) & (F.col("fact_rows") <= F.col("silver_rows"))).alias("passed"),
    )


def check_non_empty(wh: Warehouse) -> DataFrame:
    parts = [wh[t].agg(F.count(F.lit(1)).alias("observed")).select(F.lit(t).alias("check"), "observed") for t in NON_EMPTY_TABLES]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(F.lit("volume").alias("family"), "check", F.col("observed").cast("long").alias("observed"),
                      (F.col("observed") > 0).alias("passed"))


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: children whose non-null key matches no parent key (null parent keys hide nothing)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    orphans = child.select(key).where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("observed"))


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    spark = wh.fact.sparkSession
    items = [(c, orphan_count(wh.fact, c, wh[p], pc)) for c, p, pc in FACT_KEY_PARENTS]
    return _rows(spark, "foreign_keys", items)


def check_required_columns(silver: DataFrame) -> DataFrame:
    """Schema check only; no rows are read."""
    spark = silver.sparkSession
    present = set(silver.columns)
    rows = [("columns", c, 1 if c in present else 0, c in present) for c in REQUIRED_SILVER_COLUMNS]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def check_ranges(silver: DataFrame) -> DataFrame:
    aggs = [F.count_if(F.coalesce(bad(F.col(col)), F.lit(False))).alias(f"_{i}") for i, (_, col, bad) in enumerate(RANGE_RULES)]
    one = silver.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"_{i}").alias("observed")) for i, (name, _, _) in enumerate(RANGE_RULES)])
    return one.select(F.explode(stack).alias("s")).select(
        F.lit("ranges").alias("family"), "s.check", F.col("s.observed").cast("long").alias("observed"),
        (F.col("s.observed") == 0).alias("passed"),
    )


def check_not_null(fact: DataFrame) -> DataFrame:
    one = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_FACT_COLUMNS])
    stack = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("observed")) for c in NOT_NULL_FACT_COLUMNS])
    return one.select(F.explode(stack).alias("s")).select(
        F.lit("nulls").alias("family"), "s.check", F.col("s.observed").cast("long").alias("observed"),
        (F.col("s.observed") == 0).alias("passed"),
    )


def duplicate_count(df: DataFrame, col: str) -> DataFrame:
    """Rows minus distinct non-null values: each null counts as a duplicate."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(col)).alias("observed"))


def check_unique(silver: DataFrame, wh: Warehouse) -> DataFrame:
    spark = silver.sparkSession
    items = [
        ("silver_annonce_id", duplicate_count(silver, "annonce_id")),
        ("fact_annonce_id", duplicate_count(wh.fact, "annonce_id")),
        ("subdim_ville", duplicate_count(wh["subdim_ville"], "ville")),
    ]
    return _rows(spark, "duplicates", items)


def warehouse_summary(silver: DataFrame, wh: Warehouse) -> DataFrame:
    """Row counts, anomalies, cities, dates and the fact price range in one row."""
    fa = wh.fact.join(wh["dim_anomalies"].select("anomalie_id", "is_anomaly"), "anomalie_id", "left").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.min("prix").alias("min_price"),
        F.max("prix").alias("max_price"),
        F.avg(F.col("prix").cast("double")).alias("_avg"),
    )
    one = attach_row(attach_row(attach_row(silver.agg(F.count(F.lit(1)).alias("silver_rows")), fa),
                                wh["subdim_ville"].agg(F.count(F.lit(1)).alias("cities"))),
                     wh["dim_date"].agg(F.count(F.lit(1)).alias("dates")))
    return one.select(
        F.col("silver_rows").cast("long"), F.col("fact_rows").cast("long"), F.col("anomalies").cast("long"),
        F.try_divide(F.col("anomalies") * 100.0, F.col("fact_rows").cast("double")).alias("anomaly_pct"),
        F.col("cities").cast("long"), F.col("dates").cast("long"),
        F.col("min_price").cast("decimal(15,2)").alias("min_price"),
        F.col("max_price").cast("decimal(15,2)").alias("max_price"),
        F.round(F.col("_avg").cast("decimal(30,6)"), 0).cast("decimal(15,0)").alias("avg_price"),
    )


def all_checks(silver: DataFrame, wh: Warehouse) -> DataFrame:
    """Every check row of the six families (50 checks)."""
    rc = check_row_counts(silver, wh.fact).select("family", "check", "observed", "passed")
    parts = [rc, check_non_empty(wh), check_foreign_keys(wh), check_required_columns(silver), check_ranges(silver),
             check_not_null(wh.fact), check_unique(silver, wh)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def validation_report(checks: DataFrame) -> DataFrame:
    """One row per family plus ``overall``: number of checks, failures and the verdict."""
    fam = checks.groupBy("family").agg(
        F.count(F.lit(1)).cast("long").alias("checks"), F.count_if(~F.col("passed")).cast("long").alias("failed")
    )
    overall = checks.agg(
        F.lit("overall").alias("family"), F.count(F.lit(1)).cast("long").alias("checks"),
        F.count_if(~F.col("passed")).cast("long").alias("failed"),
    )
    return fam.unionByName(overall).withColumn("passed", F.col("failed") == 0)


class ValidationFailed(RuntimeError):
    """The overall validation verdict is a failure."""


#: Length limits of the silver text columns that gold stores, in characters.
SILVER_TEXT_LIMITS = {c: limit for (_, c), limit in TEXT_LIMITS.items() if c in ("annonce_id", "ville", "quartier", "type_bien")}


def load_violations(silver: DataFrame) -> DataFrame:
    """Every silver value that the warehouse can't hold: one row per listing, column and broken rule.

    Rules: ``not_null`` (a column that facts need), ``unique`` (a listing id that several rows
    share), ``length`` (too many characters) and ``range`` (too large for its decimal once
    rounded). All but ``unique`` are found in one scan.
    """
    def broken(column: str, rule: str, fails: Column) -> Column:
        return F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))

    found = [broken(c, "not_null", F.col(c).isNull()) for c in FACT_REQUIRED]
    found += [broken(c, "length", F.length(c) > limit) for c, limit in SILVER_TEXT_LIMITS.items()]
    found += [broken(c, "range", F.abs(F.rint(F.col(c) * 10.0**scale) / 10.0**scale) >= 10.0 ** (precision - scale)) for c, precision, scale in FACT_DECIMALS]
    by_row = silver.select("line_no", "annonce_id", F.explode(F.array_compact(F.array(*found))).alias("v")).select("line_no", "v.column_name", "v.rule", "annonce_id")
    shared = silver.where("annonce_id is not null").groupBy("annonce_id").agg(F.count("*").alias("n")).where("n > 1").select("annonce_id")
    repeated = silver.select("line_no", "annonce_id").join(shared, "annonce_id").select(
        "line_no", F.lit("annonce_id").alias("column_name"), F.lit("unique").alias("rule"), "annonce_id")
    return by_row.unionByName(repeated)


def _surplus(table: DataFrame, keys: list[str]) -> DataFrame:
    """How many rows repeat the key of another row; rows with a null in the key are compared like any others."""
    return table.groupBy(*keys).agg(F.count("*").alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("observed"))


def check_constraints(wh: Warehouse, silver: DataFrame | None = None) -> DataFrame:
    """The declared schema constraints as checks: keys, uniqueness, not-null, foreign keys, text lengths, decimals.

    Every column of the warehouse must be filled but for the fact measures. Each table is
    scanned once for its nulls and text lengths. Gold can't hold a value beyond its decimal, so
    with ``silver`` given the values are checked as they were before the load.
    """
    spark = wh.fact.sparkSession
    optional = {c for c, _, _ in FACT_DECIMALS} | {"age_estime"}
    parts = []
    for table, df in wh.tables.items():
        counts = {("not_null", f"{table}.{c}"): F.count_if(F.col(c).isNull()) for c in df.columns if c not in optional}
        counts |= {("text_length", f"{table}.{c}<={limit}"): F.count_if(F.length(c) > limit) for (t, c), limit in TEXT_LIMITS.items() if t == table}
        rows = df.agg(F.array(*[F.struct(F.lit(family).alias("family"), F.lit(name).alias("check"), n.cast("long").alias("observed"))
                                for (family, name), n in counts.items()]).alias("_c"))
        parts.append(rows.select(F.explode("_c").alias("_c")).select("_c.*"))
    named = [("primary_key", f"{t}.{'+'.join(keys)}", _surplus(wh[t], keys)) for t, keys in PRIMARY_KEYS.items()]
    named += [("unique", f"{t}.{'+'.join(keys)}", _surplus(wh[t], keys)) for t, keys in NATURAL_KEYS.items()]
    named += [("foreign_key", f"{child}.{c}->{parent}.{p}", orphan_count(wh[child], c, wh[parent], p)) for child, c, parent, p in FOREIGN_KEYS]
    parts += [df.select(F.lit(family).alias("family"), F.lit(name).alias("check"), F.col("observed").cast("long")) for family, name, df in named]
    if silver is not None:
        columns = spark.createDataFrame([(c,) for c, _, _ in FACT_DECIMALS], "column_name string")
        broken = load_violations(silver).where("rule = 'range'").groupBy("column_name").agg(F.count("*").alias("n"))
        parts.append(columns.join(broken, "column_name", "left").select(
            F.lit("decimal_range").alias("family"), F.concat(F.lit("fact_annonces."), "column_name").alias("check"), F.coalesce("n", F.lit(0)).alias("observed")))
    return reduce(lambda a, b: a.unionByName(b), parts).withColumn("passed", F.col("observed") == 0)
