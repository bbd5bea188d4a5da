"""Gross rental yields: a year's rent per square metre over the sale price per square metre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.operators.quantiles import exact_quantiles

SALE, RENTAL = "vente", "location"


def rental_yields(silver: DataFrame) -> DataFrame:
    """Median sale price, median monthly rent and yield per city, district and type, and per city and type (district null).

    Only places with at least one sale and one rental have a yield. Anomalies take part, as
    their flags also catch ordinary rents.
    """
    unknown = F.lit("unknown")
    rows = silver.where((F.col("prix_par_m2") > 0) & F.col("transaction").isin(SALE, RENTAL)).select(
        F.coalesce("ville", unknown).alias("ville"), F.coalesce("quartier", unknown).alias("quartier"), F.coalesce("type_bien", unknown).alias("type_bien"), "transaction", "prix_par_m2")
    places = rows.withColumn("quartier", F.explode(F.array("quartier", F.lit(None).cast("string"))))
    keys = ["ville", "quartier", "type_bien"]
    medians = exact_quantiles(places, "prix_par_m2", [0.5], by=[*keys, "transaction"])
    sales, rentals = (medians.where(F.col("transaction") == t).select(*keys, F.col("n").alias(n), F.col("value").alias(v)) for t, n, v in (
        (SALE, "sales", "sale_price_m2"), (RENTAL, "rentals", "monthly_rent_m2")))
    return join_null_safe(sales, rentals, keys).select(
        *keys, "sales", "rentals", "sale_price_m2", "monthly_rent_m2", (12 * F.col("monthly_rent_m2") / F.col("sale_price_m2")).alias("gross_yield"))
