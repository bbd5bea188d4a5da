"""The minimum slice of the cleaning: how do cities rank by average price once the obvious dirt is removed?

Only three cleaning steps apply: exact duplicates removed, prices typed, city
spellings canonicalised. Rows without a city are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.functions.parse import parse_number
from bayt.functions.text import canonical_city
from bayt.plans.listings import dedup_rows


def city_price_rank(bronze: DataFrame) -> DataFrame:
    """Per canonical city: listings, average price, dense price rank (highest first) and share of listings."""
    kept = dedup_rows(bronze).select(canonical_city("ville").alias("ville"), parse_number("prix").alias("prix"))
    per_city = kept.where(F.col("ville").isNotNull()).groupBy("ville").agg(
        F.count(F.lit(1)).alias("total_listings"), F.avg("prix").alias("avg_price")
    )
    # One row per city: the ranking window runs over a dimension-sized table.
    w = Window.partitionBy(F.lit(0))
    rank = F.dense_rank().over(w.orderBy(F.col("avg_price").desc_nulls_last()))
    return per_city.select(
        "ville", F.col("total_listings").cast("long"), "avg_price",
        F.when(F.col("avg_price").isNotNull(), rank).cast("int").alias("city_rank_price"),
        (F.col("total_listings") / F.sum("total_listings").over(w)).cast("double").alias("city_share"),
    )
