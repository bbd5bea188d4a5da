"""A monthly price index that compares like with like.

A least-squares model explains the logarithm of the price by that of the area and by effects of
city, property type and month. Spark sums the products that the model needs, with the effects of
all cities already taken out, so what is left to solve has one row per month and type, however
many listings and cities there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.session import materialize

#: Share of an effect's own sum of squares below which the rest of it counts as explained by other effects.
TOLERANCE = 1e-11


def month_effects(products: pd.DataFrame) -> pd.DataFrame:
    """The effect of each month less that of the first month, from the sums of products of one transaction.

    Effects are eliminated one by one, the least explained first. Those that the others explain
    fully stay out, and a difference that depends on them is not determined and becomes NaN.
    """
    names = sorted(set(products["i"]) | set(products["j"]))  # the price, "y", comes last
    at = {name: k for k, name in enumerate(names)}
    rows, columns = products["i"].map(at).to_numpy(), products["j"].map(at).to_numpy()
    left, own = np.zeros((len(names), len(names))), np.ones(len(names))
    left[rows, columns] = left[columns, rows] = products["value"]
    own[rows[rows == columns]] = np.maximum(products["own"].to_numpy()[rows == columns], 1e-300)
    out = np.ones(len(names) - 1, dtype=bool)
    while out.any():
        k = int(np.argmax(np.where(out, np.diag(left)[:-1] / own[:-1], -np.inf)))
        if left[k, k] <= TOLERANCE * own[k]:
            break
        out[k] = False
        left[k] /= left[k, k]
        factors = left[:, k].copy()
        factors[k] = 0
        left -= factors[:, None] * left[k]
    effects = np.where(out, 0, left[:-1, -1])
    # Each column is a change of all effects that leaves every fitted price as it is.
    unseen = np.where(out[:, None], np.eye(len(out)), -left[:-1, :-1])[:, out]
    months = [k for k, name in enumerate(names) if name.startswith("m")]
    change = effects[months] - effects[months[0]]
    moved = np.abs(unseen[months] - unseen[months[0]]).max(axis=1, initial=0)
    return pd.DataFrame({"transaction": products["transaction"].iloc[0], "month": [names[k][1:] for k in months], "effect": np.where(moved < 1e-6, change, np.nan)})


def constant_quality_index(silver: DataFrame) -> DataFrame:
    """Price index per transaction and month with listings; the transaction's first month has 100.

    Listings need a price and an area above 0 and a date. The index is null where the listings
    don't tell a month's effect apart from those of cities, types and areas. One task per
    transaction solves a system with one row per month and type.
    """
    area, price = F.log(F.col("surface") / 100), F.log("prix")
    cells = materialize(silver.where("prix > 0 and surface > 0 and date_publication is not null").groupBy(
        "transaction", "ville", F.concat(F.lit("m"), F.date_format("date_publication", "yyyy-MM")).alias("m"),
        F.coalesce(F.concat(F.lit("t="), "type_bien"), F.lit("t")).alias("t"),
    ).agg(F.count("*").cast("double").alias("n"), F.sum(area).alias("x"), F.sum(price).alias("y"), F.sum(area * area).alias("xx"), F.sum(area * price).alias("xy")))

    whole = cells.selectExpr(
        "transaction", "stack(9, m, m, n, t, t, n, m, t, n, m, 'x', x, t, 'x', x, m, 'y', y, t, 'y', y, 'x', 'x', xx, 'x', 'y', xy) AS (i, j, value)",
    ).withColumn("own", F.col("value"))
    # What the city effects explain: the product of a city's two sums over its number of listings.
    sums = cells.selectExpr("transaction", "ville", "stack(4, m, n, t, n, 'x', x, 'y', y) AS (name, total)")
    by_city = sums.groupBy("transaction", "ville", "name").agg(F.sum("total").alias("total")).groupBy("transaction", "ville").agg(
        F.collect_list(F.struct("name", "total")).alias("sums"), F.sum(F.when(F.col("name").startswith("m"), F.col("total"))).alias("n"))
    first = by_city.select("transaction", "sums", "n", F.inline("sums").alias("i", "i_total"))
    explained = first.select("transaction", "i", "i_total", "n", F.inline("sums").alias("j", "j_total")).where("i <= j").select(
        "transaction", "i", "j", (-F.col("i_total") * F.col("j_total") / F.col("n")).alias("value"), F.lit(0.0).alias("own"))
    products = whole.unionByName(explained).groupBy("transaction", "i", "j").agg(F.sum("value").alias("value"), F.sum("own").alias("own"))
    effects = products.groupBy("transaction").applyInPandas(month_effects, "transaction string, month string, effect double")
    months = cells.groupBy("transaction", F.substring("m", 2, 20).alias("month")).agg(F.sum("n").cast("long").alias("listings"))
    return join_null_safe(months, effects, ["transaction", "month"], "left").select(
        "transaction", F.split_part("month", F.lit("-"), F.lit(1)).cast("int").alias("year"), F.split_part("month", F.lit("-"), F.lit(2)).cast("int").alias("month"),
        "listings", (100 * F.exp(F.nanvl("effect", F.lit(None).cast("double")))).alias("price_index"))
