"""Market prices learned from the listings: a log-linear model in which no listing prices itself.

Listings are dealt into folds by a hash of their line number. Each fold is priced by a ridge
regression over the other folds. Anomalies are priced but not learned from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.session import materialize

#: Folds, places for hashed features, and the weight of the ridge.
FOLDS, FEATURES, RIDGE = 5, 512, 0.002
#: Numbers that describe a property; a missing one counts as the typical value in the second place.
NUMBERS = {"surface": 100.0, "nb_chambres": 2.0, "nb_salles_bain": 1.0, "etage": 1.0, "annee_construction": 2000.0}


def price_features(silver: DataFrame) -> DataFrame:
    """``line_no``, ``prix``, whether to learn from the row, its fold and a vector of features that don't depend on the price.

    Sales and rentals share no coefficient, so every feature carries its transaction. Missing
    numbers are marked, and a missing text is a value of its own.
    """
    kind = F.coalesce("transaction", F.lit("none"))
    texts = {f"{c}_is": F.concat_ws("=", kind, F.coalesce(c, F.lit("none"))) for c in ("ville", "type_bien")}
    texts["is"] = kind
    texts["missing"] = F.concat_ws("=", kind, *[F.when(F.col(c).isNull(), c) for c in NUMBERS])
    numbers = {}
    for label in ("vente", "location"):
        mine = (kind == label).cast("double")
        for c, typical in NUMBERS.items():
            value = F.coalesce(F.col(c).cast("double"), F.lit(typical))
            numbers[f"{label}_{c}"] = mine * (F.log(F.greatest(value, F.lit(5.0)) / typical) if c == "surface" else F.greatest(F.lit(-50.0), F.least(F.lit(50.0), value - typical)) / 10)
    rows = silver.select("line_no", "annonce_id", "prix", ((F.col("prix") > 0) & ~F.col("is_anomaly")).alias("learn"),
                         F.pmod(F.xxhash64("line_no"), F.lit(FOLDS)).cast("int").alias("fold"), *[v.alias(c) for c, v in {**texts, **numbers}.items()])
    hashed = FeatureHasher(inputCols=[*texts, *numbers], outputCol="features", numFeatures=FEATURES).transform(rows)
    return hashed.select("line_no", "annonce_id", "prix", F.coalesce("learn", F.lit(False)).alias("learn"), "fold", "features")


def estimate_prices(silver: DataFrame, unknown: float = 1.0) -> DataFrame:
    """A market price per silver row, from the prices and features of other rows, and the row's gap to it.

    ``estimated_price`` is always above 0, and within the range of the prices learned from. With
    no price to learn from it is ``unknown``. ``price_gap`` is prix / estimated_price - 1.
    """
    rows = materialize(price_features(silver))
    known = rows.where("learn").withColumn("label", F.log("prix"))
    ranges = {r["fold"]: r for r in known.groupBy("fold").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    priced = []
    for fold in range(FOLDS):
        mine, others = rows.where(F.col("fold") == fold), [r for f, r in ranges.items() if f != fold]
        if not others:
            priced.append(mine.withColumn("estimated_price", F.lit(unknown)))
            continue
        low, high = min(r["low"] for r in others), max(r["high"] for r in others)
        if low == high:  # one price only: nothing to fit
            priced.append(mine.withColumn("estimated_price", F.exp(F.lit(low))))
            continue
        model = LinearRegression(solver="normal", regParam=RIDGE, standardization=False).fit(known.where(F.col("fold") != fold))
        inside = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction")))
        priced.append(model.transform(mine).withColumn("estimated_price", F.exp(inside)))
    columns = ["line_no", "annonce_id", "prix", "estimated_price"]
    every = reduce(DataFrame.unionByName, [p.select(*columns) for p in priced])
    return every.withColumn("price_gap", F.col("prix") / F.col("estimated_price") - 1)
