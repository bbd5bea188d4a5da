"""Listings that advertise the same property under different ids.

Listings of one place, size and title whose prices lie in one narrow step are alike by
definition, so they are first reduced to one row, whatever their number. These rows are then
compared only where they share one of their titles' rarest words and their prices are close:
two titles that share most of their words always share one of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayt.functions.text import fold_accents
from bayt.operators.components import connected_components
from bayt.operators.joins import join_spread
from bayt.session import materialize

#: What two adverts of one property have in common.
SAME = ["transaction", "ville", "type_bien", "surface", "nb_chambres"]
#: Width of a price step in logarithms. Prices in one step differ by less than 5%, and those three steps apart by more.
PRICE_STEP = 0.05
#: Neighbouring price steps that are compared in one place. An advert is sent to a second such band only if its close prices reach into it.
BAND = 4


def title_words(title: Column | str) -> Column:
    """The distinct runs of letters and decimal digits of a title, without case and accents, in order."""
    plain = fold_accents(F.lower(title))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def rare_words(adverts: DataFrame) -> DataFrame:
    """``advert`` and ``rare`` per row of ``advert``, ``place`` and ``words``: the words of which it shares at least one with every title that is 80% like its own.

    A title of n words shares at least 4n/5 with such a title, so one of any n/5 + 1 words is
    shared. The rarest among the adverts of the same place and size are taken, without those
    that no other advert has.
    """
    words = materialize(adverts.select("advert", "place", F.explode("words").alias("word")))
    counted = join_spread(words, words.groupBy("place", "word").agg(F.count("*").alias("uses")), ["place", "word"])
    ranked = counted.groupBy("advert").agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    size = F.size("ranked")
    rarest = F.slice("ranked", F.lit(1), size - F.ceil(size * 4 / 5).cast("int") + 1)
    return ranked.select("advert", F.filter(rarest, lambda w: w["uses"] > 1)["word"].alias("rare")).where(F.size("rare") > 0)


def advert_links(adverts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of adverts with close prices and titles that share 80% of their words."""
    # Most adverts have no other of their place and size within two price steps. The rest get one advert's number as a short name for both.
    along = Window.partitionBy(*SAME).orderBy("step", "advert")
    close = (F.col("step") - F.lag("step").over(along) <= 2) | (F.lead("step").over(along) - F.col("step") <= 2)
    adverts = materialize(adverts.select("advert", F.first("advert").over(along).alias("place"), "words", "step", "low", "high", close.alias("close")).where("close").drop("close"))
    keyed = materialize(adverts.join(rare_words(adverts), "advert").withColumn("word", F.explode("rare")).drop("rare"))
    band = F.floor(F.col("step") / BAND)
    reached = F.array_distinct(F.array(band, F.floor((F.col("step") + 2) / BAND)))
    lower = keyed.select("place", "word", F.explode(reached).alias("band"), F.col("step").alias("own_step"),
                         F.col("advert").alias("a"), F.col("words").alias("a_words"), F.col("high").alias("a_price"))
    upper = keyed.select("place", "word", band.alias("band"), "step", F.col("advert").alias("b"), F.col("words").alias("b_words"), F.col("low").alias("b_price"))
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return lower.join(upper, ["place", "word", "band"]).where(
        F.col("step").between(F.col("own_step"), F.col("own_step") + 2)
        & ((F.col("own_step") < F.col("step")) | (F.col("a") < F.col("b"))) & (20 * (F.col("b_price") - F.col("a_price")) <= F.col("b_price"))
        & (5 * shared >= 4 * (F.size("a_words") + F.size("b_words") - shared))).select("a", "b")


def duplicate_adverts(silver: DataFrame) -> DataFrame:
    """The property of each silver row: its smallest line number, its number of adverts and their lowest price.

    Two rows match if they agree in transaction, city, type, area and bedrooms, their prices
    differ by at most 5% of the higher and their titles share at least 80% of their words. Chains
    of matches are one property. Rows that lack one of these values stand alone.
    """
    words = title_words("titre")
    known = (F.col("prix") > 0) & (F.size(words) > 0)
    for column in SAME:
        known = known & F.col(column).isNotNull()
    rows = materialize(silver.select("line_no", "prix", *SAME, F.when(known, words).alias("words"), F.when(known, F.floor(F.log("prix") / PRICE_STEP)).alias("step")))
    alone = rows.where("words is null").select("line_no", F.col("line_no").alias("property_line_no"), F.lit(1).cast("long").alias("adverts"), F.col("prix").alias("lowest_price"))
    compared = rows.where("words is not null")
    alike = [*SAME, "words", "step"]
    adverts = materialize(compared.groupBy(*alike).agg(
        F.min("line_no").alias("advert"), F.count("*").alias("n"), F.min("prix").alias("low"), F.max("prix").alias("high")))
    roots = connected_components(advert_links(adverts)).withColumnRenamed("node", "advert")
    # Properties are put together from numbers alone; titles and places are joined once they are known.
    placed = materialize(adverts.select("advert", "n", "low").join(roots, "advert", "left").withColumn("property_line_no", F.coalesce("root", "advert")).drop("root"))
    properties = placed.groupBy("property_line_no").agg(F.sum("n").alias("adverts"), F.min("low").alias("lowest_price"))
    known_properties = join_spread(placed.select("advert", "property_line_no"), properties, ["property_line_no"])
    # Only properties with several adverts have to be looked up.
    named = adverts.select("advert", *alike).join(known_properties.where("adverts > 1"), "advert").drop("advert")
    found = join_spread(compared.select("line_no", "prix", *alike), materialize(named), alike, "left")
    return found.select("line_no", F.coalesce("property_line_no", "line_no").alias("property_line_no"), F.coalesce("adverts", F.lit(1)).cast("long").alias("adverts"),
                        F.coalesce("lowest_price", "prix").alias("lowest_price")).unionByName(alone)


#: The matching pairs of the table ``silver``, each listing against all others of its place and size.
MATCHING_ADVERTS_SQL = r"""
WITH t AS (
  SELECT line_no, transaction, ville, type_bien, surface, nb_chambres, prix,
         list_distinct(regexp_extract_all(strip_accents(lower(titre)), '[\p{L}\p{Nd}]+')) AS words
  FROM silver WHERE prix > 0)
SELECT a.line_no AS a, b.line_no AS b
FROM t a JOIN t b USING (transaction, ville, type_bien, surface, nb_chambres)
WHERE a.line_no < b.line_no AND 20 * abs(a.prix - b.prix) <= greatest(a.prix, b.prix) AND len(a.words) > 0 AND len(b.words) > 0
  AND 5 * len(list_intersect(a.words, b.words)) >= 4 * len(list_distinct(list_concat(a.words, b.words)))
"""
