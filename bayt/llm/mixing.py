"""Mix corpus sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.operators.ordered import number_rows
from bayt.session import materialize

#: Words are runs of characters other than blanks.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the ``weights`` in turn: columns source and weight."""
    sources = docs.select(source_col).distinct()
    numbered = number_rows(sources, [F.col(source_col).asc_nulls_last()], "_n", start=0)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("_n", F.lit(len(weights))) + 1).cast("int"))
    return numbered.select(source_col, turn.alias("weight"))


def source_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of source_size and weight: its share by weight of all sizes, at most
    ``max_repeats`` times its own size.

    What a capped source leaves goes to the others by weight. All targets are the same
    multiple of their weights or the cap, so only that multiple is searched; each step is
    one aggregate over the sources and can only raise it.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total, weights = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weights if total else 0.0
    while total:
        over = F.col("weight") * F.lit(level) > cap
        full, open_weights = sizes.agg(F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if not open_weights or (higher := (total - full) / open_weights) <= level * (1 + 1e-12):
            break
        level = higher
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def _uniform(id_col: str, seed: Column | int) -> Column:
    """A repeatable number in [0, 1) for an id and a seed."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("draw"), F.lit(seed) if isinstance(seed, int) else seed), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, weights: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                max_repeats: float = 3.0, draws: int = 32, seed: int = 0) -> DataFrame:
    """Add to each document how often the mix takes it (``copies``), with ``source_size`` and ``target`` of its source.

    ``weights`` has a weight for each source (null is a source). A source's rate is its
    target over its size; each document is taken floor(rate) times, and once more where a
    hash of its id and a seed falls below the fraction. With few or uneven documents one
    such draw can miss the target, so each source uses that of ``draws`` seeds which comes
    nearest. Rows that repeat an id share its draw. A source without words has a rate of 0.
    Input columns named like the added ones are replaced.
    """
    sized = materialize(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), F.col(size_col).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = materialize(join_null_safe(sizes, weights.select(F.col(source_col).alias("source"), "weight"), ["source"]))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = materialize(source_targets(sizes, max_repeats).withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)))
    drawn = join_null_safe(sized, rates.select("source", "part"), ["source"])
    taken = drawn.groupBy("source").agg(*[
        F.sum(F.when(_uniform("_id", seed + k) < F.col("part"), F.col("size")).otherwise(0)).alias(f"d{k}") for k in range(draws)])
    miss = [F.struct(F.abs(F.col("target") - F.col("whole") * F.col("source_size") - F.col(f"d{k}")).alias("miss"), F.lit(seed + k).alias("seed"))
            for k in range(draws)]
    chosen = materialize(join_null_safe(rates, taken, ["source"]).select(
        F.col("source").alias(source_col), F.col("source_size").cast("long").alias("source_size"), "target",
        F.col("whole").alias("_whole"), F.col("part").alias("_part"), reduce(F.least, miss)["seed"].alias("_seed")))
    docs = docs.drop("source_size", "target", "copies")
    extra = F.when(_uniform(id_col, F.col("_seed")) < F.col("_part"), 1).otherwise(0)
    return join_null_safe(docs, chosen, [source_col]).withColumn("copies", (F.col("_whole") + extra).cast("int")).drop("_whole", "_part", "_seed")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times; rows taken 0 times go."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")
