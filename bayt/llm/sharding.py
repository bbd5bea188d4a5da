"""Deal documents into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.llm.ranking import rank_within
from bayt.session import materialize


def interleave_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, gapless from 0).

    Rows of each source are put in a seeded order. A row's rank over its source's row count
    spreads every source evenly over (0, 1); sorted by it, any stretch of the result holds
    each source in proportion. The sorted rows are cut into shards whose row counts differ
    by one at most. Null is a source of its own; equal rows are dealt like any others.
    """
    ties = [F.col(c) for c, kind in docs.dtypes if not kind.startswith("map")]
    rows = materialize(docs.withColumn("_order", F.xxhash64(F.lit(seed), *ties)))
    names = [c for c, kind in docs.dtypes if not kind.startswith("map")]
    ranked = rank_within(rows, [source_col], "_order", names, "_rank", "_of")
    spread = (F.col("_rank") + 0.5) / F.col("_of")
    placed = materialize(ranked.withColumn("_place", ((spread - 0.5) * F.lit(float(2**63))).cast("long")).drop("_rank", "_of"))
    out = rank_within(placed, [], "_place", ["_order", *names], "_at", "_all")
    shard = F.expr(f"_at * {shards} div _all")
    out = out.withColumn("shard", shard.cast("int"))
    return out.withColumn("slot", F.col("_at") - F.expr(f"(shard * _all + {shards - 1}) div {shards}")).drop("_order", "_place", "_at", "_all")
