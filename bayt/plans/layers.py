"""Published layers as inputs: reuse the newest silver or gold run built from the same source files.

Reports, checks and profiles read the warehouse rather than rebuilding it.
Each published run records a fingerprint of the raw files and the rules it was
built from; a report takes the newest run with the current fingerprint and builds and
publishes one only when none exists, so neither a changed input nor a changed rule
is ever served from an older run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bayt.plans.cleaning_jobs import read_listings_raw
from bayt.plans.pipeline_jobs import publish_silver
from bayt.plans.rules_version import listings_fingerprint
from bayt.plans.warehouse import DIMENSION_TABLES, Warehouse
from bayt.plans.warehouse_jobs import publish_warehouse
from bayt.sources.bronze import stage_rows
from bayt.sources.tables import current_run, layer_path


def load_warehouse(spark: SparkSession, run_id: str, root: str | None = None) -> Warehouse:
    """The 13 gold tables and the fact rejects of one published run."""
    base = f"{layer_path(spark, 'gold', root)}/runs/{run_id}"
    tables = {name: spark.read.parquet(f"{base}/{name}") for name in [*DIMENSION_TABLES, "fact_annonces"]}
    return Warehouse(tables, spark.read.parquet(f"{base}/fact_rejects"))


def silver_for(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The silver table built from ``source_dir``'s listings: the published one, else a new run."""
    fp = listings_fingerprint(spark, source_dir)
    run = current_run(spark, "silver", root, source=fp)
    if run is not None:
        return spark.read.parquet(f"{layer_path(spark, 'silver', root)}/runs/{run}/annonces_clean")
    silver, _ = publish_silver(stage_rows(read_listings_raw(spark, source_dir)), root, source=fp)
    return silver


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse built from ``source_dir``'s listings: the published one, else a new run."""
    fp = listings_fingerprint(spark, source_dir)
    run = current_run(spark, "gold", root, source=fp)
    if run is not None:
        return load_warehouse(spark, run, root)
    wh, _ = publish_warehouse(silver_for(spark, source_dir, root), root, source=fp)
    return wh
