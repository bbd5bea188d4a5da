"""The rebuild of silver and gold from the current listings, after all delivered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.operators.joins import attach_row
from bayt.operators.ordered import number_rows
from bayt.plans.history import current_listings, listing_events
from bayt.plans.pipeline_jobs import publish_together, write_silver
from bayt.plans.rules_version import combined_fingerprint
from bayt.plans.schema import LISTING_COLUMNS
from bayt.plans.warehouse_jobs import write_warehouse
from bayt.session import materialize
from bayt.sources.tables import Run, source_fingerprint


def current_as_bronze(merged: DataFrame) -> DataFrame:
    """Merged listings as bronze rows with a file-order ordinal.

    Listings from the base keep their line number; inserted ones follow all of
    them, in (arrived_at, update_id) order.
    """
    top = merged.agg(F.coalesce(F.max("line_no"), F.lit(0)).alias("_top"))
    inserted = number_rows(merged.where(F.col("line_no").isNull()), ["arrived_at", "update_id"], "_k")
    inserted = attach_row(inserted, top).withColumn("line_no", F.col("_top") + F.col("_k"))
    rows = merged.where(F.col("line_no").isNotNull()).unionByName(inserted.drop("_k", "_top"))
    return rows.select("line_no", *LISTING_COLUMNS)


def updates_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """The fingerprint of the layers built from the raw listings and their delivered changes."""
    return combined_fingerprint(source_fingerprint(spark, [f"{source_dir}/listings_raw.parquet", f"{source_dir}/listing_updates.parquet"]))


def refresh_from_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold rebuilt from the current listings and published together; returns the new facts."""
    source = updates_fingerprint(spark, source_dir)
    rows = current_as_bronze(materialize(current_listings(listing_events(spark, source_dir))))
    built: dict = {}

    def silver() -> tuple[Run, int]:
        run, built["silver"], counts = write_silver(rows, source=source)
        return run, counts["silver_rows"]

    def gold() -> tuple[Run, int]:
        run, built["gold"], facts = write_warehouse(built["silver"], source=source)
        return run, facts

    publish_together(spark, [("silver", "annonces_clean", silver), ("gold", "fact_annonces", gold)])
    return built["gold"].fact
