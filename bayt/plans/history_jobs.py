"""Jobs over the events of each listing: its current state, its versions and its removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bayt.plans.history import (
    current_listings,
    listing_events,
    listing_versions,
    market_stock_by_day,
    price_changes,
    removal_outcomes,
    retire_listings,
)
from bayt.session import materialize
from bayt.sources.tables import publish_run


def merge_listing_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per listing, after merging the delivered changes into the listing table in place."""
    return current_listings(listing_events(spark, source_dir)).drop("line_no")


def listing_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each listing with its validity period, written as a table."""
    versions = listing_versions(listing_events(spark, source_dir))
    return publish_run(spark, "history", {"listing_history": versions}).read(spark, "listing_history")


def retire_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each listing is active or retired; writes the active listings and an archive of the retired ones."""
    current = current_listings(listing_events(spark, source_dir)).drop("line_no")
    judged = materialize(retire_listings(current, spark.read.parquet(f"{source_dir}/listing_removals.parquet")))
    notice = ("removed_at", "removal_id", "reason")
    run = publish_run(spark, "market", {
        "listings_active": judged.where("status = 'active'").drop("status", *notice), "listings_retired": judged.where("status = 'retired'").drop("status")})
    retired = run.read(spark, "listings_retired")
    active = run.read(spark, "listings_active")
    return active.selectExpr("annonce_id", "'active' AS status", *(f"CAST(NULL AS {t}) AS {c}" for c, t in retired.select(*notice).dtypes)).unionByName(
        retired.selectExpr("annonce_id", "'retired' AS status", *notice))


def update_price_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The old and new price of each listing that changed."""
    return price_changes(listing_events(spark, source_dir))


def removal_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last price and the days listed of each listing taken off the market."""
    return removal_outcomes(listing_events(spark, source_dir), spark.read.parquet(f"{source_dir}/listing_removals.parquet"))


def market_stock_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings on the market per city and day, with arrivals, exits and concluded deals."""
    return market_stock_by_day(listing_events(spark, source_dir), spark.read.parquet(f"{source_dir}/listing_removals.parquet"))
