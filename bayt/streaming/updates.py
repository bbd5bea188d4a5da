"""Listing change records as a stream: staging, daily change counts and the upsert into current state.

* :func:`stage_updates_stream` appends every change record once to a bronze
  change table. A redelivered record (an identical copy of an ``update_id``)
  is dropped by streaming de-duplication on ``update_id``, whichever micro-batch
  it arrives in. No watermark is set, so a record captured long before its
  batch is never dropped as late. The file sink and the checkpoint make a
  restart resume without loss or duplicates.
* :func:`daily_changes_stream` keeps per (capture day, canonical city) counts
  of distinct listings and records up to date. Each micro-batch stores its
  distinct (day, city, listing, record) keys, partitioned by day and batch so
  that a replay is idempotent, and recounts only the days it touched (reading
  only those days' partitions), so late records revise their own day.
* :func:`merge_updates` upserts the latest record of each listing (greatest
  ``arrived_at``, then ``update_id``) over the base rows; it is a pure function
  of its inputs, so applying records twice or in another order changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.functions.parse import utc_date
from bayt.functions.text import canonical_city, null_missing
from bayt.plans.schema import LISTING_COLUMNS

UPDATE_SCHEMA = (
    "update_id bigint, batch_id bigint, arrived_at timestamp, "
    + ", ".join(f"{c} string" for c in LISTING_COLUMNS)
)
CHANGE_KEY_SCHEMA = "capture_date date, ville string, annonce_id string, update_id bigint, _batch bigint"


def stream_key(source: str) -> str:
    """A stable folder name for the stream state of one source path."""
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def read_updates_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change records delivered as Parquet files under the folder ``source``, as a stream.

    Missing-value tokens are nulled. ``batch_id`` may be a column of the files
    or a ``batch_id=N`` folder level.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source)
    return raw.select("update_id", "batch_id", "arrived_at", *[null_missing(c).alias(c) for c in LISTING_COLUMNS])


def stage_updates_stream(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                         files_per_trigger: int | None = None):
    """Start the staging stream (process what is available, then stop); returns the streaming query.

    Run it again after new deliveries land: it resumes from the checkpoint.
    """
    records = read_updates_stream(spark, source, files_per_trigger).dropDuplicates(["update_id"])
    writer = (
        records.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return writer.trigger(availableNow=True).start()


def change_keys(records: DataFrame) -> DataFrame:
    """Distinct (capture day, canonical city, listing, record) keys of change records."""
    return records.select(
        utc_date("arrived_at").alias("capture_date"),
        canonical_city("ville").alias("ville"),
        "annonce_id",
        "update_id",
    ).dropDuplicates(["capture_date", "ville", "annonce_id", "update_id"])


def count_changes(keys: DataFrame) -> DataFrame:
    """Distinct listings and records per (capture day, city)."""
    return keys.groupBy("capture_date", "ville").agg(
        F.count_distinct("annonce_id").cast("long").alias("listings"),
        F.count_distinct("update_id").cast("long").alias("records"),
    )


def daily_changes_stream(spark: SparkSession, source: str, keys_path: str, counts_path: str, checkpoint_path: str,
                         files_per_trigger: int | None = None):
    """Start the daily-changes stream (process what is available, then stop); returns the streaming query."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        keys = change_keys(batch).withColumn("_batch", F.lit(batch_id).cast("long")).persist()
        # Keys are stored per (capture day, micro-batch): replaying a batch after a
        # restart overwrites only that batch's partitions.
        (
            keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("capture_date", "_batch").parquet(keys_path)
        )
        # The days one micro-batch touches are few (capture dates of its records).
        touched = [r[0] for r in keys.select("capture_date").distinct().collect()]
        if touched:
            day_keys = spark.read.schema(CHANGE_KEY_SCHEMA).parquet(keys_path).where(F.col("capture_date").isin(touched))
            # Recount the touched days from every batch's keys; untouched days keep their counts.
            (
                count_changes(day_keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("capture_date").parquet(counts_path)
            )
        keys.unpersist()

    writer = (
        read_updates_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return writer.trigger(availableNow=True).start()


def change_records(updates: DataFrame) -> DataFrame:
    """Change records read as a batch: tokens nulled and each update_id once (its copies are identical)."""
    return updates.select(
        "update_id", "batch_id", "arrived_at", *[null_missing(c).alias(c) for c in LISTING_COLUMNS]
    ).dropDuplicates(["update_id"])


def latest_changes(records: DataFrame) -> DataFrame:
    """The winning record per non-null listing id: greatest arrived_at, then greatest update_id."""
    cols = [c for c in LISTING_COLUMNS if c != "annonce_id"]
    order = F.struct("arrived_at", "update_id")
    return (
        records.where(F.col("annonce_id").isNotNull())
        .groupBy("annonce_id")
        .agg(F.max_by(F.struct(*cols, "update_id", "arrived_at"), order).alias("_w"))
        .select("annonce_id", "_w.*")
    )


def base_rows(bronze: DataFrame) -> DataFrame:
    """Per non-null listing id, its bronze row with the smallest line number."""
    cols = [c for c in LISTING_COLUMNS if c != "annonce_id"]
    return (
        bronze.where(F.col("annonce_id").isNotNull())
        .groupBy("annonce_id")
        .agg(F.min_by(F.struct("line_no", *cols), F.col("line_no")).alias("_b"))
        .select("annonce_id", "_b.*")
    )


def merge_updates(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Current listing state: base rows overridden by each listing's latest change; new ids inserted.

    Output: ``annonce_id``, the 12 other listing columns, ``source`` (base or
    update), ``update_id`` and ``arrived_at`` of the winning record, and the base
    ``line_no`` (null for inserted ids).
    """
    cols = [c for c in LISTING_COLUMNS if c != "annonce_id"]
    base = base_rows(bronze)
    latest = latest_changes(records)
    b = base.select("annonce_id", "line_no", *[F.col(c).alias(f"_b_{c}") for c in cols])
    u = latest.select("annonce_id", "update_id", "arrived_at", *[F.col(c).alias(f"_u_{c}") for c in cols])
    j = b.join(u, "annonce_id", "full_outer")
    has_update = F.col("update_id").isNotNull()
    return j.select(
        "annonce_id",
        *[F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in cols],
        F.when(has_update, F.lit("update")).otherwise(F.lit("base")).alias("source"),
        "update_id",
        "arrived_at",
        "line_no",
    )
