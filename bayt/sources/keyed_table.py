"""Parquet tables that are updated in place by key, rewriting only the partitions that a change touches.

A table is partitioned by ``bucket``, a hash of its key. An update reads the buckets of its
keys, combines old and new rows and overwrites these partitions alone. Updates have to be
idempotent: one that stops halfway is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.session import materialize

#: Partitions of a table; fixed once the table exists.
BUCKETS = 256
APPLIED_SCHEMA = "path string, length bigint, modified timestamp"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def update_table(path: str, key: str, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> int:
    """Combine ``incoming`` with the table's rows of the same buckets and write these back.

    Returns the number of buckets that were open to change, all of them for a new table.

    ``combine`` takes old and new rows together, dealt by their ``bucket``, and returns the rows to keep, with the same
    columns. If it groups by ``bucket`` and key, a new table is shuffled only once. It must look at rows of one key at a time and give the same result when rows come twice.
    """
    old = read_or_none(incoming.sparkSession, path)
    incoming = incoming.withColumn("bucket", bucket_of(key, buckets))
    if old is None:
        _overwrite(combine(incoming.repartition("bucket")), path)
        return buckets
    incoming = materialize(incoming)
    touched = [r[0] for r in incoming.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    if touched:
        rows = old.where(F.col("bucket").isin(touched)).select(*incoming.columns).unionByName(incoming)
        # Written apart first: a partition can't be overwritten while it is read.
        # A written bucket is read in pieces, which meet again so that they don't become a file each.
        _overwrite(materialize(combine(rows.repartition("bucket"))).hint("rebalance", "bucket"), path)
    return len(touched)


def _overwrite(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("bucket").parquet(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files under ``path``, with size and time of change; reads none of their data."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
        .select("path", F.col("length"), F.col("modificationTime").alias("modified"))
    )


def unapplied_files(spark: SparkSession, source: str, ledger: str) -> tuple[list[str], bool]:
    """The files under ``source`` that ``ledger`` doesn't list, and whether a listed one has since changed or gone."""
    files = {(r["path"], r["length"], r["modified"]) for r in data_files(spark, source).collect()}
    known = read_or_none(spark, ledger)
    applied = {(r["path"], r["length"], r["modified"]) for r in known.collect()} if known is not None else set()
    return sorted(path for path, _, _ in files - applied), bool(applied - files)


def mark_applied(spark: SparkSession, source: str, files: list[str], ledger: str) -> None:
    """List ``files`` as applied, once the tables hold their rows."""
    data_files(spark, source).where(F.col("path").isin(files)).coalesce(1).write.mode("append").parquet(ledger)
