"""Layer loads and the full refresh: bronze staging, the silver job and the bronze-silver-gold run.

Every layer is written as a run (see :mod:`bayt.sources.tables`), audited with
SUCCESS or FAILED, and read by the next layer from that very run, so a stopped run
never leaves a half-written layer visible and a rerun starts from the raw input.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bayt.plans.cleaning_jobs import read_listings_raw
from bayt.plans.listings import CleaningConfig, clean_counts, clean_listings
from bayt.plans.schema import LISTING_COLUMNS
from bayt.plans.rules_version import listings_fingerprint
from bayt.plans.warehouse_jobs import publish_warehouse
from bayt.sources.bronze import stage_rows
from bayt.sources.tables import Run, audit_row, export_csv, layer_path, record_runs, write_run

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "layer string, table_name string, rows_loaded bigint, load_status string, error_message string, seconds double"
)


class LayerFailed(RuntimeError):
    """A layer of the refresh failed; ``report`` holds the rows of the layers that ran."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def load_staging(spark: SparkSession, raw: DataFrame, root: str | None = None) -> tuple[DataFrame, int]:
    """Replace the bronze staging table with ``raw`` (tokens nulled, one load time); audit the load."""
    try:
        run = write_run(spark, "bronze", {"stg_annonces": stage_rows(raw)}, root)
        bronze = run.read(spark, "stg_annonces")
        rows = bronze.count()
        record_runs(spark, [run], root)
    except Exception as exc:
        audit_row(spark, "bronze", "stg_annonces", None, "FAILED", str(exc), root)
        raise
    audit_row(spark, "bronze", "stg_annonces", rows, "SUCCESS", None, root)
    return bronze, rows


def load_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load listings_raw into the bronze staging table and return the staged rows."""
    bronze, rows = load_staging(spark, read_listings_raw(spark, source_dir))
    log.info("bronze rows loaded: %d", rows)
    return bronze


def write_silver(bronze: DataFrame, root: str | None = None, cfg: CleaningConfig | None = None,
                 source: str | None = None) -> tuple[Run, DataFrame, dict]:
    """Clean bronze rows into a silver run and export it as CSV; readers don't see the run yet.

    Returns the run, its silver table and the counts of :func:`clean_counts`.
    """
    spark = bronze.sparkSession
    res = clean_listings(bronze.select("line_no", *LISTING_COLUMNS), cfg)
    run = write_run(spark, "silver", {"annonces_clean": res.silver, "transaction_rejects": res.rejects}, root, source=source)
    silver = run.read(spark, "annonces_clean")
    export_csv(silver, f"{layer_path(spark, 'exports', root)}/silver/{run.run_id}")
    counts = clean_counts(res)
    log.info("duplicates removed: %d; rows dropped by transaction: %d", counts["duplicates_removed"], counts["transaction_dropped"])
    return run, silver, counts


def publish_silver(bronze: DataFrame, root: str | None = None, cfg: CleaningConfig | None = None,
                   source: str | None = None) -> tuple[DataFrame, dict]:
    """Clean bronze rows, replace the silver table, export it as CSV, report counts and audit the load."""
    spark = bronze.sparkSession
    try:
        run, silver, counts = write_silver(bronze, root, cfg, source)
        record_runs(spark, [run], root)
    except Exception as exc:
        audit_row(spark, "silver", "annonces_clean", None, "FAILED", str(exc), root)
        raise
    audit_row(spark, "silver", "annonces_clean", counts["silver_rows"], "SUCCESS", None, root)
    return silver, counts


def publish_together(spark: SparkSession, steps: list[tuple[str, str, Callable[[], tuple[Run, int]]]], root: str | None = None) -> None:
    """Write several layers, then show all of them to readers in one step, or none if any fails.

    ``steps`` holds each layer's name, its main table and a function that writes it and returns
    its run and row count. Every layer gets one audit row that says whether its load took effect.
    """
    written: list[tuple[Run, int]] = []
    try:
        for _, _, write in steps:
            written.append(write())
        record_runs(spark, [run for run, _ in written], root)
    except Exception as exc:
        failed = min(len(written), len(steps) - 1)
        for i, (layer, table, _) in enumerate(steps):
            reason = str(exc) if i == failed else f"not published: layer {steps[failed][0]} failed"
            audit_row(spark, layer, table, None, "FAILED", reason, root)
        raise
    for (layer, table, _), (_, rows) in zip(steps, written):
        audit_row(spark, layer, table, rows, "SUCCESS", None, root)


def clean_listings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to the 32-column silver table, published, exported and audited."""
    silver, _ = publish_silver(stage_rows(read_listings_raw(spark, source_dir)), source=listings_fingerprint(spark, source_dir))
    return silver


def run_full_refresh(spark: SparkSession, raw: DataFrame, root: str | None = None, source: str | None = None) -> DataFrame:
    """Bronze, silver and gold in order, each from the table that this run wrote for the layer before.

    Returns one row per layer that ran. When a layer fails, its row is FAILED
    with the error, later layers do not run, and :class:`LayerFailed` is raised
    carrying the report.
    """
    rows: list[tuple] = []
    built: dict[str, DataFrame] = {}

    def load_bronze() -> int:
        built["bronze"], n = load_staging(spark, raw, root)
        return n

    def load_silver() -> int:
        built["silver"], counts = publish_silver(built["bronze"], root, source=source)
        return counts["silver_rows"]

    def load_gold() -> int:
        return publish_warehouse(built["silver"], root, source=source)[0].fact.count()

    def report() -> DataFrame:
        return spark.createDataFrame(rows, REPORT_SCHEMA)

    steps = [("bronze", "stg_annonces", load_bronze), ("silver", "annonces_clean", load_silver), ("gold", "fact_annonces", load_gold)]
    for layer, table, run in steps:
        t0 = time.perf_counter()
        try:
            n = run()
        except Exception as exc:
            rows.append((layer, table, None, "FAILED", str(exc), time.perf_counter() - t0))
            raise LayerFailed(f"layer {layer} failed: {exc}", report()) from exc
        rows.append((layer, table, int(n), "SUCCESS", None, max(time.perf_counter() - t0, 1e-6)))
        log.info("layer %s: %d rows in %.1f s", layer, n, rows[-1][-1])
    return report()


def run_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of bronze, silver and gold from listings_raw; rows loaded per layer."""
    return run_full_refresh(spark, read_listings_raw(spark, source_dir), source=listings_fingerprint(spark, source_dir))
