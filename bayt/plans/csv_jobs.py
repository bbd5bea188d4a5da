"""From CSV export files to the warehouse: stage each file once, then rebuild all layers from the staged rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bayt.operators.ordered import number_rows_distributed
from bayt.plans.layers import load_warehouse
from bayt.plans.pipeline_jobs import publish_together, write_silver
from bayt.plans.rules_version import combined_fingerprint
from bayt.plans.schema import LISTING_COLUMNS
from bayt.plans.warehouse import Warehouse
from bayt.plans.warehouse_jobs import write_warehouse
from bayt.sources.csv_loads import stage_csv_files
from bayt.sources.tables import Run, audit_row, current_run, write_run

log = logging.getLogger(__name__)

LAYERS = [("bronze", "stg_annonces"), ("silver", "annonces_clean"), ("gold", "fact_annonces")]


def read_raw_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw CSV export lines into listing rows, adding files not seen before to the staging table."""
    rows, _, added = stage_csv_files(spark.read.parquet(f"{source_dir}/csv_lines.parquet"))
    log.info("new CSV files: %d", added)
    return rows.withColumnRenamed("source_file", "file_name").select("file_name", "line_no", *LISTING_COLUMNS)


def refresh_from_csv(lines: DataFrame, root: str | None = None) -> Warehouse:
    """Stage the files of ``lines`` and build bronze, silver and gold from all their rows.

    Rows are in order of file name, then line number; ``line_no`` of the published tables is
    their number in that order, and bronze keeps the file and ``source_line``. The three layers
    are published together, or not at all when one fails, for example on a listing id that two
    rows share. When the same files were loaded before by the same rules, their tables stay as
    they are and the audit log says that no rows were loaded.
    """
    spark = lines.sparkSession
    rows, files, _ = stage_csv_files(lines, root)
    source = combined_fingerprint(files)
    known = current_run(spark, "gold", root, source)
    if known:
        for layer, table in LAYERS:
            audit_row(spark, layer, table, 0, "SUCCESS", None, root)
        return load_warehouse(spark, known, root)
    built: dict = {}

    def bronze() -> tuple[Run, int]:
        numbered = number_rows_distributed(rows.withColumnRenamed("line_no", "source_line"), ["source_file", "source_line"], "line_no")
        run = write_run(spark, "bronze", {"stg_annonces": numbered}, root, source=source)
        built["bronze"] = run.read(spark, "stg_annonces")
        return run, built["bronze"].count()

    def silver() -> tuple[Run, int]:
        run, built["silver"], counts = write_silver(built["bronze"], root, source=source)
        return run, counts["silver_rows"]

    def gold() -> tuple[Run, int]:
        run, built["gold"], facts = write_warehouse(built["silver"], root, source)
        return run, facts

    publish_together(spark, [(*names, write) for names, write in zip(LAYERS, (bronze, silver, gold))], root)
    return built["gold"]


def refresh_from_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV export lines into the warehouse, each file once; returns the facts."""
    return refresh_from_csv(spark.read.parquet(f"{source_dir}/csv_lines.parquet")).fact
