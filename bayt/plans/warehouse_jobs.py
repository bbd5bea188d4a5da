"""Publishing the gold warehouse: build every table into one run folder, export, audit, then show it to readers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bayt.plans.warehouse import Warehouse, build_warehouse, flat_view
from bayt.session import new_run_id
from bayt.sources.tables import Run, audit_row, export_csv, layer_path, record_runs, write_table


def write_warehouse(silver: DataFrame, root: str | None = None, source: str | None = None) -> tuple[Run, Warehouse, int]:
    """Build the 13 gold tables and the fact rejects straight into one run folder and export the flat view.

    Returns the run, which readers don't see yet, its tables and the number of facts. A
    repeated listing id fails before anything is written.
    """
    spark = silver.sparkSession
    run_id = new_run_id()
    base = f"{layer_path(spark, 'gold', root)}/runs/{run_id}"

    def persist(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    wh = build_warehouse(silver, persist=persist)
    export_csv(flat_view(wh), f"{layer_path(spark, 'exports', root)}/flat/{run_id}")
    return Run("gold", run_id, base, tuple(sorted([*wh.tables, "fact_rejects"])), source), wh, wh.fact.count()


def publish_warehouse(silver: DataFrame, root: str | None = None, source: str | None = None) -> tuple[Warehouse, str]:
    """Build, publish and audit the gold layer; a failure at any step leaves the tables of the last run in use."""
    spark = silver.sparkSession
    try:
        run, wh, rows = write_warehouse(silver, root, source)
        record_runs(spark, [run], root)
    except Exception as exc:
        audit_row(spark, "gold", "fact_annonces", None, "FAILED", str(exc), root)
        raise
    audit_row(spark, "gold", "fact_annonces", rows, "SUCCESS", None, root)
    return wh, run.run_id
