"""Table sinks: layer tables, run-level publishing, the audit log and CSV exports.

Every run writes its tables into a folder of its own, ``<layer>/runs/<run_id>/<table>``.
Only after all of them are written, exported and counted does the run go into the
append-only manifest; readers take the newest run listed there. Layers that belong
together are listed in one step. A failed or interrupted run therefore never shows,
nor does a mix of old and new tables, and a rerun simply writes a new run folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.session import new_run_id, warehouse_root

AUDIT_SCHEMA = (
    "log_id string, layer string, table_name string, rows_loaded bigint, load_status string, "
    "error_message string, logged_at timestamp"
)
MANIFEST_SCHEMA = "layer string, run_id string, published_at timestamp, tables array<string>, source string"


def layer_path(spark: SparkSession, layer: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{layer}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a Parquet table at ``path``."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


@dataclass(frozen=True)
class Run:
    """The written tables of one layer: readers don't see them until :func:`record_runs` lists the run."""

    layer: str
    run_id: str
    path: str
    tables: tuple[str, ...]
    source: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{table}")


def write_run(spark: SparkSession, layer: str, tables: dict[str, DataFrame], root: str | None = None,
              run_id: str | None = None, source: str | None = None) -> Run:
    """Write every table of one run into its own folder, without publishing it.

    ``source`` is the fingerprint of the input the run was built from.
    """
    run_id = run_id or new_run_id()
    path = f"{layer_path(spark, layer, root)}/runs/{run_id}"
    for name, df in tables.items():
        write_table(df, f"{path}/{name}")
    return Run(layer, run_id, path, tuple(sorted(tables)), source)


def append_log(rows: DataFrame, path: str) -> None:
    """Append a few rows to a log as a folder of their own, ``path/entry=<id>``.

    Spark's writers keep unfinished files in a ``_temporary`` folder of the target and remove
    it at the end. Two jobs that append to one folder at a time would thus remove each other's.
    """
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/entry={uuid.uuid4().hex}")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a log that :func:`append_log` writes, and of files that lie in ``path`` itself."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def record_runs(spark: SparkSession, runs: list[Run], root: str | None = None) -> None:
    """Append finished runs to the manifest as one file; readers then switch to all of them at once."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(r.layer, r.run_id, now, list(r.tables), r.source) for r in runs]
    append_log(spark.createDataFrame(rows, MANIFEST_SCHEMA), layer_path(spark, "_manifest", root))


def publish_run(spark: SparkSession, layer: str, tables: dict[str, DataFrame], root: str | None = None,
                run_id: str | None = None, source: str | None = None) -> Run:
    """Write and publish the tables of one layer."""
    run = write_run(spark, layer, tables, root, run_id, source)
    record_runs(spark, [run], root)
    return run


def current_run(spark: SparkSession, layer: str, root: str | None = None, source: str | None = None) -> str | None:
    """The newest published run of a layer (built from ``source`` when given), or None."""
    try:
        m = read_log(spark, layer_path(spark, "_manifest", root), MANIFEST_SCHEMA).where(F.col("layer") == layer)
        if source is not None:
            m = m.where(F.col("source") == source)
        last = m.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return last[0]["run_id"] if last else None


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the Parquet files under ``paths``: names, sizes and modification times.

    Lists files only (the ``binaryFile`` source without its ``content`` column
    reads no data), so it costs one listing whatever the table size. Any
    rewrite of an input file changes the digest.
    """
    parts = []
    for p in paths:
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .load(p).select("path", "length", "modificationTime")
        )
        parts += [f"{r[0]}|{r[1]}|{r[2]}" for r in files.collect()]
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


def read_published(spark: SparkSession, layer: str, table: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Read one table of the newest published run of a layer, or of the newest one built from ``source``."""
    run = current_run(spark, layer, root, source)
    if run is None:
        raise FileNotFoundError(f"no published run for layer {layer!r}")
    return spark.read.parquet(f"{layer_path(spark, layer, root)}/runs/{run}/{table}")


def audit_row(spark: SparkSession, layer: str, table: str, rows: int | None, status: str,
              error: str | None = None, root: str | None = None) -> DataFrame:
    """Append one row to the audit log and return it."""
    now = dt.datetime.now(dt.timezone.utc)
    row = spark.createDataFrame(
        [(uuid.uuid4().hex, layer, table, rows, status, error, now)], AUDIT_SCHEMA
    )
    append_log(row, layer_path(spark, "audit/load_logs", root))
    return row


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder of gzip files: no index column, empty fields for nulls, quotes where a field needs them."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_cols: list[str], files: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted within files by ``sort_cols``.

    A range repartition on (partition, sort keys) splits a large partition value
    over many tasks instead of sending it to one, and keeps each file's rows in
    sort order, so readers skip row groups by date or location statistics.
    """
    n = files or df.sparkSession.sparkContext.defaultParallelism
    keys = [partition_col, *sort_cols]
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(path)
    )
