"""Staging of CSV export files, each once: a ledger lists the loaded files by name and content.

A load parses only the files that the ledger doesn't list, writes their rows into a folder of
its own and then adds them to the ledger. A load that stops before that leaves nothing
visible, and the next one repeats it. A file that comes again with other content is loaded
anew, and its old rows are no longer part of the deliveries that hold the new one.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.plans.schema import LISTING_COLUMNS
from bayt.session import materialize, new_run_id
from bayt.sources.bronze import stage_rows
from bayt.sources.csv_lines import parse_csv_lines
from bayt.sources.tables import layer_path

LEDGER_SCHEMA = "source_file string, digest string, load_id string"
ROWS_SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", _loaded_at timestamp, load_id string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def file_digests(lines: DataFrame) -> DataFrame:
    """One row per file with a digest of its numbered lines, in whatever order they are read."""
    parts = [F.sum(F.xxhash64("line_no", "text", F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy(F.col("file_name").alias("source_file")).agg(F.concat_ws("/", F.count("*"), *parts).alias("digest"))


def stage_csv_files(lines: DataFrame, root: str | None = None) -> tuple[DataFrame, str, int]:
    """Load the files among ``lines`` that were never loaded.

    Returns the staged rows of all files in ``lines`` (``source_file``, ``line_no``, the listing
    columns, ``_loaded_at``), a fingerprint of these files, and how many files were new.
    """
    spark = lines.sparkSession
    base = layer_path(spark, "bronze_csv", root)
    files = materialize(file_digests(lines))
    new = files.join(_read(spark, f"{base}/files", LEDGER_SCHEMA), ["source_file", "digest"], "left_anti")
    added = new.count()
    if added:
        load_id = new_run_id()
        chosen = lines.join(new.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
        parsed = parse_csv_lines(chosen).withColumnRenamed("file_name", "source_file")
        stage_rows(parsed, keep=["source_file", "line_no"]).write.parquet(f"{base}/rows/load_id={load_id}")
        new.withColumn("load_id", F.lit(load_id)).coalesce(1).write.mode("append").parquet(f"{base}/files")
    # Two loads at once may both have staged a file: one of them counts.
    loads = _read(spark, f"{base}/files", LEDGER_SCHEMA).join(files, ["source_file", "digest"]).groupBy("source_file").agg(F.min("load_id").alias("load_id"))
    rows = _read(spark, f"{base}/rows", ROWS_SCHEMA).join(loads, ["source_file", "load_id"]).drop("load_id")
    whole = files.agg(F.concat_ws("/", F.count("*"), F.sum(F.xxhash64("source_file", "digest").cast("decimal(38,0)")))).first()[0]
    return rows, hashlib.sha1(whole.encode()).hexdigest(), added
