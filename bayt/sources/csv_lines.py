"""Raw CSV exports to listing rows, parsed with Spark's CSV reader functions.

The export files arrive as a table of text lines ``(file_name, line_no, text)``.
Each file's first line is its header, and files differ in column order and in
extra or missing columns. Every line is parsed by ``from_csv`` into positional
fields (quotes and doubled quotes handled, short lines padded with nulls);
the header of its file, joined by file name, maps the 13 listing columns to
positions. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayt.functions.text import null_missing
from bayt.plans.schema import LISTING_COLUMNS
from bayt.session import materialize

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fields_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(width))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Listing rows from CSV lines: ``file_name``, ``line_no`` and the 13 listing columns as text.

    Blank lines are skipped; a column a file lacks is null; cells equal to a
    missing-value token (the empty cell included) are null.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("_header"))
    # The widest header bounds the number of fields of any line of any file.
    width = headers.agg(F.max(F.size(F.split("_header", ",")))).collect()[0][0] or 0
    if width == 0:
        return lines.sparkSession.createDataFrame(
            [], "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)
        )
    schema = _fields_schema(width)
    header_names = headers.select("file_name", F.from_csv("_header", schema, CSV_OPTIONS).alias("_h")).select(
        "file_name", F.array(*[F.col(f"_h.f{i}") for i in range(width)]).alias("_names")
    )
    body = lines.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", F.from_csv("text", schema, CSV_OPTIONS).alias("_r")
    ).select("file_name", "line_no", F.array(*[F.col(f"_r.f{i}") for i in range(width)]).alias("_vals"))
    j = body.join(header_names, "file_name")
    cols = []
    for c in LISTING_COLUMNS:
        pos = F.array_position(F.col("_names"), F.lit(c)).cast("int")
        cols.append(null_missing(F.when(pos > 0, F.try_element_at(F.col("_vals"), pos))).alias(c))
    return j.select("file_name", F.col("line_no").cast("long"), *cols)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of CSV files under ``path``: ``file_name``, ``line_no`` from 1 and ``text``.

    Large files are read in blocks by several tasks. A line's number is its place in its block
    plus the lines of the blocks before it.
    """
    meta = F.col("_metadata")
    lines = materialize(spark.read.text(path).select(
        meta["file_path"].alias("file_name"), meta["file_block_start"].alias("_block"), F.monotonically_increasing_id().alias("_at"), F.col("value").alias("text")))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return lines.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "text")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV export files under ``path`` as listing rows: every column text, matched by each file's own header.

    Files may differ in their columns and the order of these; a column that a file lacks is
    null, and so are missing-value tokens. ``source_file`` is the file a row came from.
    """
    return parse_csv_lines(read_csv_lines(spark, path)).withColumnRenamed("file_name", "source_file").select("source_file", "line_no", *LISTING_COLUMNS)
