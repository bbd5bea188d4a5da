"""Order-dependent operators that stay distributed: ordered fill and sequential numbering.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These operators split the order into ranges instead, work inside each range in
parallel, and carry what crosses a range boundary through a small table whose
size depends on the number of ranges, not on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayt.session import materialize

# Ordered-fill ranges: at least this many ordinals per range, and at most this many ranges.
MIN_RANGE_WIDTH = 8192
MAX_RANGES = 65536


def fill_range_width(df: DataFrame, order: str) -> int:
    """A range width that gives many parallel ranges yet a per-range table of at most MAX_RANGES rows."""
    lo, hi = df.agg(F.min(order), F.max(order)).collect()[0]
    if lo is None:
        return MIN_RANGE_WIDTH
    return max(MIN_RANGE_WIDTH, -(-(int(hi) - int(lo) + 1) // MAX_RANGES))


def fill_ordered(df: DataFrame, value: str, order: str, range_width: int | None = None) -> DataFrame:
    """Fill nulls of ``value`` from the nearest earlier row in ``order``; leading nulls take the nearest later value.

    ``order`` is a numeric ordinal (such as a line number). Rows are cut into
    ranges of ``range_width`` ordinals (by default sized from the ordinals'
    span, see :func:`fill_range_width`); each range is filled by a window of its
    own, and the last and first known values of every range are carried across
    ranges through a per-range table. The result does not depend on how the
    input is partitioned. A column with no value at all stays null.
    """
    if range_width is None:
        range_width = fill_range_width(df, order)
    o = F.col(order)
    rng = F.floor(o / F.lit(range_width)).cast("long")
    d = df.withColumn("_fr", rng)
    # Both fills use running frames (unbounded preceding to current row), which
    # Spark evaluates incrementally; the later-value fill runs over the reversed order.
    w_up = Window.partitionBy("_fr").orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_down = Window.partitionBy("_fr").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_prev", F.last(value, ignorenulls=True).over(w_up)).withColumn(
        "_next", F.last(value, ignorenulls=True).over(w_down)
    )
    known_order = F.when(F.col(value).isNotNull(), o)
    ranges = df.withColumn("_fr", rng).groupBy("_fr").agg(
        F.max_by(value, known_order).alias("_last"), F.min_by(value, known_order).alias("_first")
    )
    # One row per range: small enough for a single ordered window.
    w_fwd = Window.partitionBy(F.lit(0)).orderBy(F.col("_fr").asc()).rowsBetween(Window.unboundedPreceding, -1)
    w_bwd = Window.partitionBy(F.lit(0)).orderBy(F.col("_fr").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_carry_prev", F.last("_last", ignorenulls=True).over(w_fwd)).withColumn(
        "_carry_next", F.last("_first", ignorenulls=True).over(w_bwd)
    )
    out = d.join(ranges.select("_fr", "_carry_prev", "_carry_next"), on="_fr", how="left")
    filled = F.coalesce(F.col(value), F.col("_prev"), F.col("_carry_prev"), F.col("_next"), F.col("_carry_next"))
    return out.withColumn(value, filled).drop("_fr", "_prev", "_next", "_carry_prev", "_carry_next")


# Largest row count numbered in a single ordered window.
SINGLE_TASK_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str,
    start: int = 1,
    single_task_rows: int = SINGLE_TASK_ROWS,
    max_rows: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order_cols``.

    Up to ``single_task_rows`` rows are numbered by one ordered window; beyond
    that, :func:`number_rows_distributed` keeps the work spread over all tasks.
    The rows are counted to decide, unless ``max_rows``, a known upper bound on
    the row count (such as the size of the table a dimension is drawn from),
    already settles it. Ties in ``order_cols`` are numbered in an unspecified
    order, so use a unique order for stable numbers.
    """
    small = max_rows is not None and max_rows <= single_task_rows
    if small or df.count() <= single_task_rows:
        return number_rows_bounded(df, order_cols, name, start)
    return number_rows_distributed(df, order_cols, name, start)


def number_rows_distributed(df: DataFrame, order_cols: list[str | Column], name: str, start: int = 1) -> DataFrame:
    """Number rows in ascending ``order_cols`` without moving them into one task.

    A global sort range-partitions the rows; ``monotonically_increasing_id`` then
    gives each row its position inside its sorted partition, and one offset per
    partition (a table as small as the partition count) turns it into a global
    number. The sorted rows are written once first, so the positions and the
    offsets see the same partitions.
    """
    s = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    s = materialize(s)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pc"))
    w = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_pc").over(w), F.lit(0)))
    # One row per partition: a proven bound for a broadcast.
    out = s.join(F.broadcast(offsets.select("_pid", "_off")), on="_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return out.withColumn(name, (F.col("_off") + local + F.lit(start)).cast("long")).drop("_pid", "_mid", "_off")


def number_rows_bounded(df: DataFrame, order_cols: list[str | Column], name: str, start: int = 1) -> DataFrame:
    """Number rows of a table with a proven small size (a label domain, flag combinations) in one window."""
    w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))
