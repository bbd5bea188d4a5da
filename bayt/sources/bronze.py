"""Bronze staging: raw listing rows as text, missing-value tokens nulled, one load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.functions.text import null_missing
from bayt.plans.schema import LISTING_COLUMNS


def stage_rows(raw: DataFrame, loaded_at: dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows: ``keep`` columns copied, the 13 listing columns as text with missing tokens nulled.

    ``_loaded_at`` is one literal timestamp for the whole load, so every row
    carries the same value even if a partition is recomputed later.
    """
    keep = ["line_no", "source_file"] if keep is None else keep
    ts = loaded_at or dt.datetime.now(dt.timezone.utc)
    cols = [F.col(c) for c in keep] + [null_missing(F.col(c).cast("string")).alias(c) for c in LISTING_COLUMNS]
    return raw.select(*cols, F.lit(ts).cast("timestamp").alias("_loaded_at"))


def bronze_listings(raw: DataFrame) -> DataFrame:
    """Bronze rows without load metadata, as the cleaning reads them."""
    return stage_rows(raw).drop("_loaded_at")
