"""A fingerprint of the cleaning and warehouse rules, so that tables built by older rules are not reused."""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import SparkSession

from bayt.functions import parse, text
from bayt.operators import dedup, impute, ordered, quantiles
from bayt.plans import listings, schema, warehouse
from bayt.plans.schema import CleaningConfig
from bayt.sources.tables import source_fingerprint

#: The modules whose code decides what the silver and gold tables hold.
RULE_MODULES = (parse, text, dedup, impute, ordered, quantiles, schema, listings, warehouse)


def rules_version(cfg: CleaningConfig | None = None) -> str:
    """A digest of the rules' code and settings."""
    code = "".join(inspect.getsource(module) for module in RULE_MODULES)
    return hashlib.sha1(f"{code}{cfg or CleaningConfig()!r}".encode()).hexdigest()


def combined_fingerprint(source: str, cfg: CleaningConfig | None = None) -> str:
    """The fingerprint of tables built from ``source`` by the present rules."""
    return hashlib.sha1(f"{source}/{rules_version(cfg)}".encode()).hexdigest()


def listings_fingerprint(spark: SparkSession, source_dir: str, cfg: CleaningConfig | None = None) -> str:
    """The fingerprint of the layers built from the raw listings in ``source_dir``."""
    return combined_fingerprint(source_fingerprint(spark, [f"{source_dir}/listings_raw.parquet"]), cfg)
