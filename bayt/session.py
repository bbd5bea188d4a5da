"""Session helpers: a tuned SparkSession, the shared folders and lineage cuts.

Two folders matter to the jobs. Tables are published under the session's
``spark.sql.warehouse.dir``. Intermediate results that must not be recomputed
(statistics rounds, sorted ordinals) are cut from their lineage with a reliable
``checkpoint()`` into ``spark.checkpoint.dir``; when that setting is absent we
fall back to a folder inside the warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def get_session(app_name: str = "bayt", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume: AQE on, UTC, ANSI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder that holds published tables."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage: later stages that join statistics back to these
    rows read the table instead of recomputing every earlier step, and a lost
    executor costs a re-read rather than a recomputation of the whole chain.
    Unlike ``checkpoint()``, the rows are computed only once, and later reads
    get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def new_run_id() -> str:
    """A unique id for one run's output folder."""
    return uuid.uuid4().hex[:16]
