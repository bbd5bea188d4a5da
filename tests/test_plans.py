"""Physical plan checks: no Python in the hot path, pruning and pushdown at the scan, distributed numbering."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from bayt.operators.ordered import number_rows_distributed
from bayt.plans.measures import kpi_overview, measure_model


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_no_python_in_silver_gold_or_measures(cleaned, warehouse):
    for df in (cleaned.silver, warehouse.fact, measure_model(warehouse), kpi_overview(warehouse)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_projection_and_filter_reach_the_scan(warehouse):
    text = plan_text(warehouse.fact.where(F.col("prix") > 1000).select("annonce_id", "prix"))
    assert "ReadSchema: struct<annonce_id:string,prix:decimal(15,2)>" in text
    assert "GreaterThan(prix" in text


def test_distributed_numbering_has_no_single_partition_exchange_over_rows(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    text = plan_text(number_rows_distributed(df, ["k"], "n"))
    # The only single-partition step is the offsets window over one row per partition.
    assert text.count("SinglePartition") <= 1
    assert "BroadcastHashJoin" in text
