"""The warehouse build's passes over silver, and group imputation on small rows."""

from __future__ import annotations

import pytest

from bayt.operators.dedup import dedup_exact
from bayt.operators.impute import fill_group_typical
from bayt.plans import measures
from bayt.plans.warehouse import KEY_SETS, flat_view, keyed_silver, observed_keys


def test_observed_keys_equal_distinct_combinations(cleaned):
    sk = keyed_silver(cleaned.silver)
    found = observed_keys(sk)
    for name, keys in KEY_SETS.items():
        want = sk.groupBy(*keys).agg({"age_estime": "min"}).collect()
        assert sorted(map(str, map(tuple, found[name].collect()))) == sorted(map(str, map(tuple, want)))


def test_group_medians_and_modes_fill_in_one_join(spark):
    rows = [("a", 1.0, 1990), ("a", 4.0, 1990), ("a", None, None), ("a", 2.0, 2001), (None, 5.0, None), (None, None, 1970), ("b", None, None)]
    df = spark.createDataFrame(rows, "g string, rooms double, year int")
    filled = fill_group_typical(df, ["rooms"], ["year"], ["g"])
    assert filled.columns == df.columns
    assert sorted(map(str, map(tuple, filled.collect()))) == sorted(map(str, [
        ("a", 1.0, 1990), ("a", 4.0, 1990), ("a", 2.0, 1990), ("a", 2.0, 2001), (None, 5.0, 1970), (None, 5.0, 1970), ("b", None, None)]))


def _row_shuffles(df) -> int:
    """How many exchanges the plan has, broadcasts left out."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning")


def test_small_statistics_and_dimensions_are_joined_without_a_shuffle(spark, warehouse):
    df = spark.createDataFrame([("a", 1.0, 1990), ("a", None, None)], "g string, rooms double, year int")
    assert _row_shuffles(fill_group_typical(df, ["rooms"], ["year"], ["g"])) == 0
    assert _row_shuffles(flat_view(warehouse)) == 0


def test_rows_without_copies_stay_in_place(spark):
    rows = [(3, "x", None), (1, "x", None), (2, None, "x"), (4, None, None), (5, None, None), (6, "y", "z")]
    df = spark.createDataFrame(rows, "n long, a string, b string")
    assert sorted(r["n"] for r in dedup_exact(df, ["a", "b"], "n").collect()) == [1, 2, 4, 6]


def test_imputed_rows_are_read_from_the_rows_before_them(cleaned):
    assert set(cleaned.labelled.inputFiles()) <= set(cleaned.base.inputFiles())


def test_labelled_rows_are_read_from_the_typed_rows(cleaned):
    assert set(cleaned.typed.inputFiles()) <= set(cleaned.labelled.inputFiles())


@pytest.fixture
def long_facts(spark, warehouse):
    """A broadcast limit that the facts exceed and the dimensions of places and properties don't."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    yield warehouse
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_by_place_leave_long_facts_where_they_are(long_facts):
    assert _row_shuffles(measures.measure_model(long_facts, "ville", "quartier", "prix")) == 0


def test_facts_meet_the_anomaly_table_while_they_are_narrow(long_facts):
    plan = measures.measure_model(long_facts, "ville", "is_anomaly")._jdf.queryExecution().executedPlan().toString()
    # An inner step stands further down.
    assert plan.index("BroadcastHashJoin [localisation_id") < plan.index("SortMergeJoin [anomalie_id")
