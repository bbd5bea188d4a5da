"""Generic operators against brute-force versions on small rows, including their large-data paths."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from bayt.operators.dedup import dedup_exact
from bayt.operators.impute import group_mode
from bayt.operators.ordered import fill_ordered, number_rows, number_rows_distributed
from bayt.operators.quantiles import exact_quantiles


def _np_quantile(values, q):
    return float(np.quantile(np.array(values, dtype=float), q, method="linear"))


@pytest.mark.parametrize("max_buffer", [0, 100_000], ids=["bucketed", "single_buffer"])
def test_exact_quantiles_match_numpy(spark, max_buffer):
    rng = random.Random(7)
    rows = []
    for g in ["hot", "cold", None]:
        n = 3000 if g == "hot" else 37
        for _ in range(n):
            v = float(rng.choice([rng.uniform(-5e6, 5e6), rng.randint(0, 9), 0.0, 1e-9, -3.0, 1250000.0]))
            rows.append((g, v))
    rows += [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.4, 0.5, 0.6, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], max_buffer_values=max_buffer).collect()
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert {r["g"] for r in got} == set(by_group)
    for r in got:
        vals = by_group[r["g"]]
        assert r["n"] == len(vals)
        assert r["value"] == pytest.approx(_np_quantile(vals, r["prob"]), rel=1e-12, abs=1e-9)


def test_exact_quantiles_single_value_and_ties(spark):
    df = spark.createDataFrame([(5.0,)] * 4 + [(1.0,)], "v double")
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, "v", [0.25, 0.5], max_buffer_values=0).collect()}
    assert got == {0.25: 5.0, 0.5: 5.0}


def test_exact_quantiles_are_the_same_double_on_both_paths(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(i % 7, rng.uniform(-1e6, 1e6)) for i in range(3000)], "g long, v double")
    probs = [0.01, 0.1, 0.25, 0.4, 0.6, 0.75, 0.99]
    one, other = ({(r["g"], r["prob"]): r["value"] for r in exact_quantiles(df, "v", probs, by=["g"], max_buffer_values=n).collect()}
                  for n in (0, 100_000))
    assert one == other and len(one) == 49


def test_fill_ordered_across_many_ranges(spark):
    rng = random.Random(3)
    n = 500
    values = [None if rng.random() < 0.6 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300)) for _ in range(n)]
    values[:7] = [None] * 7
    rows = [(i * 3 + 1, v) for i, v in enumerate(values)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "line_no long, d date").repartition(5)
    got = {r["line_no"]: r["d"] for r in fill_ordered(df, "d", "line_no", range_width=16).collect()}
    ordered = [v for _, v in sorted(rows)]
    expected, last = [], None
    for v in ordered:
        last = v if v is not None else last
        expected.append(last)
    first_known = next(v for v in ordered if v is not None)
    expected = [v if v is not None else first_known for v in expected]
    assert [got[k] for k, _ in sorted(rows)] == expected


def test_fill_ordered_example_and_all_null(spark):
    d1, d2 = dt.date(2024, 3, 5), dt.date(2024, 1, 2)
    df = spark.createDataFrame([(1, None), (2, d1), (3, None), (4, d2), (5, None)], "line_no long, d date")
    got = [r["d"] for r in fill_ordered(df, "d", "line_no").orderBy("line_no").collect()]
    assert got == [d1, d1, d1, d2, d2]
    empty = spark.createDataFrame([(1, None), (2, None)], "line_no long, d date")
    assert [r["d"] for r in fill_ordered(empty, "d", "line_no").collect()] == [None, None]


@pytest.mark.parametrize("numbering", [number_rows, number_rows_distributed], ids=["checked", "distributed"])
def test_number_rows_is_a_dense_sequence_in_order(spark, numbering):
    keys = [f"k{random.Random(i).randint(0, 10**9):010d}-{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r["k"]: r["id"] for r in numbering(df, ["k"], "id").collect()}
    assert [got[k] for k in sorted(keys)] == list(range(1, len(keys) + 1))


def test_group_mode_ties_take_smallest_and_null_group(spark):
    rows = [("x", "B"), ("x", "A"), ("x", "B"), ("x", "A"), ("x", None), (None, "Z"), (None, "Z"), ("y", None)]
    df = spark.createDataFrame(rows, "c string, q string")
    got = {r["c"]: r["mode"] for r in group_mode(df, "q", ["c"]).collect()}
    assert got == {"x": "A", None: "Z"}


def test_dedup_keeps_first_and_case_variants(spark):
    rows = [(5, "a", None), (2, "a", None), (9, "A", None), (3, "b", "x")]
    df = spark.createDataFrame(rows, "line_no long, u string, v string")
    got = sorted(r["line_no"] for r in dedup_exact(df, ["u", "v"], "line_no").collect())
    assert got == [2, 3, 9]
