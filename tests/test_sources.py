"""Sources and sinks: CSV lines against Python's csv module, CSV files by round trip, approximate quantiles."""

from __future__ import annotations

import csv
import os
import tempfile

import numpy as np

from bayt.functions.text import MISSING_TOKENS
from bayt.plans.schema import LISTING_COLUMNS
from bayt.sources.csv_lines import parse_csv_lines, read_csv_files
from bayt.sources.tables import export_csv
from bayt.operators.quantiles import approx_quantiles


def test_csv_lines_match_python_csv(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in LISTING_COLUMNS) for r in parse_csv_lines(lines).collect()}
    headers, expected = {}, {}
    for r in sorted(lines.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        if r["line_no"] == 1:
            headers[r["file_name"]] = next(csv.reader([r["text"]]))
            continue
        if r["text"] == "":
            continue
        vals, head = next(csv.reader([r["text"]])), headers[r["file_name"]]
        row = []
        for c in LISTING_COLUMNS:
            v = vals[head.index(c)] if c in head and head.index(c) < len(vals) else None
            row.append(None if v is None or v in MISSING_TOKENS else v)
        expected[(r["file_name"], r["line_no"])] = tuple(row)
    assert got == expected


def test_csv_lines_with_odd_rows(spark):
    # Made-up export lines: reordered header, an extra column, quoting, a short line and a blank line.
    text = [
        "prix,ville,annonce_id,devise,titre",
        '"1 250 000"," Casa ",A1,MAD,"Villa, piscine ""vue mer"""',
        "NA,Rabat,A2",
        "",
        ",,A3,,",
    ]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, text string")
    rows = {r["line_no"]: r for r in parse_csv_lines(lines).collect()}
    assert set(rows) == {2, 3, 5}
    assert rows[2]["prix"] == "1 250 000" and rows[2]["ville"] == " Casa " and rows[2]["titre"] == 'Villa, piscine "vue mer"'
    assert rows[3]["prix"] is None and rows[3]["titre"] is None and rows[3]["etage"] is None
    assert rows[5]["annonce_id"] == "A3" and rows[5]["ville"] is None


def test_csv_files_round_trip(spark):
    # Made-up listing rows with commas, quotes, edge spaces and nulls.
    data = [("A1", "Villa, \"top\"", " Casa ", None), ("A2", "plain", "Rabat", "3")]
    df = spark.createDataFrame(data, "annonce_id string, titre string, ville string, nb_chambres string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export_csv(df, f"{out}/csv")
    back = {r["annonce_id"]: r for r in read_csv_files(spark, f"{out}/csv").collect()}
    assert back["A1"]["titre"] == 'Villa, "top"' and back["A1"]["ville"] == " Casa " and back["A1"]["nb_chambres"] is None
    assert back["A2"]["nb_chambres"] == "3" and back["A2"]["etage"] is None


def test_approx_quantiles_rank_bound(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.lognormal(13, 1, 20000), rng.integers(1000, 9000, 5000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    s = np.sort(values)
    n = len(s)
    for r in approx_quantiles(df, "v", [0.25, 0.4, 0.5, 0.6, 0.75, 0.99]).collect():
        p = (n - 1) * r["prob"]
        lo = s[max(0, int(np.floor(p - 0.001 * n)))]
        hi = s[min(n - 1, int(np.ceil(p + 0.001 * n)))]
        assert lo <= r["value"] <= hi


def test_price_quantiles_approx_job_within_rank_bound(spark, sf001, cleaned):
    from bayt.plans.cleaning_jobs import price_quantiles_approx_job, price_quantiles_job

    exact = {r["stat"]: (r["value"], r["rows"]) for r in price_quantiles_job(spark, sf001).collect()}
    approx = {r["stat"]: (r["value"], r["rows"]) for r in price_quantiles_approx_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(approx[s][1] == exact[s][1] for s in exact)
    assert approx["max"][0] == exact["max"][0]

    def prices(df, label=None):
        rows = df.where(df.prix.isNotNull())
        if label:
            rows = rows.where(rows.transaction == label)
        return np.sort(np.array([r[0] for r in rows.select("prix").collect()], dtype=float))

    typed, base = cleaned.typed, cleaned.base
    subsets = {
        "rental_p60": (prices(typed, "location"), 0.6), "sale_p40": (prices(typed, "vente"), 0.4),
        "q1_vente": (prices(base, "vente"), 0.25), "q3_vente": (prices(base, "vente"), 0.75),
        "q1_location": (prices(base, "location"), 0.25), "q3_location": (prices(base, "location"), 0.75),
        "p99": (prices(base), 0.99), "q1": (prices(base), 0.25), "q2": (prices(base), 0.5), "q3": (prices(base), 0.75),
    }
    for stat, (s_, q) in subsets.items():
        n = len(s_)
        assert approx[stat][1] == n
        p = (n - 1) * q
        lo = s_[max(0, int(np.floor(p - 0.001 * n)))]
        hi = s_[min(n - 1, int(np.ceil(p + 0.001 * n)))]
        assert lo <= approx[stat][0] <= hi, stat


def test_runs_recorded_at_the_same_time_are_all_listed(spark):
    from concurrent.futures import ThreadPoolExecutor

    from bayt.sources.tables import AUDIT_SCHEMA, MANIFEST_SCHEMA, Run, audit_row, read_log, record_runs

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def record(i):
        record_runs(spark, [Run("silver", f"r{i}", f"{root}/r{i}", ("t",))], root)
        audit_row(spark, "silver", "t", i, "SUCCESS", None, root)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(record, range(24)))
    assert {r["run_id"] for r in read_log(spark, f"{root}/_manifest", MANIFEST_SCHEMA).collect()} == {f"r{i}" for i in range(24)}
    assert {r["rows_loaded"] for r in read_log(spark, f"{root}/audit/load_logs", AUDIT_SCHEMA).collect()} == set(range(24))
