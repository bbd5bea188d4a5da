"""CSV export files through all layers: each file once, any column order, and nothing shown after a failure."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bayt.plans.csv_jobs import refresh_from_csv
from bayt.plans.listings import clean_listings
from bayt.plans.schema import LISTING_COLUMNS
from bayt.plans.warehouse import build_warehouse
from bayt.sources.csv_lines import parse_csv_lines, read_csv_files
from bayt.sources.csv_loads import stage_csv_files
from bayt.sources.tables import current_run


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _lines(spark, files: dict[str, list[str]]):
    data = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(data, "file_name string, line_no long, text string")


def _export(n: int, start: int = 0, columns=tuple(LISTING_COLUMNS)) -> list[str]:
    """Made-up export lines of n listings."""
    out = [",".join(columns)]
    for i in range(start, start + n):
        row = dict(zip(LISTING_COLUMNS, [f"A{i}", f"2024-0{i % 9 + 1}-11", "Appartement", ["Rabat", "Fes"][i % 2], "Centre", "appartement",
                                         ["vente", "location"][i % 3 == 0], str(100_000 + 1000 * i), str(60 + i), "2", "1", "3", "1999"]))
        out.append(",".join(row.get(c, "x") for c in columns))
    return out


def test_whole_export_matches_the_plain_build(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    root = _scratch()
    first = refresh_from_csv(lines, root)
    order = sorted(parse_csv_lines(lines).collect(), key=lambda r: (r["file_name"].encode(), r["line_no"]))
    bronze = spark.createDataFrame([(i + 1, *[r[c] for c in LISTING_COLUMNS]) for i, r in enumerate(order)],
                                   "line_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    silver = clean_listings(bronze).silver
    assert _rows(first.fact) == _rows(build_warehouse(silver).fact)
    assert first.fact.count() + first.rejects.count() == silver.count()
    run = current_run(spark, "gold", root)
    again = refresh_from_csv(lines, root)
    assert current_run(spark, "gold", root) == run and _rows(again.fact) == _rows(first.fact)


def test_new_files_are_added_and_known_ones_not_read_again(spark):
    root = _scratch()
    one = {"b.csv": _export(9)}
    two = one | {"a.csv": _export(7, 50, ["prix", "devise", *[c for c in LISTING_COLUMNS if c not in ("prix", "etage")]])}
    assert refresh_from_csv(_lines(spark, one), root).fact.count() == 9
    rows, _, added = stage_csv_files(_lines(spark, two), root)
    assert added == 1 and rows.count() == 16
    assert stage_csv_files(_lines(spark, two), root)[2] == 0
    changed = two | {"a.csv": _export(3, 70)}
    rows, _, added = stage_csv_files(_lines(spark, changed), root)
    assert added == 1 and rows.where("source_file = 'a.csv'").count() == 3


def test_a_repeated_id_publishes_nothing(spark):
    root = _scratch()
    good = {"a.csv": _export(5)}
    refresh_from_csv(_lines(spark, good), root)
    before = [current_run(spark, layer, root) for layer in ("bronze", "silver", "gold")]
    twice = good | {"b.csv": [_export(1)[0], _export(1)[1].replace("Centre", "Agdal")]}
    with pytest.raises(ValueError, match="A0"):
        refresh_from_csv(_lines(spark, twice), root)
    assert [current_run(spark, layer, root) for layer in ("bronze", "silver", "gold")] == before
    log = spark.read.parquet(f"{root}/audit/load_logs")
    assert {r["layer"]: r["n"] for r in log.where("load_status = 'FAILED'").groupBy("layer").agg(F.count("*").alias("n")).collect()} == {
        "bronze": 1, "silver": 1, "gold": 1}


def test_a_failing_export_leaves_the_old_tables_in_use(spark, monkeypatch):
    from bayt.plans import warehouse_jobs

    root = _scratch()
    refresh_from_csv(_lines(spark, {"a.csv": _export(5)}), root)
    before = current_run(spark, "gold", root)

    def no_room(*_):
        raise OSError("no room")

    monkeypatch.setattr(warehouse_jobs, "export_csv", no_room)
    with pytest.raises(OSError):
        refresh_from_csv(_lines(spark, {"a.csv": _export(6)}), root)
    assert current_run(spark, "gold", root) == before


def test_a_price_too_large_for_the_warehouse_fails_the_build(spark):
    lines = _export(4)
    lines[2] = lines[2].replace("101000", "1" + "0" * 14)
    with pytest.raises(Exception, match="too large for the warehouse"):
        refresh_from_csv(_lines(spark, {"a.csv": lines}), _scratch())


def test_files_keep_their_own_headers(spark):
    folder = _scratch()
    for name, lines in {"a": _export(3), "b": _export(2, 10, ["ville", "annonce_id"])}.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    rows = {r["annonce_id"]: r for r in read_csv_files(spark, folder).collect()}
    assert len(rows) == 5 and rows["A10"]["ville"] == "Rabat" and rows["A10"]["prix"] is None and rows["A1"]["line_no"] == 3
