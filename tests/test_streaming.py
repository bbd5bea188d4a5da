"""Update streams on made-up delivery files: redeliveries, late records, a stop and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from bayt.plans.schema import LISTING_COLUMNS
from bayt.streaming.updates import (
    UPDATE_SCHEMA,
    change_records,
    daily_changes_stream,
    merge_updates,
    stage_updates_stream,
)


def _record(update_id, batch, arrived, annonce_id, ville, prix):
    cols = {c: None for c in LISTING_COLUMNS}
    cols.update(annonce_id=annonce_id, ville=ville, prix=prix)
    return (update_id, batch, arrived, *[cols[c] for c in LISTING_COLUMNS])


def _deliveries(spark, folder, upto=None):
    t0 = dt.datetime(2026, 1, 1, 0, 30)
    # Made-up change records: update 2 is redelivered in its own batch and in a later one,
    # update 4 is late (captured two days before its batch), update 5 has the token NA as city.
    batches = [
        [_record(1, 0, t0, "A1", "Rabat", "100"), _record(2, 0, t0, "A2", " CASA ", "200"),
         _record(2, 0, t0, "A2", " CASA ", "200")],
        [_record(3, 1, t0 + dt.timedelta(hours=1), "A1", "rabat", "150"), _record(2, 1, t0, "A2", " CASA ", "200")],
        [_record(4, 2, t0 - dt.timedelta(days=2), "A3", "Fès", "300"), _record(5, 2, t0, None, "NA", "50")],
    ]
    for b, rows in enumerate(batches[:upto]):
        spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={b}")
    return sum(batches, [])


def test_stage_stream_survives_a_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, ckpt = f"{base}/changes", f"{base}/ckpt"
    # The job runs after the first delivery, stops, and restarts after the others landed.
    _deliveries(spark, f"{base}/landing", upto=1)
    stage_updates_stream(spark, f"{base}/landing", table, ckpt).awaitTermination()
    assert sorted(r["update_id"] for r in spark.read.parquet(table).collect()) == [1, 2]
    rows = _deliveries(spark, f"{base}/landing")
    stage_updates_stream(spark, f"{base}/landing", table, ckpt, files_per_trigger=1).awaitTermination()
    stage_updates_stream(spark, f"{base}/landing", table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    assert sorted(r["update_id"] for r in out.collect()) == sorted({r[0] for r in rows})
    assert out.where("update_id = 5").collect()[0]["ville"] is None


def test_daily_stream_counts_late_records_in_their_day(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (spark, f"{base}/landing", f"{base}/keys", f"{base}/counts", f"{base}/ckpt")
    _deliveries(spark, f"{base}/landing", upto=2)
    daily_changes_stream(*args).awaitTermination()
    _deliveries(spark, f"{base}/landing")
    daily_changes_stream(*args, files_per_trigger=1).awaitTermination()
    got = {(r["capture_date"], r["ville"]): (r["listings"], r["records"])
           for r in spark.read.parquet(f"{base}/counts").collect()}
    day = dt.date(2026, 1, 1)
    assert got == {(day, "rabat"): (1, 2), (day, "casablanca"): (1, 1), (dt.date(2025, 12, 30), "fes"): (1, 1),
                   (day, None): (0, 1)}


def test_merge_takes_the_latest_change_and_inserts_new_ids(spark):
    base_rows = [(1, "A1", "Rabat", "90"), (2, "A9", "Tanger", "10"), (3, "A1", "Rabat", "95"), (4, None, "Safi", "1")]
    data = []
    for line_no, annonce_id, ville, prix in base_rows:
        cols = {c: None for c in LISTING_COLUMNS}
        cols.update(annonce_id=annonce_id, ville=ville, prix=prix)
        data.append((line_no, *[cols[c] for c in LISTING_COLUMNS]))
    bronze = spark.createDataFrame(data, "line_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _deliveries(spark, f"{base}/landing")
    records = change_records(spark.createDataFrame(rows, UPDATE_SCHEMA))
    merged = {r["annonce_id"]: r for r in merge_updates(bronze, records).collect()}
    assert set(merged) == {"A1", "A2", "A3", "A9"}
    assert merged["A1"]["prix"] == "150" and merged["A1"]["update_id"] == 3 and merged["A1"]["source"] == "update"
    assert merged["A9"]["source"] == "base" and merged["A9"]["line_no"] == 2 and merged["A9"]["update_id"] is None
    again = {r["annonce_id"]: r for r in merge_updates(bronze, records.unionByName(records)).collect()}
    assert again == merged
