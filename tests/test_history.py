"""Listing versions, current state and removals against plain Python, in any order of delivery."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from bayt.plans.history import (
    CONTENT,
    base_events,
    change_events,
    combine_events,
    current_listings,
    listing_events,
    listing_versions,
    market_stock_by_day,
    price_changes,
    removal_outcomes,
    retire_listings,
)
from bayt.plans.schema import LISTING_COLUMNS
from bayt.sources.bronze import bronze_listings
from bayt.sources.keyed_table import bucket_of, update_table
from bayt.streaming.updates import UPDATE_SCHEMA, change_records, merge_updates

T0 = dt.datetime(2026, 1, 1)
RAW_SCHEMA = "line_no long, source_file string, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)


def _content(ville, prix):
    return [{"ville": ville, "prix": prix}.get(c) for c in CONTENT]


def _made_up(spark, seed=3):
    """Made-up listings and changes: repeated contents, equal times, redeliveries and null ids."""
    rng = random.Random(seed)
    ids = ["A1", "A2", "A3", "A4", None]
    raw = [(i, "f", rng.choice(ids), *_content("Rabat", str(rng.randint(1, 2)))) for i in range(8)]
    changes = [(i, i // 4, T0 + dt.timedelta(hours=rng.randint(0, 5)), rng.choice(["A1", "A2", "B1", None]), *_content("Rabat", str(rng.randint(1, 2)))) for i in range(24)]
    changes += rng.sample(changes, 6)
    return spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(changes, UPDATE_SCHEMA)


def _versions(raw, changes):
    """The versions of each listing by a plain loop."""
    held = {}
    for r in sorted(raw.collect(), key=lambda r: r["line_no"]):
        if r["annonce_id"] is not None:
            held.setdefault(r["annonce_id"], [(None, None, tuple(r[c] for c in CONTENT))])
    for r in sorted(set(changes.collect()), key=lambda r: (r["arrived_at"], r["update_id"])):
        if r["annonce_id"] is not None:
            versions = held.setdefault(r["annonce_id"], [])
            versions.append((r["arrived_at"], r["update_id"], tuple(r[c] for c in CONTENT)))
    out = []
    for listing, events in held.items():
        kept = [e for i, e in enumerate(events) if i == 0 or e[2] != events[i - 1][2]]
        for i, (since, update, content) in enumerate(kept):
            until = kept[i + 1][0] if i + 1 < len(kept) else None
            out.append((listing, i + 1, since, until, i + 1 == len(kept), update, *content))
    return sorted(out, key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_in_any_order_of_delivery(spark):
    raw, changes = _made_up(spark)
    expected = _versions(raw, changes)
    for seed in (1, 2):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
        parts = [base_events(raw), *(change_events(changes.where(f"update_id % 3 = {k}")) for k in (0, 1, 2)), change_events(changes.where("update_id < 9"))]
        random.Random(seed).shuffle(parts)
        for part in parts:
            update_table(path, "annonce_id", part.selectExpr("*", "true AS opens"), combine_events, buckets=4)
        events = spark.read.parquet(path).drop("bucket")
        assert _rows(listing_versions(events)) == expected
        merged = merge_updates(raw.drop("source_file"), change_records(changes))
        assert _rows(current_listings(events)) == _rows(merged)


def test_events_dealt_by_bucket_are_not_shuffled_again(spark):
    raw, _ = _made_up(spark)
    dealt = base_events(raw).withColumn("bucket", bucket_of("annonce_id")).repartition("bucket")
    plan = combine_events(dealt)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_an_update_rewrites_only_its_own_buckets(spark):
    raw, changes = _made_up(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    update_table(path, "annonce_id", base_events(raw).selectExpr("*", "true AS opens"), combine_events)
    files = {f for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    assert update_table(path, "annonce_id", change_events(changes.where("annonce_id = 'A1'")).selectExpr("*", "true AS opens"), combine_events) == 1
    after = {f for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    assert len(files & after) >= len(files) - 1 and files != after


def test_removals_and_later_changes(spark):
    raw, changes = _made_up(spark)
    current = merge_updates(raw.drop("source_file"), change_records(changes)).drop("line_no")
    last = {r["annonce_id"]: r["arrived_at"] for r in current.collect()}
    # Made-up notices: two for A1, one before A2's last change, one at the very moment of B1's, one unknown, one without id.
    notices = [(1, T0, "A1", "vendu"), (2, T0 + dt.timedelta(days=9), "A1", None), (3, last["A2"] - dt.timedelta(seconds=1), "A2", "loué"),
               (4, last["B1"], "B1", " Vendu "), (5, T0, "Z9", "vendu"), (6, T0, None, "vendu"), (7, T0 - dt.timedelta(days=900), "A3", "expiré")]
    removals = spark.createDataFrame(notices + notices[:3], "removal_id long, removed_at timestamp, annonce_id string, reason string")
    got = {r["annonce_id"]: (r["status"], r["removal_id"], r["reason"]) for r in retire_listings(current, removals).collect()}
    assert len(got) == current.count()
    assert got["A1"] == ("retired", 2, None) and got["A2"] == ("active", None, None) and got["B1"] == ("retired", 4, " Vendu ")
    if last.get("A3") is None and "A3" in got:
        assert got["A3"] == ("retired", 7, "expiré")


def test_price_changes_and_stays_match_a_loop(spark):
    raw, changes = _made_up(spark, 5)
    raw = raw.withColumn("date_publication", F.lit("2025-12-31"))
    rng = random.Random(9)
    notices = [(i, T0 + dt.timedelta(hours=rng.randint(-2, 7)), rng.choice(["A1", "A2", "A3", "B1", "Z"]), " Vendu ") for i in range(14)]
    removals = spark.createDataFrame(notices + notices[:4], "removal_id long, removed_at timestamp, annonce_id string, reason string")
    events = combine_events(base_events(raw).unionByName(change_events(changes)))
    held = {}
    for r in events.collect():
        held.setdefault(r["annonce_id"], []).append((r["update_id"] is not None, r["arrived_at"] or T0, 0, r["update_id"] or 0, float(r["prix"])))
    moved, ended = {}, {}
    for listing, versions in held.items():
        versions.sort()
        if len(versions) > 1:
            moved[listing] = (versions[0][-1], versions[-1][-1], sum(v[0] for v in versions))
        stay = []
        for entry in sorted(versions + [(True, at, 1, i, None) for i, at, to, _ in notices if to == listing]):
            if entry[2] == 0:
                stay.append(entry[-1])
            else:
                if stay:
                    ended[entry[3]] = (listing, stay[0], stay[-1])
                stay = []
    assert {r["annonce_id"]: (r["old_price"], r["new_price"], r["changes"]) for r in price_changes(events).collect()} == moved
    got = removal_outcomes(events, removals).collect()
    assert {r["removal_id"]: (r["annonce_id"], r["first_price"], r["last_price"]) for r in got} == ended and len(got) == len(ended)
    assert {r["reason"] for r in got} == {"vendu"} and {r["days_listed"] for r in got} <= {None, 0, 1}


def test_market_stock_matches_a_count_per_day(spark):
    raw, changes = _made_up(spark, 7)
    # Made-up changes spread over days, some of listings in another spelling or without a city.
    changes = changes.withColumn("arrived_at", F.expr("arrived_at + make_dt_interval(CAST(update_id % 5 AS INT))"))
    changes = changes.withColumn("ville", F.expr("CASE update_id % 3 WHEN 0 THEN ' Fès' WHEN 1 THEN 'rabat' END"))
    rng = random.Random(4)
    notices = [(i, T0 + dt.timedelta(hours=rng.randint(-30, 150)), rng.choice(["A1", "A2", "A3", "B1", "Z", None]), rng.choice([" Vendu ", "LOUÉ", "expiré", None])) for i in range(24)]
    removals = spark.createDataFrame(notices + notices[:4], "removal_id long, removed_at timestamp, annonce_id string, reason string")
    events = combine_events(base_events(raw).unionByName(change_events(changes)))
    cities = {" Fès": "fes", "rabat": "rabat", "Rabat": "rabat", None: "unknown"}
    held = {}
    for r in events.collect():
        held.setdefault(r["annonce_id"], []).append((r["update_id"] is not None, r["arrived_at"] or T0, 0, r["update_id"] or 0, r["ville"]))
    start, moves = {}, []
    for listing, versions in held.items():
        ville = cities[max(versions, key=lambda v: v[:4])[4]]
        start.setdefault(ville, 0)
        there = False
        for entry in sorted(versions + [(True, at, 1, i, reason) for i, at, to, reason in notices if to == listing], key=lambda e: e[:4]):
            if not entry[0]:
                start[ville] += 1
            elif there == bool(entry[2]):
                moves.append((ville, entry[1].date(), entry[2], entry[2] and entry[4] in (" Vendu ", "LOUÉ")))
            there = not entry[2]
    first, last = min(m[1] for m in moves), max(m[1] for m in moves)
    expected = {}
    for ville, stock in start.items():
        for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
            mine = [m for m in moves if m[:2] == (ville, day)]
            came, left = sum(not m[2] for m in mine), sum(m[2] for m in mine)
            expected[day, ville] = (stock, came, left, sum(bool(m[3]) for m in mine), stock + came - left)
            stock += came - left
    got = market_stock_by_day(events, removals).collect()
    assert {(r["day"], r["ville"]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    active = retire_listings(current_listings(events), removals).where("status = 'active'").count()
    assert sum(r["closing_stock"] for r in got if r["day"] == last) == active
    assert market_stock_by_day(events.where("update_id is null"), removals.limit(0)).count() == 0


def test_event_table_follows_the_delivered_files(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    raw, changes = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("listings_raw", "listing_updates"))
    raw.write.parquet(f"{folder}/listings_raw.parquet")
    changes.where("batch_id < 500").write.parquet(f"{folder}/listing_updates.parquet")
    assert listing_events(spark, folder, root).where("update_id is not null").count() == change_events(changes.where("batch_id < 500")).count()
    changes.where("batch_id >= 400").write.mode("append").parquet(f"{folder}/listing_updates.parquet")
    for _ in range(2):
        assert _rows(listing_versions(listing_events(spark, folder, root))) == _versions(bronze_listings(raw), change_records(changes))
