"""Every version of each listing, its current state and its removal, kept up to date as changes arrive.

All three come from one table of events per listing: its base row, which comes first, and its
change records by capture time, then ``update_id``. An event opens a version if its content
differs from the event before it. Events that open none are kept as well, because a late record
can come between them and what they repeated. Adding events therefore only ever needs the
listings that they concern, and gives the same result in any order and number of deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bayt.functions.parse import parse_iso_date, parse_number, utc_date
from bayt.functions.text import canonical_city, normalize_label
from bayt.operators.joins import attach_row
from bayt.plans.schema import LISTING_COLUMNS
from bayt.session import materialize
from bayt.sources.bronze import bronze_listings
from bayt.sources.keyed_table import mark_applied, unapplied_files, update_table
from bayt.sources.tables import layer_path, source_fingerprint
from bayt.streaming.updates import change_records, stream_key

CONTENT = [c for c in LISTING_COLUMNS if c != "annonce_id"]
#: Reasons of removal that stand for a deal.
CONCLUDED = ["vendu", "loué"]


def _in_time(*within: str) -> WindowSpec:
    """A listing's events in order: its base row, then change records by capture time and id."""
    return Window.partitionBy(*within, "annonce_id").orderBy(F.col("update_id").isNotNull(), "arrived_at", "update_id")


def base_events(bronze: DataFrame) -> DataFrame:
    """All base rows with a listing id, as events; :func:`combine_events` keeps the first in file order of each listing."""
    return bronze.where(F.col("annonce_id").isNotNull()).select(
        "annonce_id", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("update_id"), "line_no", *CONTENT)


def change_events(updates: DataFrame) -> DataFrame:
    """Delivered change records as events, each once; those without a listing id are left out."""
    return change_records(updates).where(F.col("annonce_id").isNotNull()).select(
        "annonce_id", "arrived_at", "update_id", F.lit(None).cast("long").alias("line_no"), *CONTENT)


def combine_events(events: DataFrame) -> DataFrame:
    """Each event once, with its place in the listing's history.

    ``opens`` says whether its content differs from that of the event before it, ``latest``
    whether no event follows it, and ``base_line`` is the line number of the listing's base row.
    Of several base rows of a listing, the first in file order stays. Events may have the
    ``bucket`` of their listing; if they are dealt by it, they are not shuffled again.
    """
    within = [c for c in events.columns if c == "bucket"]
    once = events.groupBy(*within, "annonce_id", "update_id").agg(F.min_by(F.struct("arrived_at", "line_no", *CONTENT), F.coalesce("line_no", F.lit(0))).alias("e"))
    flat = once.select(*within, "annonce_id", "update_id", "e.*")
    content = F.struct(*CONTENT)
    along = _in_time(*within)
    return flat.select(
        "*", ((F.row_number().over(along) == 1) | ~content.eqNullSafe(F.lag(content).over(along))).alias("opens"),
        F.lead("annonce_id").over(along).isNull().alias("latest"), F.first("line_no").over(along).alias("base_line"))


def listing_versions(events: DataFrame) -> DataFrame:
    """The versions that events open, numbered from 1, with the period in which each was current."""
    along = _in_time()
    following = F.lead("arrived_at").over(along)
    return events.where("opens").select(
        "annonce_id", F.row_number().over(along).cast("int").alias("version"), F.col("arrived_at").alias("valid_from"), following.alias("valid_to"),
        F.lead("annonce_id").over(along).isNull().alias("is_current"), "update_id", *CONTENT)


def current_listings(events: DataFrame) -> DataFrame:
    """The latest content of each listing, with its source (base or update) and the base row's line number."""
    return events.where("latest").select("annonce_id", *CONTENT, F.when(F.col("update_id").isNull(), "base").otherwise("update").alias("source"),
                                         "update_id", "arrived_at", F.col("base_line").alias("line_no"))


def deciding_notices(removals: DataFrame) -> DataFrame:
    """The last removal notice of each listing, by time, then id."""
    notice = F.struct("removed_at", "removal_id", "reason")
    return removals.where(F.col("annonce_id").isNotNull()).groupBy("annonce_id").agg(F.max_by(notice, F.struct("removed_at", "removal_id")).alias("n"))


def retire_listings(current: DataFrame, removals: DataFrame) -> DataFrame:
    """Current listings with ``status``: retired if the last removal notice is not older than their latest change.

    A base row is older than every notice. ``removed_at``, ``removal_id`` and ``reason`` are
    those of that notice, and null for an active listing. Notices of unknown listings do nothing.
    """
    joined = current.join(deciding_notices(removals), "annonce_id", "left")
    retired = F.col("n").isNotNull() & (F.col("arrived_at").isNull() | (F.col("arrived_at") <= F.col("n.removed_at")))
    return joined.withColumn("status", F.when(retired, "retired").otherwise("active")).select(
        *current.columns, "status", *[F.when(retired, F.col(f"n.{c}")).alias(c) for c in ("removed_at", "removal_id", "reason")])


def price_changes(events: DataFrame) -> DataFrame:
    """Old and new price of each listing that changed after its first appearance.

    The prices are those of the listing's first and last event; text that is no number is null.
    ``changes`` counts its change records. A drop is negative.
    """
    order = F.struct(F.col("update_id").isNotNull(), "arrived_at", "update_id")
    ends = events.groupBy("annonce_id").agg(
        F.min_by(F.struct("prix"), order).alias("a"), F.max_by(F.struct("prix"), order).alias("b"), F.count("*").alias("n"), F.count("update_id").alias("changes"))
    priced = ends.where("n > 1 and changes > 0").select("annonce_id", parse_number("a.prix").alias("old_price"), parse_number("b.prix").alias("new_price"), "changes")
    change = F.col("new_price") - F.col("old_price")
    return priced.select("annonce_id", "old_price", "new_price", change.alias("price_change"), F.when(F.col("old_price") > 0, change / F.col("old_price")).alias("relative_change"), "changes")


def _on_market() -> WindowSpec:
    """A listing's versions and removal notices in order: its base row, then all others by time, a notice after versions of its moment."""
    return Window.partitionBy("annonce_id").orderBy("phase", "at", "kind", "id")


def market_entries(events: DataFrame, removals: DataFrame) -> DataFrame:
    """The versions (``kind`` 0) and removal notices (``kind`` 1) of each listing, each once; base rows have ``phase`` 0."""
    versions = events.select("annonce_id", F.when(F.col("update_id").isNull(), 0).otherwise(1).alias("phase"), F.col("arrived_at").alias("at"), F.lit(0).alias("kind"),
                             F.col("update_id").alias("id"), "prix", "date_publication", "ville", F.lit(None).cast("string").alias("reason"))
    notices = removals.where("annonce_id is not null").dropDuplicates(["removal_id"]).select(
        "annonce_id", F.lit(1).alias("phase"), F.col("removed_at").alias("at"), F.lit(1).alias("kind"), F.col("removal_id").alias("id"), "reason")
    return versions.unionByName(notices, allowMissingColumns=True)


def removal_outcomes(events: DataFrame, removals: DataFrame) -> DataFrame:
    """What came of each stay on the market: one row per removal notice that follows a version of its listing.

    A stay is all versions since the notice before. A notice of the same moment as a version
    comes after it, and base rows come before everything.
    """
    along = _on_market()
    entries = market_entries(events, removals).withColumn("price", parse_number("prix")).withColumn("published", parse_iso_date("date_publication"))
    placed = entries.withColumn("place", F.row_number().over(along)).withColumn(
        "stay", F.coalesce(F.sum("kind").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    version = F.when(F.col("kind") == 0, F.col("place"))
    stays = placed.groupBy("annonce_id", "stay").agg(
        F.min_by(F.struct("price", "published"), version).alias("first"), F.max_by(F.struct("price"), version).alias("last"),
        F.count_if(F.col("kind") == 0).alias("versions"), F.max_by(F.struct("id", "at", "reason"), F.when(F.col("kind") == 1, F.col("place"))).alias("n"))
    first, last = F.col("first.price"), F.col("last.price")
    return stays.where("versions > 0 and n is not null").select(
        F.col("n.id").alias("removal_id"), "annonce_id", F.col("n.at").alias("removed_at"), normalize_label("n.reason").alias("reason"), first.alias("first_price"),
        last.alias("last_price"), F.when(first > 0, (last - first) / first).alias("relative_change"), F.date_diff(utc_date("n.at"), F.col("first.published")).alias("days_listed"))


def market_stock_by_day(events: DataFrame, removals: DataFrame) -> DataFrame:
    """Listings on the market per city and UTC day, with those that came, left and found a buyer or tenant.

    A listing is on the market while its latest entry is a version, and base rows are there from
    the start. It counts for its current city on all days. There is a row for every city and every
    day from the first to the last on which any listing came or left.
    """
    along = _on_market()
    version = F.col("kind") == 0
    before = F.coalesce(F.lag("kind").over(along), F.lit(1))
    last = F.last(F.when(version, F.struct("ville")), ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    moves = market_entries(events, removals).select("phase", "kind", "reason", F.col("at"), before.alias("before"), last.alias("last")).where("last is not null and kind <> before")
    gone, base = ~version, F.col("phase") == 0
    daily = materialize(moves.groupBy(F.coalesce(canonical_city("last.ville"), F.lit("unknown")).alias("ville"), F.when(~base, utc_date("at")).alias("day")).agg(
        F.count_if(base).alias("there"), F.count_if(version & ~base).alias("arrivals"), F.count_if(gone).alias("exits"),
        F.count_if(gone & normalize_label("reason").isin(CONCLUDED)).alias("concluded")))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    cities = daily.groupBy("ville").agg(F.sum("there").alias("there"))
    every = attach_row(cities, days).select("ville", "there", F.explode(F.sequence("first", "last")).alias("day"))
    counts = every.join(daily.drop("there"), ["ville", "day"], "left").na.fill(0, ["arrivals", "exits", "concluded"])
    closing = F.col("there") + F.sum(F.col("arrivals") - F.col("exits")).over(Window.partitionBy("ville").orderBy("day"))
    return counts.withColumn("closing_stock", closing).select(
        "day", "ville", (F.col("closing_stock") - F.col("arrivals") + F.col("exits")).alias("opening_stock"), "arrivals", "exits", "concluded", "closing_stock")


def listing_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The event table of the listings in ``source_dir``, after applying the delivered files that it lacks.

    Only the buckets of changed listings are rewritten. A changed base table, or a delivered
    file that was changed or taken back, starts a new event table.
    """
    updates = f"{source_dir}/listing_updates.parquet"
    base = f"{layer_path(spark, 'listing_events', root)}/{stream_key(source_dir)}/{source_fingerprint(spark, [f'{source_dir}/listings_raw.parquet'])}"
    for attempt in range(1000):
        table, ledger = f"{base}/{attempt}/events", f"{base}/{attempt}/applied"
        new, changed = unapplied_files(spark, updates, f"{ledger}_updates")
        if not changed:
            break
    raw = f"{source_dir}/listings_raw.parquet"
    first, _ = unapplied_files(spark, raw, f"{ledger}_base")
    events = [base_events(bronze_listings(spark.read.parquet(raw)))] if first else []
    events += [change_events(spark.read.parquet(*new))] if new else []
    if events:
        update_table(table, "annonce_id", reduce(DataFrame.unionByName, events).withColumn("opens", F.lit(True)), combine_events)
    for files, source, name in ((first, raw, "base"), (new, updates, "updates")):
        if files:
            mark_applied(spark, source, files, f"{ledger}_{name}")
    return spark.read.parquet(table).drop("bucket")
