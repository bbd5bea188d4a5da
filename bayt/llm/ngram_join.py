"""Near-duplicate documents: a Jaccard self-join on word n-grams through MinHash bands.

1. One scan gives each document a text key and a hash per band of its MinHash signature.
   Equal texts become one class, so copies are never paired with each other.
2. Classes that share a band hash are linked to the smallest class of that band; the
   connected components of these links hold all candidate pairs. Only documents in a
   component are read again.
3. Inside a component every pair is verified on its full n-gram sets. Components too large
   for one task are cut into blocks and each pair of blocks is a task of its own. Tasks
   return link counts and one link per document to its group, never lists of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.llm.components import block_labels
from bayt.llm.words import grouped, hash_spans, shingles, text_buffer, word_bounds
from bayt.operators.components import connected_components
from bayt.operators.joins import join_null_safe, join_spread
from bayt.session import materialize

#: Most documents, and most characters of text, that a task compares with as many others.
BLOCK_ROWS, BLOCK_CHARS = 1500, 16_000_000


def choose_bands(threshold: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find pairs at ``threshold`` with ``recall``.

    A pair of similarity s shares a band of r rows with probability s**r, and one of b
    bands with 1 - (1 - s**r)**b. Longer bands propose fewer pairs below the threshold.
    """
    best = None
    for rows in range(1, hashes + 1):
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log1p(-min(threshold**rows, 1 - 1e-12)))))
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no bands reach this recall within the number of hashes")
    return best


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    body, offsets = text_buffer(texts)
    starts, ends, rows = word_bounds(body, offsets)
    return shingles(hash_spans(body, starts, ends), rows, words)


def band_hashes(docs: DataFrame, words: int, bands: int, rows: int, seed: int = 1) -> DataFrame:
    """Per document: id, ``key`` (a digest of its text) and ``bands`` (null for a text without words).

    ``docs`` has the columns id and text.
    """
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    mixers = rng.integers(1, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            step = 256
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                grams, bounds = _sets(part["text"], words)
                some = np.flatnonzero(np.diff(bounds))
                out = np.zeros((len(some), bands), dtype=np.uint64)
                if len(some):
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    at = bounds[:-1][some]
                    for k in range(bands * rows):
                        low = np.minimum.reduceat(short * factors[k] + shifts[k], at)
                        out[:, k // rows] += (low.astype(np.uint64) + np.uint64(1)) * mixers[k % rows]
                counts = np.zeros(len(part), dtype=np.int32)
                counts[some] = bands
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                    pa.array(out.reshape(-1).view(np.int64)), mask=pa.array(counts == 0))
                yield pa.RecordBatch.from_arrays([part["id"], part["key"], lists], names=["id", "key", "bands"])

    keyed = docs.select("id", F.md5(F.col("text").cast("binary")).alias("key"), "text")
    kind = dict(docs.dtypes)["id"]
    return keyed.mapInArrow(sign, f"id {kind}, key string, bands array<bigint>")


def verify(threshold: float, words: int):
    """A function for ``mapInArrow``: link counts and groups of the documents of each block pair."""

    def similar(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(x) for x in sets], dtype=np.float64)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)), dtype=np.float64)
        width = max(64, 4_000_000 // len(sets))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [low, low + width])
            part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            both += part @ part.T
        return both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9

    def compare(batches):
        for group in grouped(batches, "task"):
            keys = group["key"].to_numpy(zero_copy_only=False)
            _, once = np.unique(keys.astype(str), return_index=True)  # a repeated row stands for one class
            group = group.take(pa.array(once))
            grams, bounds = _sets(group["text"].combine_chunks(), words)
            linked = similar([np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])])
            np.fill_diagonal(linked, False)
            block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
            if len(np.unique(block)) > 1:
                linked &= block[:, None] != block[None, :]
            elif not group["own"][0].as_py():
                linked[:] = False  # two blocks of which one is empty: the rows meet in their own task
            labels = block_labels(linked)
            key = group["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [key, pa.array(linked @ copies.astype(np.int64), pa.int64()), key.take(pa.array(labels)), group["alone"].combine_chunks()],
                names=["key", "links", "root", "alone"])

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``text_key`` (a digest of the text), ``n_links``
    (other documents linked directly, copies included), ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (the id is its component's smallest).

    A text of fewer than ``words`` words counts as one n-gram. Null texts and texts without
    words link with nothing and are kept. Repeated rows of one id are copies of each other. A
    null id comes after all others, so a group of null ids alone has a null ``component_id``.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(band_hashes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words, bands, rows))
    classes = signed.where("bands is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    banded = materialize(classes.select("key", "id", "copies", F.posexplode("bands").alias("band", "hash")))
    shared = banded.groupBy("band", "hash").agg(F.min("key").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = banded.join(shared, ["band", "hash"]).select(F.col("key").alias("a"), F.col("low").alias("b"))
    found = connected_components(links)
    member = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.md5(F.col(text_col).cast("binary")).alias("key"))
    reps = banded.where("band = 0").select("key", "id", "copies").join(member.withColumnRenamed("node", "key"), "key")
    reps = materialize(join_null_safe(texts, reps, ["key", "id"]))
    sizes = reps.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = (
        reps.join(sizes, "root").withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.concat_ws("/", "root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                "key", "copies", "text", "block", (F.col("block") == F.col("other")).alias("own"), (F.col("blocks") == 1).alias("alone"))
    )
    checked = materialize(
        pairs.repartition("task").sortWithinPartitions("task")
        .mapInArrow(verify(threshold, words), "key string, links bigint, root string, alone boolean"))
    joined = connected_components(checked.where("not alone").select(F.col("key").alias("a"), F.col("root").alias("b")))
    counted = (
        checked.groupBy("key").agg(F.sum("links").alias("links"), F.min("root").alias("near"))
        .join(joined.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "links", F.when(F.col("root").isNotNull(), F.col("root")).otherwise(F.col("near")).alias("root"))
    )
    named = (
        banded.where("band = 0").select("key", "id", "copies").join(counted, "key", "left")
        .withColumn("root", F.coalesce("root", "key")).withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    named = materialize(named)
    # A null id comes last; among those the text's digest decides.
    first = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    result = join_spread(named, named.groupBy("root").agg(F.min(first).alias("first")), ["root"]).select("key", "links", "first")
    out = signed.select("id", "key").join(result, "key", "left")
    kept = F.col("first").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")))
    return out.select(
        F.col("id").alias(id_col), F.col("key").alias("text_key"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    Of rows that repeat one id and text, one stays; the other columns of these are ignored.
    """
    found = near_duplicates(docs, id_col, text_col, **options).where("kept").groupBy(id_col, "text_key").agg(F.count("*").alias("_times"))
    found = found.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "_times")
    same = docs[id_col].eqNullSafe(F.col("_id")) & F.md5(docs[text_col].cast("binary")).eqNullSafe(F.col("_key"))
    kept = docs.join(found, same)
    once = kept.where("_times = 1").select(docs["*"])
    return once.unionByName(kept.where("_times > 1").select(docs["*"]).dropDuplicates([id_col, text_col]))
