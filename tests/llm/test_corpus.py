"""Corpus operators against brute force, round trips and odd rows; all texts here are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bayt.llm import chat, mixing, ngram_join, packing, pii, quality_rules, sharding, toxicity, vector_join, warc

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS[:120])
# Nulls, an empty text, a repeated row, a near copy and a copy under another id; "copies" and "spans" clash with result names.
ROWS = [
    (1, LONG, "a", 7), (2, LONG + " end", "b", 7), (3, None, None, 7), (4, "", "a", None), (5, " ".join(WORDS[200:]), "b", 7),
    (5, " ".join(WORDS[200:]), "b", 7), (6, LONG, "a", 7), (7, "two words", "c", 7), (8, "x" * 30_000, "c", 7),
]
SCHEMA = "doc_id long, text string, source string, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {k: (r["n_links"], r["component_id"]) for k, r in found.items()} == {
        1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (2, 1), 7: (0, 7), 8: (0, 8)}
    left = ngram_join.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 4, 5, 7, 8]
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_mix_reaches_targets(docs, nothing):
    sized = docs.withColumn("size", mixing.word_count("text"))
    rows = mixing.mix_sources(sized, mixing.cycled_weights(sized), "size").collect()
    assert len(rows) == len(ROWS) and all(0 <= r["copies"] <= 3 for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    empty = nothing.withColumn("size", F.lit(0))
    assert mixing.mix_sources(empty, mixing.cycled_weights(empty), "size").count() == 0


def test_shards_are_even(docs, nothing):
    rows = sharding.interleave_shards(docs, 4).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.interleave_shards(nothing, 4).count() == 0


def test_packing_keeps_every_id(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_pieces(docs, path, length=64)
    ids = {(r["doc_id"], r["start"]): r["ids"] for r in pieces.collect()}
    encoder = packing._WordIds(path)
    for doc_id, text, *_ in ROWS:
        whole = b"".join(v for k, v in sorted(ids.items()) if k[0] == doc_id)
        assert whole == encoder.encode(text or "").tobytes() + (1).to_bytes(4, "little")
    rows = packing.pack_pieces(pieces.drop("ids"), length=64).collect()
    assert len(rows) == pieces.count()
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert packing.pack_pieces(packing.cut_pieces(nothing, path).drop("ids")).count() == 0


def test_pipeline_returns_training_sequences(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    encoder, texts, sequences = packing._WordIds(path), {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        sequence = sequences.setdefault(r["sequence_id"], bytearray())
        assert len(sequence) == 4 * r["offset"] and len(r["ids"]) == 4 * r["length"]
        sequence += r["ids"]
        texts.setdefault((r["doc_id"], r["start"]), []).append(bytes(r["ids"]))
    assert all(len(x) <= 4 * 2048 for x in sequences.values())
    for doc_id, text, *_ in ROWS:
        parts = [v for k, v in sorted(texts.items()) if k[0] == doc_id]
        assert {len(v) for v in parts} == {sum(r[0] == doc_id for r in ROWS)}
        assert b"".join(v[0] for v in parts) == encoder.encode(text or "").tobytes() + (1).to_bytes(4, "little")


def test_patterns_cover_all_pieces():
    sizes, counts = np.array([3, 5, 7, 11]), np.array([40, 31, 17, 23])
    found = packing.solve_patterns(sizes, counts, 16)
    assert (sum(p * n for p, n in found) == counts).all() and all(p @ sizes <= 16 for p, _ in found)
    assert sum(n for _, n in found) <= np.ceil(counts @ sizes / 16) + len(sizes)


def test_patterns_waste_little_on_many_sizes():
    sizes, counts = np.arange(1, 257), np.random.default_rng(4).integers(1, 900, 256) + np.arange(2560, 0, -10)
    found = packing.solve_patterns(sizes, counts, 256)
    assert (sum(p * n for p, n in found) == counts).all()
    assert sum(n for _, n in found) <= 1.001 * (counts @ sizes) / 256


def test_personal_data(spark, docs):
    text = "x 😀 a.b@mail.example 10.0.0.1 999.1.1.1 card 4111 1111 1111 1111 and +1 (555) 555-0100"
    more = docs.unionByName(spark.createDataFrame([(9, text, "a", 1)], SCHEMA))
    found = pii.find_personal_data(more).where("doc_id = 9")
    spans = found.select(pii.write_spans(F.col("spans"))).first()[0].split(",")
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in spans)] == [
        "a.b@mail.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert pii.redact(found).first()["text"] == "x 😀 [EMAIL] [IP] 999.1.1.1 card [CARD] and [PHONE]"
    assert pii.redact(pii.find_personal_data(more)).where("doc_id = 3").first()["text"] is None


def test_quality_statistics(docs):
    text = "a b c d\na b c d\n \n#x $y"
    s = docs.limit(1).withColumn("text", F.lit(text)).select(quality_rules.statistics().alias("s")).first()["s"]
    assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == (10, 12, 2, 1, 8)
    assert quality_rules.judge(docs, []).count() == len(ROWS)


def test_rules_find_the_bad_corner():
    data = np.random.default_rng(3).random((3000, 3))
    bad = (data[:, 0] > 0.7) & (data[:, 1] <= 0.4)
    rules = quality_rules.learn_rules(data, bad, ["a", "b", "c"])
    judged = np.zeros(len(bad), dtype=bool)
    for rule in rules:
        judged |= quality_rules._mask(data, ["a", "b", "c"], rule.conditions)
    assert (judged == bad).mean() > 0.99


def test_chat_masks(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 3, "ann", None), (2, 0, None, "alone"), (None, None, "x", "y")],
        "conv_id long, turn long, role string, text string")
    rows = {(r["conv_id"], r["perspective"]): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unknown"), (None, "x")}
    bob = rows[1, "bob"]
    assert [bob["rendered"][m["start"]:m["end"]] for m in bob["mask"]] == ["hello<|end|>"]
    assert "<|user name=ann|>\nhi" in bob["rendered"] and rows[1, "ann"]["n_learned"] == 2


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "\r\n\r\né")], "page_id long, url string, html string")
    written = warc.write_archives(warc.mark_revisits(pages), warc.archive_folder(spark), package_bytes=100)
    rows = {r["page_id"]: r for r in warc.read_archives(written).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None)}
    assert bytes(rows[4]["payload"]).decode() == "\r\n\r\né" and rows[1]["payload_digest"] == warc.digest(b"same")


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(6, 8)).repeat(10, axis=0) + rng.normal(scale=0.15, size=(60, 8))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(near)] + [(60, [float(x) for x in near[0]]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8), (64, [])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    unit = np.vstack([unit, unit[:1]])
    linked = unit @ unit.T >= 0.9
    found = {r["vec_id"]: r for r in vector_join.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[k]["n_links"] for k in range(61)] == (linked.sum(axis=1) - 1).tolist()
    assert found[60]["component_id"] == found[0]["component_id"] and all(found[k]["component_id"] == k for k in (61, 62, 63, 64))


def test_segments_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-4, 4, 12).astype(float)
        best = max((scores[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        assert max((s for *_, s in toxicity.segments(scores)), default=0) == max(0, best)


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels.where(~test))).join(labels.where(test), "doc_id")
    right = scored.select(((F.col("score") >= 0.7).cast("int") == F.col("toxic")).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.97
