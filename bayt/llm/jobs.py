"""The corpus operators applied to whole tables; each job takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.llm import chat, mixing, neighbour_vote, ngram_join, packing, pii, quality_rules, sharding, toxicity, vector_codes, vector_join, warc
from bayt.operators.joins import join_spread
from bayt.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes when the sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs), "size")
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces laid out in sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_pieces(_table(spark, folder, "documents"), path)
    return packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of near duplicates and the smallest id of its group."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and like mixture."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    dealt = sharding.interleave_shards(docs, 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether the learned rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.rules_from_labels(docs, _table(spark, folder, "labels"))
    judged = quality_rules.judge(docs.select("doc_id", "text"), rules)
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept", "rule")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts, a digest and the spans themselves."""
    docs = _table(spark, folder, "documents")
    found = pii.find_personal_data(docs.select("doc_id", "text"), pii.fit_scorer(pii.sample_documents(docs)))
    counts = [pii.count_kind(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.write_spans(F.col("base_spans")), 256).alias("base_sha256"), pii.write_spans(F.col("spans")).alias("spans"))


def chat_perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    pages = warc.mark_revisits(_table(spark, folder, "pages"))
    written = warc.write_archives(pages, warc.archive_folder(spark))
    return warc.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates and the smallest id of its group."""
    return vector_join.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a third of the ids is held out from learning, to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def compress_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as an 8-digit code of learned codebooks, with its error and that of its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    coded = materialize(coded.select("vec_id", "label", "code", "error"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_spread(coded, totals, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def quality_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from learning, to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = neighbour_vote.fit_votes(docs, _table(spark, folder, "labels").where(~held_out), "quality")
    scored = neighbour_vote.score_votes(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
