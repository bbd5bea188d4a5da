"""From raw documents to packed training sequences, in five stages.

Rejects low-quality documents, keeps one of each group of near duplicates, replaces personal
data, mixes the sources to target weights and packs the result into token sequences. Each
stage reads what the one before it wrote. All but the last return the columns of the
documents; copies that the mix repeats are repeated rows. Columns that no stage uses pass
through unchanged, whatever their names.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayt.llm import mixing, ngram_join, packing, pii, quality_rules
from bayt.session import materialize


#: The columns that stages read or change.
USED = ("doc_id", "text", "source", "n_chars")


def with_others_aside(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Run a stage on the columns in USED, with all others packed into one, where no name can clash."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, folder)
        packed = docs.select(*[c for c in docs.columns if c in USED], F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others"))
        done = stage(spark, packed, folder)
        return done.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@with_others_aside
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base limits or a rule learned from the labels rejects."""
    rules = quality_rules.rules_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.judge(docs, rules).where("kept").select(docs.columns)


@with_others_aside
def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


@with_others_aside
def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind, and update the length."""
    found = pii.find_personal_data(docs, pii.fit_scorer(pii.sample_documents(docs)))
    return pii.redact(found).withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


@with_others_aside
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the documents so that the sources, in order of name, weigh 1, 2, 3 in turn."""
    sized = docs.withColumn("_size", mixing.word_count("text"))
    return mixing.emit_copies(mixing.mix_sources(sized, mixing.cycled_weights(docs), "_size")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens: one row per piece, with its token ids and its place."""
    return packing.pack_with_ids(packing.cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, writing each stage's result to the shared storage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
