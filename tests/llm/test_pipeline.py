"""Each stage of the corpus pipeline on documents with null ids and clashing column names; all texts are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline as pipeline

EXTRA = {"copies": 7, "kept": False, "spans": "x", "stats": 1.5, "target": 2, "size": 3, "key": "k", "_id": 9}


def _text(seed: int, n: int = 90) -> str:
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def made_up(spark):
    """Clean documents, a near copy, junk, personal data, nulls and a repeated row."""
    texts = [(k, _text(k)) for k in range(1, 41)]
    texts += [(50, _text(1) + " more"), (51, "spam " * 200), (52, "short"), (53, None), (54, _text(54) + " mail a.b@c.example now"),
              (None, _text(60)), (None, _text(60) + " end"), (None, _text(61)), (55, _text(55)), (55, _text(55))]
    rows = [(i, t, f"s{(i or 0) % 3}" if i != 40 else None, len(t or ""), *EXTRA.values()) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, copies int, kept boolean, spans string, stats double, target int, size int, key string, _id int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(1, 30)] + [(51, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def _kept(docs, out):
    assert out.columns == docs.columns
    rows = out.collect()
    assert all([r[c] for c in EXTRA] == list(EXTRA.values()) for r in rows)
    return rows


def test_quality_stage_drops_junk_only(spark, made_up):
    rows = _kept(made_up[0], pipeline.keep_good(spark, *made_up))
    assert {r["doc_id"] for r in rows} == {*range(1, 41), 50, 54, 55, None} and len(rows) == 47


def test_near_duplicate_stage_keeps_one_of_each_group(spark, made_up):
    rows = _kept(made_up[0], pipeline.keep_distinct(spark, *made_up))
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == [*range(1, 41), 51, 52, 53, 54, 55]
    assert len([r for r in rows if r["doc_id"] is None]) == 2


def test_personal_data_stage_redacts(spark, made_up):
    rows = _kept(made_up[0], pipeline.replace_personal_data(spark, *made_up))
    (mail,) = [r for r in rows if r["doc_id"] == 54]
    assert "mail [EMAIL] now" in mail["text"] and mail["n_chars"] == len(mail["text"])
    assert len(rows) == made_up[0].count()


def test_mix_stage_repeats_whole_rows(spark, made_up):
    rows = _kept(made_up[0], pipeline.mix_to_weights(spark, *made_up))
    assert len(rows) > 0 and {r["text"] for r in rows} <= {r["text"] for r in made_up[0].collect()}


def test_whole_run(spark, made_up):
    rows = pipeline.run(spark, made_up[1]).collect()
    assert rows and sum(r["length"] for r in rows) == sum(len(r["ids"]) // 4 for r in rows)
    assert {r["doc_id"] for r in rows}.isdisjoint({50, 51, 52, 53})
    assert os.environ["TOKENIZER_DIR"]
