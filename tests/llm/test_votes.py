"""The neighbour classifier on held-out documents and on odd ones; texts of the odd ones are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bayt.llm import neighbour_vote as votes


def test_votes_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = votes.score_votes(docs.select("doc_id", "text"), votes.fit_votes(docs, labels.where(~test), "quality")).join(labels.where(test), "doc_id")
    wrong = scored.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).groupBy("quality").count().collect()
    assert sum(r["count"] for r in wrong) <= 0.01 * scored.count()


def test_odd_documents_score_the_share_of_the_label(spark):
    rows = [(k, "good words here " * 5 + f"w{k}", "x") for k in range(6)] + [(k, f"BAD!! STUFF!! {k}", "x") for k in range(6, 9)]
    rows += [(9, None, "x"), (10, "", "x"), (11, " \n ", "x"), (12, "good words here", "x"), (None, "BAD!! STUFF!!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k < 6)) for k in range(9)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in votes.score_votes(docs, votes.fit_votes(docs, labels, "quality")).collect()}
    assert len(got) == len(rows) and got[9] == got[10] == got[11] == pytest.approx(2 / 3)
    assert got[12] > 0.9 and got[None] < 0.3
    nothing = votes.fit_votes(docs, labels.where("false"), "quality")
    assert {r["score"] for r in votes.score_votes(docs, nothing).collect()} == {0.5}
    assert votes.score_votes(docs.where("false"), nothing).count() == 0
