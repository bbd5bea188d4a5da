"""Classify documents by the labels of their nearest neighbours in a latent semantic space.

A text is described by its words and by their shapes (``AND!!`` has the shape ``A!``), hashed
into a table of fixed size and weighted by how rare they are. A truncated singular value
decomposition of the labelled texts turns these counts into short vectors. The labelled
vectors go to every task, which compares them with all of its documents in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.llm.words import hash_spans, text_buffer, word_bounds

#: Most labelled documents to learn from (chosen by a hash of their id), table places for words and
#: for shapes, length of a latent vector, and neighbours that vote.
LABELLED, WORDS, SHAPES, LATENT, NEIGHBOURS = 6000, 3072, 1024, 48, 15
#: Documents compared with the labelled ones at once.
BLOCK = 256


def _byte_classes() -> np.ndarray:
    """Capital and small letters and digits stand for their kind; other signs for themselves."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[[*range(97, 123), *range(128, 256)]] = ord("a")
    kinds[65:91] = ord("A")
    kinds[48:58] = ord("0")
    return kinds


_CLASS = _byte_classes()


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of hashed words, word shapes and repeated words: row, table place and count, by row and place.

    Each text gives both groups of counts. A word that equals the one before it counts as a shape of its own.
    """
    body, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(body, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    words = hash_spans(body, starts, ends)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    # Runs of one kind of byte count once: drop the bytes that repeat the kind before them.
    kinds = _CLASS[body]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes = hash_spans(kinds[keep], place[starts], place[ends])
    at = np.concatenate([words % np.uint64(WORDS), np.uint64(WORDS) + np.where(again, np.uint64(0), 1 + shapes % np.uint64(SHAPES - 1))]).astype(np.int64)
    cell, count = np.unique(np.concatenate([row, row]) * (WORDS + SHAPES) + at, return_counts=True)
    return cell // (WORDS + SHAPES), cell % (WORDS + SHAPES), count


def weigh(row: np.ndarray, place: np.ndarray, count: np.ndarray, rarity: np.ndarray, rows: int) -> np.ndarray:
    """One row per text: damped counts times rarity, with words and shapes each scaled to length 1."""
    table = np.zeros((rows, WORDS + SHAPES), dtype=np.float32)
    table[row, place] = (1 + np.log(count)) * rarity[place]
    for part in (table[:, :WORDS], table[:, WORDS:]):
        part /= np.maximum(np.sqrt((part * part).sum(axis=1, keepdims=True)), 1e-9)
    return table


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


@dataclass
class VoteModel:
    """Rarity of each table place, the map to latent vectors, and the labelled vectors with their labels."""

    share: float
    rarity: np.ndarray | None = None
    axes: np.ndarray | None = None
    vectors: np.ndarray | None = None
    labels: np.ndarray | None = None

    def latent(self, texts: pa.Array) -> np.ndarray:
        return _unit(weigh(*features(texts), self.rarity, len(texts)) @ self.axes)

    def vote(self, latent: np.ndarray) -> np.ndarray:
        """The label's share among the nearest neighbours, each weighing its similarity."""
        near = latent @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        return np.where(total > 1e-12, (weight * self.labels[at]).sum(axis=1) / np.maximum(total, 1e-12), self.share)


def fit_votes(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text", limit: int = LABELLED) -> VoteModel:
    """Learn from at most ``limit`` documents whose ``label`` is 0 or 1.

    Tasks turn the labelled texts into counts, and one task, whose input ``limit`` bounds,
    finds the latent axes. With no labelled documents every score is 0.5.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(limit)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches):
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                row, place, n = features(part["text"])
                bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["id"].cast(pa.string()), part["label"], pa.ListArray.from_arrays(bounds, pa.array(place.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))],
                    names=["id", "label", "place", "n"])

    def decompose(batches):
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("id").combine_chunks()  # the same order in every run
        place, n = (table[c].combine_chunks() for c in ("place", "n"))
        row = np.repeat(np.arange(len(table)), place.value_lengths().to_numpy(zero_copy_only=False))
        place, n = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (place, n))
        rarity = np.log((1 + len(table)) / (1 + np.bincount(place, minlength=WORDS + SHAPES))).astype(np.float32) + 1
        matrix = weigh(row, place, n, rarity, len(table))
        width = min(LATENT, *matrix.shape)
        axes = np.random.default_rng(5).standard_normal((matrix.shape[1], width)).astype(np.float32)
        for _ in range(8):
            axes = np.linalg.qr(matrix.T @ (matrix @ axes))[0]
        # Rotate to the singular vectors.
        latent = matrix @ axes
        axes = (axes @ np.linalg.eigh(latent.T @ latent)[1][:, ::-1]).astype(np.float32)
        for name, x in (("rarity", rarity), ("axes", axes), ("vectors", _unit(matrix @ axes)), ("labels", table["label"].to_numpy().astype(np.float32))):
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([np.ascontiguousarray(x, dtype="<f4").tobytes()], pa.binary()), pa.array([x.shape[-1]], pa.int32())], names=["name", "data", "width"])

    counted = known.mapInArrow(count, "id string, label int, place array<int>, n array<int>")
    found = {r["name"]: np.frombuffer(r["data"], dtype="<f4").reshape(-1, r["width"]) for r in counted.repartition(1).mapInArrow(decompose, "name string, data binary, width int").collect()}
    if not found:
        return VoteModel(0.5)
    y = found["labels"][0]
    share = float(y.mean())
    return VoteModel(share, found["rarity"][0], found["axes"], found["vectors"], y)


def score_votes(docs: DataFrame, model: VoteModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the weighted share of label 1 among a document's nearest labelled neighbours.

    A null text and one without words are like no other; they score the share of label 1
    among all labelled documents. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the settings above

    def score(batches):
        model = shared.value
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                scores = np.full(len(part), model.share) if model.vectors is None else model.vote(model.latent(part["_text"])).astype(np.float64)
                kept = [c for c in part.schema.names if c != "_text"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(scores)], names=[*kept, "score"])

    docs = docs.drop("score").withColumn("_text", F.col(text_col)).drop(text_col)
    return docs.mapInArrow(score, ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c != "_text"), "score double"]))
