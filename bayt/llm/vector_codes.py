"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found by Orchard's search. Every entry keeps the others in order of
their distance from it. The search walks the list of the best entry so far, jumps to the list
of any better one it meets, computes no distance twice, and stops at the first entry that is
more than twice as far from the best one as the vector is: by the triangle inequality none
beyond it can be nearer.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.session import materialize

#: Vectors searched at once, and the largest magnitude of a scaled component: sums of squares stay exact.
ROWS, LARGEST = 8192, 1 << 26


@dataclass
class Codebooks:
    """``entries[part][number]`` is a vector of integers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry all entries by distance from it, itself first, and their squared distances."""
    apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    apart[np.arange(len(entries)), np.arange(len(entries))] = -1  # before its equals
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.maximum(np.take_along_axis(apart, order, axis=1), 0)


def orchard_search(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower number on ties, and its squared distance.

    All points walk at once, each along the list of its own best entry.
    """
    lists, apart = neighbour_lists(entries)
    n, size = len(points), len(entries)
    best = np.zeros(n, dtype=np.int64)
    far = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((n, size), dtype=bool)
    visited[:, 0] = True
    step = np.ones(n, dtype=np.int64)
    going = np.arange(n) if size > 1 else np.zeros(0, dtype=np.int64)
    while len(going):
        here, at = best[going], step[going]
        # Twice the distance is four times its square; entries exactly that far can still tie.
        near = apart[here, at] <= 4 * far[going]
        going, here, at = going[near], here[near], at[near]
        entry = lists[here, at]
        step[going] += 1
        fresh = ~visited[going, entry]
        rows, entry = going[fresh], entry[fresh]
        visited[rows, entry] = True
        distance = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < far[rows]) | ((distance == far[rows]) & (entry < best[rows]))
        rows = rows[better]
        best[rows], far[rows], step[rows] = entry[better], distance[better], 1
        going = going[step[going] < size]
    return best, far


def scale_vectors(vectors: DataFrame, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors as integers: each component times ``scale``, rounded down, in column ``scaled``; other columns stay.

    Rows whose vector is null or empty or holds null or non-finite components are dropped.
    Scaled components beyond ``LARGEST`` either way are set to it, so that all later sums are exact.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.size(v) > 0
    usable &= F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))).cast("long"))
    return vectors.where(usable).withColumn("scaled", whole).drop(vector_col)


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors as (row, part, component); shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), parts * width), dtype=np.int64)
    out[np.arange(parts * width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(len(column), parts, width)


def fit_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, id_col: str = "vec_id") -> Codebooks:
    """Learn one codebook per part of the ``scaled`` vectors, from all of them.

    Each codebook starts as that part of the vectors with the ``size`` smallest ids (fewer if
    there are fewer). Each round assigns every vector and moves every entry to the mean of its
    parts, rounded down; unused entries stay. Vectors are cut into equal parts, after filling
    up the shorter ones with zeros. Tasks return one sum per entry, whatever the input's size.
    ``vectors`` is read in every round, so it should be a written table.
    """
    longest = vectors.agg(F.max(F.size("scaled"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(id_col, "scaled").limit(size).select("scaled").collect()
    books = Codebooks(_parts(pa.array([r[0] for r in first], pa.list_(pa.int64())), parts, width).transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        entries = books.entries

        def gather(batches, entries=entries):
            sums, counts = np.zeros(entries.shape, dtype=np.int64), np.zeros(entries.shape[:2], dtype=np.int64)
            for batch in batches:
                for k in range(0, len(batch), ROWS):
                    points = _parts(batch["scaled"].slice(k, ROWS), *entries.shape[::2])
                    for part in range(len(entries)):
                        best, _ = orchard_search(points[:, part], entries[part])
                        np.add.at(sums[part], best, points[:, part])
                        counts[part] += np.bincount(best, minlength=entries.shape[1])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                             names=["part", "entry", "n", "sums"])

        moved = vectors.select("scaled").mapInArrow(gather, "part bigint, entry bigint, n bigint, sums array<bigint>")
        moved = moved.select("part", "entry", "n", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place").agg(
            F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()  # one row per component of the codebooks
        new = entries.copy()
        for r in moved:
            new[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
        books = Codebooks(new)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``scaled`` by ``code`` (two hex digits per part) and ``error`` (squared distances summed over the parts)."""
    shared = vectors.sparkSession.sparkContext.broadcast(books.entries)  # its size is fixed by the codebooks

    def encode(batches):
        entries = shared.value
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                rows = batch.slice(k, ROWS)
                points = _parts(rows["scaled"], *entries.shape[::2])
                found = [orchard_search(points[:, part], entries[part]) for part in range(len(entries))]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                kept = [c for c in rows.schema.names if c != "scaled"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in kept), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(far for _, far in found))], names=[*kept, "code", "error"])

    kept = ", ".join(f"`{c}` {t}" for c, t in vectors.dtypes if c != "scaled")
    return vectors.mapInArrow(encode, f"{kept}, code string, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode them: the coded rows with their other columns, and the codebooks.

    Input columns named ``scaled``, ``code`` and ``error`` are left out.
    """
    kept = vectors.drop(*[c for c in ("scaled", "code", "error") if c not in (id_col, vector_col)])
    rows = materialize(scale_vectors(kept, scale, id_col, vector_col))
    books = fit_codebooks(rows, parts, size, rounds, id_col)
    return encode_vectors(rows, books), books
