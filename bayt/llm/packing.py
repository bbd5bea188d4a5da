"""Pack tokenized documents into fixed-length sequences by cutting-stock column generation."""

from __future__ import annotations

import base64
import os
import re
from collections import ChainMap, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.llm.ranking import rank_within
from bayt.session import materialize

#: How the byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOSE = re.compile(r"\s\s|^\s|\s\Z")
#: Words whose ids a Python worker keeps; later words are encoded each time they occur.
KEPT_WORDS = 500_000


class _WordIds:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes, each distinct word once.

    With a byte-level vocabulary, a space between two other characters always starts a new
    token, so the ids of a text are those of its words in turn, each with the space before it.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # Without special tokens, their names in a text are ordinary text.
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")

    def ids(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        # Runs of blanks can join into one token, so texts that have any are encoded whole.
        plain = [not _LOOSE.search(text) for text in texts]
        new = list({w for words, ok in zip(split, plain) if ok for w in words[1:]}.difference(self.known))
        known = self.known
        if new:
            ids = self.encode(" " + " ".join(new))
            cuts = np.append(np.flatnonzero(self.opens[ids]), len(ids)).tolist()
            raw = ids.tobytes()
            fresh = {w: raw[4 * a:4 * b] for w, a, b in zip(new, cuts, cuts[1:], strict=False)}
            if len(known) < KEPT_WORDS:
                known.update(fresh)
            else:
                known = ChainMap(fresh, known)
        return [self.encode(words[0]).tobytes() + b"".join([known[w] for w in words[1:]]) if ok else self.encode(text).tobytes()
                for text, words, ok in zip(texts, split, plain)]


_tokenizers: dict[str, _WordIds] = {}


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each document with the byte-level ranks in file ``tokenizer``, close it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Returns per piece: the id, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (ids of the whole document) and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text is the closing id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenize(batches):
        words = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, _WordIds(tokenizer))
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.slice(k, 64)
                row, start, size, total, ids = [], [], [], [], []
                for i, text_ids in enumerate(words.ids(part["text"].fill_null("").to_pylist())):
                    all_ids = text_ids + end
                    n = len(all_ids) // 4
                    for a in range(0, n, length):
                        row.append(i)
                        start.append(a)
                        size.append(min(length, n - a))
                        total.append(n)
                        ids.append(all_ids[4 * a:4 * (a + length)])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row, pa.int32())), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())], names=["id", "start", "length", "doc_tokens", "ids"])

    kind = dict(docs.dtypes)[id_col]
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        tokenize, f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the room, by dynamic programming over the room."""
    value = np.zeros(room + 1)
    last = np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), side="right").tolist()
    for c in range(1, room + 1):
        fits = fitting[c]
        value[c] = value[c - 1]
        if fits:
            options = value[c - sizes[:fits]] + worth[:fits]
            k = int(options.argmax())
            if options[k] > value[c] + 1e-12:
                value[c], last[c] = options[k], k
    pattern = np.zeros(len(sizes), dtype=np.int64)
    c = room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return float(value[room]), pattern


def first_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A basis of patterns (as columns) that uses up all pieces, how often each is used, and the basis's inverse.

    Each pattern takes the largest sizes left that fit and is used until one of them runs
    out. Later patterns lack that size, so the matrix is triangular in this order, and its
    inverse follows by substitution.
    """
    order = []
    basis = np.diag(room // sizes).astype(np.int64)
    uses, left = np.zeros(len(sizes)), counts.astype(np.float64)
    while (some := np.flatnonzero(left > 0)).size:
        pattern, free = np.zeros(len(sizes), dtype=np.int64), room
        for k in some[::-1]:
            pattern[k], free = divmod(free, int(sizes[k]))
        held = np.flatnonzero(pattern)
        turns = left[held] / pattern[held]
        out = held[turns.argmin()]
        basis[:, out], uses[out] = pattern, turns.min()
        left[held] -= uses[out] * pattern[held]
        left[out] = 0
        order.append(int(out))
    order += sorted(set(range(len(sizes))) - set(order))  # sizes that ran out together with another
    inverse = np.zeros(basis.shape)
    for i, k in enumerate(order):
        earlier = order[:i]
        inverse[k] = -(basis[k, earlier, None] * inverse[earlier]).sum(axis=0)
        inverse[k, k] += 1
        inverse[k] /= basis[k, k]
    return basis, uses, inverse


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, steps: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Fill bins of ``room`` with ``counts`` pieces of the ascending ``sizes``: patterns and how often each is used.

    The linear program over all patterns (fewest bins for the given counts) starts from
    greedy ones. Its dual prices the sizes, a knapsack over these prices finds the next
    pattern, and it enters the basis until none saves a bin, or the bins are as few as the
    pieces' total size allows, but for half a bin. Uses are rounded down; the few
    pieces left over, whose number depends on the number of sizes only, are put largest
    first into the fullest bin that takes them.

    Products of matrices are left to numpy's own loops: threads of a linear algebra library
    can wait forever in a process that also runs a Spark session.
    """
    n = len(sizes)
    basis, uses, inverse = first_patterns(sizes, counts, room)
    fewest = counts @ sizes / room
    for _ in range(steps):
        if uses.sum() < fewest + 0.5:
            break
        price = inverse.sum(axis=0)
        value, pattern = best_pattern(price, sizes, room)
        if value <= 1 + 1e-9:
            break
        change = (inverse * pattern).sum(axis=1)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        basis[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(n) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    found = [(basis[:, k].copy(), int(uses[k] + 1e-6)) for k in range(n) if int(uses[k] + 1e-6)]
    left = counts - sum((p * u for p, u in found), np.zeros(n, dtype=np.int64))
    for k, (p, u) in enumerate(found):  # rounding up by a hair may take a piece too many
        while (left < 0).any() and u and (p[left < 0] > 0).any():
            u -= 1
            left = left + p
        found[k] = (p, u)
    bins: dict[int, list[np.ndarray]] = defaultdict(list)
    for k in range(n - 1, -1, -1):
        for _ in range(int(left[k])):
            free = min((r for r in bins if r >= sizes[k] and bins[r]), default=None)
            pattern = bins[free].pop() if free is not None else np.zeros(n, dtype=np.int64)
            pattern[k] += 1
            bins[(room if free is None else free) - int(sizes[k])].append(pattern)
    return [x for x in found if x[1]] + [(p, 1) for held in bins.values() for p in held]


def pack_pieces(pieces: DataFrame, length: int = 2048, grain: int = 8, exact: int = 128, key_col: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, so that each sequence holds at most ``length`` ids.

    Lengths above ``exact`` are rounded up to multiples of ``grain``, which bounds the histogram
    that the driver solves by ``exact + length / grain`` rows whatever the corpus. Each pattern then takes a
    range of ranks from every length class it holds. Pieces that agree in all columns are
    packed like any others. ``pieces`` should be slim, without its ids; ``pack_with_ids``
    takes them along. A ``key_col`` only tells equal pieces apart and does not change the layout.
    """
    names = pieces.columns
    rounded = F.when(F.col("length") <= exact, F.col("length")).otherwise(F.least(F.ceil(F.col("length") / grain) * grain, F.lit(length)))
    rows = materialize(pieces.withColumn("_class", rounded.cast("int")).withColumn("_order", F.xxhash64(*[c for c in names if c != key_col])))
    histogram = sorted((r["_class"], r["count"]) for r in rows.groupBy("_class").count().collect())
    sizes, counts = (np.array([x[i] for x in histogram], dtype=np.int64) for i in (0, 1))
    used, first, plan = np.zeros(len(sizes), dtype=np.int64), 0, []
    for pattern, uses in solve_patterns(sizes, counts, length) if len(sizes) else []:
        place = 0
        for k in np.flatnonzero(pattern):
            for _ in range(int(pattern[k])):
                plan.append((int(sizes[k]), int(used[k]), int(used[k]) + uses, first, place))
                used[k] += uses
                place += 1
        first += uses
    # Twice as many patterns as length classes at most, each of at most as many sizes: a bound that does not depend on the corpus.
    spark = pieces.sparkSession
    layout = F.broadcast(spark.createDataFrame(plan, "_class int, _from bigint, _to bigint, _first bigint, _place int"))
    ranked = rank_within(rows, ["_class"], "_order", names, "_rank", "_of")
    placed = ranked.join(layout, (ranked["_class"] == layout["_class"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from")).withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(*names, "sequence_id", "offset")


def pack_with_ids(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry their ``ids``, and keep all columns.

    The ids of a sequence's pieces, joined by ascending offset, are the training sequence.
    The layout is found on a slim table and meets the ids once, by a key of each written piece.
    """
    rows = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    slim = rows.select(F.xxhash64(*pieces.columns).alias("_content"), "length", "_piece")
    placed = pack_pieces(slim, length, key_col="_piece").select("_piece", "sequence_id", "offset")
    return rows.join(placed, "_piece").select(*pieces.columns, "sequence_id", "offset")
