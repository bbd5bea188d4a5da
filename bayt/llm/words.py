"""Words and word n-grams of Arrow text batches as 64-bit hashes, computed for a whole batch at once.

A word is a run of characters other than blanks (space and U+0009 to U+000D). Words of
a batch are hashed together with numpy over the batch's bytes, so that no Python loop
runs over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed in one go; a longer word is hashed alone.
SEGMENT = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them; a null row is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return body, offsets - offsets[0]


def word_bounds(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (with a closing entry)."""
    ink = ~_BLANK[body]
    inner = offsets[(offsets > 0) & (offsets < len(body))]
    starts = ink.copy()
    starts[1:] &= ~ink[:-1]
    starts[inner] = ink[inner]
    ends = ink.copy()
    ends[:-1] &= ~ink[1:]
    ends[inner - 1] = ink[inner - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(SEGMENT + 1)


def hash_spans(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in ascending order and equal bytes give equal hashes."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + SEGMENT, side="right")))
        n = int(ends[j - 1] - at)
        up, down = (_UP, _DOWN) if n <= SEGMENT else _powers(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[body[at:at + n]] * up[:n], out=total[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((total[b] - total[a]) * down[a])
        i = j
    return out


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in each row, and each row's first run (with a closing entry).

    ``rows`` holds each row's first word. A row of fewer words has one run of all of them;
    a row without words has none.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - rows[:-1], runs)
    left = np.repeat(rows[1:], runs) - at
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = left > k
        total += np.where(here, words[np.minimum(at + k, len(words) - 1)] * _PLACE[k], np.uint64(0)) if len(at) else total
    return mix(total), bounds


def grouped(batches, key: str):
    """Yield one table per run of equal ``key`` values from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        keys = table[key].combine_chunks()
        change = np.flatnonzero(np.asarray(pc.not_equal(keys[1:], keys[:-1]))) + 1
        cuts = [0, *change.tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[a].as_py():
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held).combine_chunks()
