"""Find toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme values.

Each word scores the log-odds of occurring in toxic against other documents. Single odd words
prove little, so the score of a text is that of its best stretches, compared with what the
best stretch of a harmless text of that length reaches by chance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.llm.words import hash_spans, text_buffer, word_bounds

#: Most labelled documents to learn from, by a hash of their id, those that settings are chosen on, and entries of the token table.
LABELLED, TUNED, TOKENS = 60_000, 12_000, 1 << 20
#: Settings to choose from: documents that a token's prior is worth, and log-odds that each word costs a passage.
PRIORS, WORD_COSTS = (0.5, 2.0, 8.0), (1.0, 2.0, 3.0, 4.0)
#: A token is a word or one of its beginnings, in bytes; each is the prior of the next longer one.
BEGINNINGS = (4, 6)
#: The score from which a text or passage counts as toxic.
FLAGGED = 0.7
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _tokens(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Table places of each word's beginnings and of the word, each row's first word, and word starts as byte offsets."""
    body, offsets = text_buffer(texts)
    body = np.where(_LETTER[body], _LOWER[body], 32).astype(np.uint8)  # marks at a word's edge are no part of it
    starts, ends, rows = word_bounds(body, offsets)
    every = [hash_spans(body, starts, np.minimum(ends, starts + n)) for n in BEGINNINGS] + [hash_spans(body, starts, ends)]
    return [((h + np.uint64(k)) % np.uint64(TOKENS)).astype(np.int64) for k, h in enumerate(every)], rows, starts - np.repeat(offsets[:-1], np.diff(rows))


@dataclass
class ToxicityModel:
    """Log-odds tables per token length, and the chance model of best segments."""

    odds: list[np.ndarray]
    share: float
    prior: float = 2.0  # documents that a token's prior is worth
    word_cost: float = 3.0  # log-odds that each word costs a passage
    location: float = 0.0
    growth: float = 1.0
    scale: float = 1.0

    def word_scores(self, places: list[np.ndarray], own: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of each word. ``own`` has the labels of texts that were learned from: they don't count for themselves."""
        toxic, rest = self.odds[0], self.odds[1]
        of_toxic, of_rest = (0, 0) if own is None else (own == 1, own == 0)
        belief = np.full(len(places[0]), self.share)
        for k, at in enumerate(places):
            # A Dirichlet prior worth ``prior`` documents, centred on what the shorter beginning says.
            yes, no = toxic[k][at] - of_toxic, rest[k][at] - of_rest
            belief = (yes + self.prior * belief) / (yes + no + self.prior)
        return np.log(belief / (1 - belief)) - np.log(self.share / (1 - self.share)) - self.word_cost

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """How surely a best segment is no chance find among ``n_words`` words: a Gumbel distribution."""
        expected = self.location + self.growth * np.log(np.maximum(n_words, 1))
        return np.exp(-np.exp(np.clip(-(best - expected) / self.scale, -700, 50)))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a score sequence in one scan: start, end (exclusive) and sum.

    Runs of negative scores count as one step, so the scan takes as many steps as there are
    positive scores. A segment is maximal if no longer stretch around it scores more and
    every beginning and ending of it is positive.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, start, end
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, a, b = total[i], total[i + 1], i, i + 1
        while found:
            j = len(found) - 1
            skipped = []
            while j >= 0 and found[j][0] >= low:
                skipped.append(j)
                j -= 1
            if j < 0 or found[j][1] >= high:
                break
            low, a = found[j][0], found[j][2]
            del found[j:]
        found.append((low, high, a, b))
    return [(a, b, float(high - low)) for low, high, a, b in found]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = LABELLED) -> ToxicityModel:
    """Learn the token table and the chance model from at most ``limit`` labelled documents (``toxic`` 0 or 1).

    The prior and the word cost are those with the fewest mistakes on up to TUNED of them.
    Tokens are counted once per document, in a table of a fixed number of hashed entries.
    """
    labelled = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id")

    def take(most: int) -> DataFrame:
        chosen = F.broadcast(labelled.limit(most))  # ids and labels only
        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("text", F.col("toxic").cast("int").alias("toxic"))

    known = take(limit)

    def count(batches):
        totals = np.zeros((2, len(BEGINNINGS) + 1, TOKENS), dtype=np.int32)
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                toxic = part["toxic"].to_numpy()
                places, rows, _ = _tokens(part["text"])
                row = np.repeat(np.arange(len(part)), np.diff(rows))
                for n, at in enumerate(places):
                    once = np.unique(row * TOKENS + at)
                    for label in (0, 1):
                        totals[label, n] += np.bincount(once[toxic[once // TOKENS] == label] % TOKENS, minlength=TOKENS).astype(np.int32)
        flat = totals.reshape(-1)
        some = np.flatnonzero(flat)
        for k in range(0, len(some), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(some[k:k + 100_000], pa.int32()), pa.array(flat[some[k:k + 100_000]], pa.int32())], names=["at", "n"])

    counts = known.mapInArrow(count, "at int, n int").groupBy("at").agg(F.sum("n").cast("int").alias("n")).toArrow()  # bounded by the table's entries
    flat = np.zeros(2 * (len(BEGINNINGS) + 1) * TOKENS, dtype=np.float32)
    flat[counts["at"].to_numpy()] = counts["n"].to_numpy()
    table = flat.reshape(2, len(BEGINNINGS) + 1, TOKENS)
    n_toxic, n_all = known.agg(F.sum("toxic"), F.count("*")).first()
    model = ToxicityModel([table[1], table[0]], min(0.9, max(0.01, (n_toxic or 0) / max(1, n_all))))
    if not n_toxic or n_toxic == n_all:
        return model
    # Every labelled text is scored without its own counts, so settings are judged on texts that they haven't seen.
    shared = docs.sparkSession.sparkContext.broadcast(model)
    settings = [(prior, cost) for prior in PRIORS for cost in WORD_COSTS]

    def try_settings(batches):
        model = shared.value
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                places, rows, _ = _tokens(part["text"])
                n_words = np.diff(rows)
                own = np.repeat(part["toxic"].to_numpy(), n_words)
                best = np.zeros((len(part), len(settings)))
                for j, (prior, cost) in enumerate(settings):
                    scores = replace(model, prior=prior, word_cost=cost).word_scores(places, own)
                    best[:, j] = [best_sum(scores[a:b]) for a, b in zip(rows, rows[1:])]
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(n_words), pa.array(list(best), pa.list_(pa.float64()))], names=["toxic", "n_words", "best"])

    tried = take(min(limit, TUNED)).mapInArrow(try_settings, "toxic int, n_words bigint, best array<double>").toPandas()
    toxic, size, best = tried["toxic"].to_numpy() == 1, np.log(np.maximum(tried["n_words"].to_numpy(), 1)), np.stack(tried["best"].to_numpy())
    fits = [replace(model, prior=prior, word_cost=cost, **calibrate(best[:, j], size, toxic)) for j, (prior, cost) in enumerate(settings)]
    wrong = [np.mean((m.probability(best[:, j], np.exp(size)) >= FLAGGED) != toxic) for j, m in enumerate(fits)]
    return fits[int(np.argmin(wrong))]


def best_sum(scores: np.ndarray) -> float:
    """The largest sum of any stretch of a score sequence, at least 0."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    return float((total - np.minimum.accumulate(total)).max())


def calibrate(best: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """The chance model from labelled best segments: growth with log length, location and scale.

    The growth and the scale are those of the best segments of clean texts. Held against the
    extremes of n clean texts instead of one, a Gumbel distribution keeps its scale and moves up by
    scale * log(n); n is chosen such that a score of FLAGGED parts toxic from clean texts best.
    """
    clean = best[~toxic], size[~toxic]
    spread = clean[1] - clean[1].mean()
    growth = max(0.0, float((spread * clean[0]).sum() / max(1e-9, (spread**2).sum())))
    left = best - growth * size
    scale = max(0.1, float(np.std(left[~toxic]) * np.sqrt(6) / np.pi))
    order = np.argsort(left, kind="stable")
    # Mistakes if everything from the k-th smallest on is called toxic.
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    edges = np.concatenate([[left.min() - scale], left[order], [left.max() + scale]])
    wrong = np.where(edges[1:] > edges[:-1], wrong, len(wrong))  # equal values can't be parted
    ties = np.flatnonzero(wrong == wrong.min())
    k = int(ties[len(ties) // 2])
    cut = float(edges[k] + edges[k + 1]) / 2
    return {"growth": growth, "scale": scale, "location": cut + scale * float(np.log(-np.log(FLAGGED)))}


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``best`` (the best segment's log-odds), ``n_words`` and ``passages``.

    ``passages`` lists every segment that is significant by itself: start and end word and score.
    A text without words has a best segment of 0 and no passages. Input columns of these names
    are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # its size is fixed by TOKENS
    fields = "best double, n_words bigint, score double, passages array<struct<start:int,end:int,score:double>>"
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        model = shared.value
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                places, rows, _ = _tokens(part["_text"])
                n_words, best, passages = np.diff(rows), np.zeros(len(part)), []
                scores = model.word_scores(places)
                for i in range(len(part)):
                    found = segments(scores[rows[i]:rows[i + 1]])
                    best[i] = max((s for _, _, s in found), default=0.0)
                    chance = model.probability(np.array([s for _, _, s in found]), np.full(len(found), n_words[i]))
                    passages.append([{"start": a, "end": b, "score": s} for (a, b, s), p in zip(found, chance) if p >= FLAGGED])
                columns = [pa.array(best), pa.array(n_words, pa.int64()), pa.array(model.probability(best, n_words)), pa.array(passages, passage)]
                kept = [c for c in part.schema.names if c != "_text"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], names=[*kept, "best", "n_words", "score", "passages"])

    docs = docs.drop("best", "n_words", "score", "passages").withColumn("_text", F.col(text_col)).drop(text_col)
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c != "_text"), fields])
    return docs.mapInArrow(score, schema)
