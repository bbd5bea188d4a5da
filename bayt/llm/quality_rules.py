"""Text quality statistics and decision lists learned from labelled documents.

A decision list is an ordered set of readable rules such as ``symbols > 0.21 and repeats >
0.4``. It becomes one Spark conditional expression, so every document is judged inside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.llm.expressions import BLANKS, let, words

#: Most labelled documents that a list is learned from, taken by a hash of their id.
LABELLED = 20_000


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"]))
        return F.aggregate(
            F.sort_array(twins), F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")), lambda acc: acc["n"])

    def windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))

    return let(tokens, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(windows(w)))


def statistics(text_col: str = "text") -> Column:
    """Counts over a whole text, as a struct; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (see
    :func:`repeated_words`), n_upper (unaccented capitals), n_marks (of ``!?``), n_digits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count(characters: str) -> Column:
        return F.regexp_count(text, F.lit(characters)).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    tokens = words(F.col(text_col))
    return let(tokens, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        count("[A-Z]").alias("n_upper"), count("[!?]").alias("n_marks"), count("[0-9]").alias("n_digits")))


def features(stats: Column) -> dict[str, Column]:
    """The measures that rules set thresholds on, from the counts of :func:`statistics`."""
    chars, n = F.greatest(stats["word_chars"], F.lit(1)), F.greatest(stats["n_words"], F.lit(1))
    return {
        "symbols": stats["n_symbols"] / chars, "capitals": stats["n_upper"] / chars, "marks": stats["n_marks"] / chars,
        "digits": stats["n_digits"] / chars, "repeats": stats["n_repeat_words"] / n, "repeated_lines": stats["n_dup_lines"] / n,
        "word_length": stats["word_chars"] / n, "words": stats["n_words"].cast("double"),
    }


def base_failed(stats: Column) -> Column:
    """Too short (under 50 words), or over half of the words in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


@dataclass(frozen=True)
class Rule:
    """Rejects a document when all conditions (measure, is a lower bound, threshold) hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, measures: dict[str, Column]) -> Column:
        out = F.lit(True)
        for name, above, value in self.conditions:
            out = out & (measures[name] > value if above else measures[name] <= value)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>' if above else '<='} {v:.4g}" for n, above, v in self.conditions)


def _mask(data: np.ndarray, names: list[str], conditions) -> np.ndarray:
    out = np.ones(len(data), dtype=bool)
    for name, above, value in conditions:
        x = data[:, names.index(name)]
        out &= x > value if above else x <= value
    return out


def _grow(data: np.ndarray, bad: np.ndarray, names: list[str], longest: int) -> list:
    """Add the condition of most information gain until only bad rows are left."""
    conditions, inside = [], np.ones(len(data), dtype=bool)
    while len(conditions) < longest and (~bad[inside]).any():
        p, n, best = bad[inside].sum(), inside.sum(), (1e-9, None)
        for k, name in enumerate(names):
            x = data[inside, k]
            order = np.argsort(x, kind="stable")
            x, hits = x[order], np.cumsum(bad[inside][order])
            cut = np.flatnonzero(x[1:] > x[:-1])
            for above in (False, True):
                got = (hits[-1] - hits[cut]) if above else hits[cut]
                size = (n - cut - 1) if above else cut + 1
                gain = got * (np.log2(np.maximum(got, 1e-9) / size) - np.log2(p / n))
                if len(gain) and gain.max() > best[0]:
                    at = cut[gain.argmax()]
                    best = gain.max(), (name, above, float((x[at] + x[at + 1]) / 2))
        if best[1] is None:
            break
        conditions.append(best[1])
        inside &= _mask(data, names, [best[1]])
    return conditions


def learn_rules(data: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.97, least: int = 5,
                longest: int = 4, most: int = 12, seed: int = 0) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, remove what it covers, repeat.

    Pruning drops final conditions while that does not lower (hits - misses) / covered on the
    held-out third. A rule must cover ``least`` bad rows with at least ``precision`` on all
    rows left; the first that fails ends the list.
    """
    rules: list[Rule] = []
    train = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    while len(rules) < most and bad[train].any():
        conditions = _grow(data[train], bad[train], names, longest)

        def worth(c: list) -> float:
            inside = _mask(data[~train], names, c)
            return float(np.where(bad[~train][inside], 1, -1).sum() / max(1, inside.sum()))

        while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
            conditions = conditions[:-1]
        inside = _mask(data, names, conditions)
        if not conditions or bad[inside].sum() < least or bad[inside].mean() < precision:
            break
        rules.append(Rule(tuple(conditions)))
        data, bad, train = data[~inside], bad[~inside], train[~inside]
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = LABELLED) -> list[Rule]:
    """Learn rules from at most ``limit`` labelled documents (``quality`` 0 is bad), chosen by a hash of their id."""
    chosen = labels.where("quality is not null").groupBy(F.col("doc_id").alias(id_col)).agg(F.min("quality").alias("_quality"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(limit)
    known = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).withColumn("stats", statistics(text_col))
    measures = features(F.col("stats"))
    # Rows are dropped here: a filter on the statistics would run before the join, on every document.
    rows = known.select(base_failed(F.col("stats")).alias("failed"), *[m.alias(n) for n, m in measures.items()], "_quality").collect()
    data = np.array(sorted(tuple(r)[1:] for r in rows if not r["failed"]), dtype=np.float64)
    if not len(data):
        return []
    return learn_rules(data[:, :-1], data[:, -1] == 0, list(measures))


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rule`` (the number of the first rule that rejects, from 1) and ``kept``.

    Input columns of these names are replaced.
    """

    def verdict(stats: Column) -> Column:
        measures, rule = features(stats), F.lit(None).cast("int")
        for k, r in reversed(list(enumerate(rules, 1))):
            rule = F.when(r.holds(measures), k).otherwise(rule)
        return F.struct(stats.alias("stats"), base_failed(stats).alias("base_failed"), rule.alias("rule"),
                        (~base_failed(stats) & rule.isNull()).alias("kept"))

    # One expression holds the statistics, so that a filter on the verdict computes them once.
    names = ("stats", "base_failed", "rule", "kept")
    judged = docs.drop(*names).withColumn("_verdict", let(statistics(text_col), verdict))
    return judged.select("*", *[F.col(f"_verdict.{n}").alias(n) for n in names]).drop("_verdict")
