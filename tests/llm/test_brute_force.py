"""Corpus operators against plain Python versions on random texts; all texts and personal data are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bayt.llm import ngram_join, pii, quality_rules
from bayt.llm.expressions import matches

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, value: str) -> bool:
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "phone":
        return 9 <= len(number) <= 15
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
    return kind == "email" or (12 <= len(number) <= 19 and sum(doubled) % 10 == 0)


def test_fixed_formats(spark):
    rng = random.Random(7)
    parts = ["a@b.c", "x.y@z", "4111 1111 1111 1111", "+1 (555) 555-0100", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "@", ".", "-", " ", "+", "7", "42", "é", "😀", "\n", "%", "("]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)] + ["a@b.c 😀 " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = pii.find_personal_data(docs).select("doc_id", pii.write_spans(F.col("base_spans")).alias("spans")).collect()
    for row in found:
        text = texts[row["doc_id"]]
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(PLAIN[kind], text) if _passes(kind, m[0]))
        assert row["spans"] == ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans), text[:200]


def test_match_positions_across_blocks(spark):
    texts = ["", "x", "é1" * 255, "é1" * 256, "é1" * 257, "12 é " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", matches(F.col("text"), "[0-9]+").alias("m")).collect()
    for row in rows:
        assert [(m["start"], m["end"], m["value"]) for m in row["m"]] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", texts[row["id"]])]


def test_quality_statistics(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", "a b c", "#", "$x", " ", " ", "\n", "\n", "\t", "é", " "], k=rng.randint(0, 40))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality_rules.statistics().alias("s")).collect()
    for row in rows:
        text, s = texts[row["id"]], row["s"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == want, repr(text)


def test_similar_pairs(spark):
    rng = random.Random(11)
    docs = []
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(30, 150))]
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(3000)}"
            docs.append(" ".join(copy))
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    linked = [[j for j, b in enumerate(grams) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(grams)]
    group = list(range(len(docs)))
    for _ in docs:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(docs))]
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")).collect()}
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(docs))] == [(len(x), g) for x, g in zip(linked, group)]
    assert sum(map(len, linked)) > 20


def test_learned_spellings(spark):
    rng = random.Random(5)

    def number(n):
        return "".join(rng.choices("0123456789", k=n))

    texts = []
    for k in range(500):
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        texts.append(f"item {k} write to user{k}@host{k % 9}.example or {ip} and call +1 555 {number(3)} {number(4)} today")
    scorer = pii.fit_scorer(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    probe = ["see ann (at) host (dot) example now", "host 10 (dot) 20 (dot) 30 (dot) 40 is up", "host 10[.]20[.]30[.]41 is up", "take 777 dot 20 dot 30 dot 40 pills", "we met at noon"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(probe)), "doc_id int, text string"), scorer).orderBy("doc_id").collect()
    assert [[(pii.KINDS[s["kind"]], s["value"]) for s in r["spans"]] for r in found] == [
        [("email", "ann (at) host (dot) example")], [("ip", "10 (dot) 20 (dot) 30 (dot) 40")], [("ip", "10[.]20[.]30[.]41")], [], []]
