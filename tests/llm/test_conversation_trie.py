"""The prefix tree of conversations against a plain dictionary of prefixes; all dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from bayt.llm import conversation_trie as trie
from bayt.llm.radix_tree import build_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _plain(rows, silent=()):
    """All nodes and the ids that end there, from every prefix of every conversation."""
    held = {c: [] for c in silent}
    for c, turn, role, text, _ in rows:
        held.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for *_, r, t in sorted(v)) for c, v in held.items()}
    members, below = defaultdict(list), defaultdict(int)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    for prefix in members:
        if prefix:
            below[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += prefix not in below
            saved[prefix[:d]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    low = {p: min((c for c in m if c is not None), default=None) for p, m in members.items()}
    out = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in m if c is not None and talks[c] == p))
        out.append((low[p], len(p), low[p[:-1]] if p else None, len(m), below.get(p, 0), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _found(keys):
    ends = {r["node"]: r["ends_sha256"] for r in trie.ending_digests(keys).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return sorted(((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"], ends.get(r["node"], none))
                   for r in trie.trie_nodes(keys).collect()), key=repr)


@pytest.mark.parametrize("span,tree,piece", [(256, 20_000, 50_000), (3, 5, 2)])
def test_nodes_equal_those_of_a_dictionary(spark, monkeypatch, span, tree, piece):
    # Small spans and trees put many borders between them; a column named like a result clashes with nothing.
    monkeypatch.setattr(trie, "SPAN", span)
    monkeypatch.setattr(trie, "TREE_KEYS", tree)
    monkeypatch.setattr(trie, "PIECE", piece)
    rng = random.Random(4)
    rows = []
    for c in range(60):
        for t in range(rng.choice([1, 3, 6, 7, 12])):
            rows.append((c, t, rng.choice(["user", None]) if t > 4 else "user", rng.choice(["é", "yes", None]) if t % 3 == 2 else f"line {t}", "x"))
    rows += [(70, None, "user", "first", "x"), (70, 0, "user", "line 0", "x"), (70, 0, "user", "line 0", "x"), (71, 5, None, None, "x")]
    silent = [80, 81]
    keys = trie.conversation_keys(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in [*silent, 1]], "conv_id long"))
    assert _found(keys) == _plain(rows, silent)


def test_no_conversations(spark):
    keys = trie.conversation_keys(spark.createDataFrame([], SCHEMA))
    assert trie.trie_nodes(keys).count() == 0 and trie.ending_digests(keys).count() == 0


def test_a_null_id_is_a_conversation(spark):
    keys = trie.conversation_keys(spark.createDataFrame([(None, 0, "a", "b", ""), (4, 0, "a", "b", "")], SCHEMA))
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in trie.trie_nodes(keys).collect()) == [(0, 4, 2), (1, 4, 2)]


def test_tree_holds_all_keys_in_every_layout():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(range(256), k=2)) + b"tail" * rng.randint(0, 2) for _ in range(6000)} | {b"", b"a", b"ab"})
    seen, stack, rooms = {}, [(build_tree(keys), b"")], set()
    while stack:
        node, path = stack.pop()
        path += node.path
        if node.row is not None:
            seen[path] = node.row
        if node.branches:
            rooms.add(node.branches.room)
        children = node.children()
        assert [c.path[0] for c in children] == sorted(c.path[0] for c in children)
        stack += [(c, path) for c in children]
    assert seen == {k: i for i, k in enumerate(keys)} and {4, 16, 48, 256} >= rooms >= {4, 48, 256}
