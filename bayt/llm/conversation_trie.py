"""The prefix tree of conversations: which first turns they share, and what storing those once saves.

1. Turns are sorted by conversation and numbered. A turn becomes a big-endian id of fixed
   width (a digest of speaker and text), a conversation the string of its ids. Equal strings
   become one row with a count.
2. The distinct strings are sorted over all tasks. Each task puts stretches of them into
   adaptive radix trees, and emits a node at every depth that is a whole number of turns.
3. Neighbouring trees share the nodes on the border between them. A tree knows the string
   before its first and after its last one, so each node, leaf and child is new in one tree
   only, and adding up the trees' figures gives those of the whole.

Conversations longer than ``SPAN`` turns are cut into spans. The trees of later spans hang
below the ends of earlier ones, and their totals are handed up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.llm.radix_tree import build_tree
from bayt.operators.joins import join_null_safe, join_spread
from bayt.session import materialize

#: Bytes of a turn id, turns in one string, strings in one tree, and ids written as one piece of a list.
WIDTH, SPAN, TREE_KEYS, PIECE = 16, 256, 20_000, 50_000
_NODES = "node string, depth bigint, parent string, low {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint"


def _node_of(entry, key):
    return F.md5(F.concat(entry.cast("binary"), key))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation and span of turns: ``key`` (its turn ids in order) and what it hangs from.

    Turns are in order of turn number, null first, then speaker and text; null speakers and
    texts are empty. Equal rows are separate turns. ``conversations`` lists ids under the same
    name; those without turns get an empty key. A null id is a conversation of its own.

    ``entry`` and ``exit`` name the nodes where the span begins and where a full one ends,
    ``bytes`` has the size of each turn's text, and ``last`` marks a conversation's last span.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    said = materialize(
        said.orderBy("conv", F.col("turn").asc_nulls_first(), "role", "text")
        .select("conv", F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")).alias("id"), F.octet_length("text").alias("size"),
                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    # A conversation may go on in the next part of the sorted rows: count its turns in earlier parts.
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = said.groupBy("conv", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    placed = join_null_safe(said, begins, ["conv", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
    listed = placed.groupBy("conv", F.floor(F.col("place") / SPAN).cast("int").alias("level")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "size"))).alias("turns"))
    spans = listed.select("conv", "level", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("bytes"))
    if conversations is not None:
        silent = join_null_safe(conversations.select(F.col(conv_col).alias("conv")).distinct(), said.select("conv").distinct(), ["conv"], "left_anti")
        spans = spans.unionByName(silent.select("conv", F.lit(0).alias("level"), F.lit("").cast("binary").alias("key"), F.expr("array()").cast("array<int>").alias("bytes")))
    # A node between spans is named by sums over all spans above it, which a running window adds up.
    along = Window.partitionBy("conv").orderBy("level")
    sums = [F.sum(F.xxhash64("key", "level", F.lit(seed)).cast("decimal(38,0)")).over(along) for seed in (1, 2)]
    named = spans.withColumn("exit", F.concat_ws("/", F.col("level") + 1, *sums))
    return materialize(named.withColumn("entry", F.coalesce(F.lag("exit").over(along), F.lit(""))).withColumn("last", F.lead("level").over(along).isNull()))


def _grow_trees(edges: dict, level: int):
    """A function for ``mapInArrow``: the nodes of the trees over sorted strings, each with its part of the figures."""

    def emit(rows: list[dict], before: tuple, after: tuple, out: list) -> None:
        entry, keys = rows[0]["entry"], [r["key"] for r in rows]
        known = before[1] if before and before[0] == entry else None
        more = after[1] if after and after[0] == entry else None
        # Parents first; going through the list backwards then hands each node's figures to its parent.
        order: list[tuple] = []  # tree node, parent's place, length of the string above it, a row below it
        stack = [(build_tree(keys), -1, 0)]
        while stack:
            node, parent, above = stack.pop()
            order.append((node, parent, above))
            stack += [(c, len(order) - 1, above + len(node.path)) for c in node.children()]
        sample = [0] * len(order)
        figures: list = [[0, None, 0, 0, 0] for _ in order]  # members, smallest id, children, leaves, saved bytes
        for i in range(len(order) - 1, -1, -1):
            node, parent, above = order[i]
            members, low, children, leaves, saved = figures[i]
            row = sample[i]
            end = above + len(node.path)
            if node.row is not None:
                row, r = node.row, rows[node.row]
                members += r["n"]
                low = r["low"] if low is None else low if r["low"] is None else min(low, r["low"])
                children += r["children"]
                saved += r["saved"]
                goes_on = node.branches or r["children"] or (node.row == len(rows) - 1 and more is not None and more.startswith(r["key"]))
                leaves += r["leaves"] or (0 if goes_on else 1)
            key, sizes = keys[row], rows[row]["bytes"]
            for turns in range(end // WIDTH, (above // WIDTH) if above or parent >= 0 else -1, -1):
                prefix = key[:turns * WIDTH]
                new = known is None or not known.startswith(prefix)
                if turns:
                    saved += sizes[turns - 1] * (members - new)
                name = rows[row]["exit"] if turns == SPAN else hashlib.md5(entry.encode() + prefix).hexdigest()
                up = hashlib.md5(entry.encode() + key[:(turns - 1) * WIDTH]).hexdigest() if turns > 1 else (entry if level else hashlib.md5(b"").hexdigest())
                if turns or not level:
                    out.append((name, level * SPAN + turns, up if turns else None, low, members, children, leaves, saved))
                else:
                    out.append((entry, -1, None, low, members, children, leaves, saved))  # totals for the span above
                children = int(new)
            if parent >= 0:
                total = figures[parent]
                total[0] += members
                total[1] = low if total[1] is None else total[1] if low is None else min(low, total[1])
                total[2] += children
                total[3] += leaves
                total[4] += saved
                sample[parent] = row

    def grow(batches):
        held: list[dict] = []
        part, before, out = None, None, []
        names = ["node", "depth", "parent", "low", "n_convs", "n_children", "n_leaves", "saved"]
        for batch in batches:
            kind = batch.schema.field("low").type
            kinds = [pa.string(), pa.int64(), pa.string(), kind, *[pa.int64()] * 4]
            for row in batch.to_pylist():
                here = (row["entry"], row["key"])
                if held and (row["part"] != part or row["entry"] != held[0]["entry"] or len(held) >= TREE_KEYS):
                    emit(held, before, here if row["part"] == part else edges[part][1], out)
                    before, held = (held[-1]["entry"], held[-1]["key"]), []
                if row["part"] != part:
                    part = row["part"]
                    before = edges[part][0]
                held.append(row)
            if len(out) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                out = []
        if held:
            emit(held, before, edges[part][1], out)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return grow


def trie_nodes(keys: DataFrame) -> DataFrame:
    """The nodes of the prefix tree over all conversations of :func:`conversation_keys`.

    Returns per node: ``node`` (its name), ``depth`` in turns, ``parent`` (null for the root),
    ``conv_id`` (the smallest id of its conversations), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, itself included) and ``saved_bytes``
    (UTF-8 bytes of text that its subtree holds once instead of once per conversation).
    No conversations give no nodes.
    """
    kind = dict(keys.dtypes)["conv"]
    deepest = keys.agg(F.max("level")).first()[0]
    below, found = None, []
    for level in range(deepest if deepest is not None else -1, -1, -1):
        strings = keys.where(F.col("level") == level).groupBy("entry", "key").agg(
            F.first("exit").alias("exit"), F.first("bytes").alias("bytes"), F.count("*").alias("n"), F.min("conv").alias("low"))
        if below is None:
            strings = strings.withColumns({c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")})
        else:
            strings = strings.join(below, "exit", "left").fillna(0, ["children", "leaves", "saved"])
        ordered = materialize(strings.orderBy("entry", "key").withColumn("part", F.spark_partition_id()))
        # Two strings per sorted part: its size is bounded by the number of parts.
        ends = ordered.groupBy("part").agg(F.min(F.struct("entry", "key")).alias("a"), F.max(F.struct("entry", "key")).alias("b")).orderBy("part").collect()
        pairs = [(r["part"], *((x["entry"], bytes(x["key"])) for x in (r["a"], r["b"]))) for r in ends]
        edges = {p: (pairs[i - 1][2] if i else None, pairs[i + 1][1] if i + 1 < len(pairs) else None) for i, (p, _, _) in enumerate(pairs)}
        grown = materialize(ordered.repartition("part").sortWithinPartitions("part", "entry", "key").mapInArrow(_grow_trees(edges, level), _NODES.format(kind=kind)))
        found.append(grown.where("depth >= 0"))
        below = grown.where("depth < 0").groupBy(F.col("node").alias("exit")).agg(
            F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
    if not found:
        return keys.sparkSession.createDataFrame([], f"node string, depth bigint, parent string, conv_id {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, parent_conv_id {kind}")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    nodes = materialize(every.groupBy("node", "depth", "parent").agg(
        F.min("low").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")), F.sum("saved").alias("saved_bytes")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return join_spread(nodes, parents, ["parent"], "left")


def ending_digests(keys: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    The ids are sorted and joined to long pieces by all tasks. Only the digest itself, which
    has to read a list from its beginning, takes the pieces of a node one after another.
    """
    end = F.when(F.octet_length("key") == WIDTH * SPAN, F.col("exit")).otherwise(_node_of(F.col("entry"), F.col("key")))
    ids = keys.where("last").select(end.alias("node"), "conv").orderBy("node", "conv").select("node", F.col("conv").cast("string").alias("conv"), F.spark_partition_id().alias("part"))

    def write(batches):
        piece = 0
        for batch in batches:
            for i in range(0, len(batch), PIECE):
                nodes, convs = (batch[c].slice(i, PIECE) for c in ("node", "conv"))
                names = np.asarray(nodes.to_numpy(zero_copy_only=False))
                cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
                convs = [c or "" for c in convs.to_pylist()]
                texts = [",".join(convs[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(cuts[:-1])), batch["part"].take(pa.array([i] * len(texts))), pa.array(range(piece, piece + len(texts)), pa.int64()), pa.array(texts)],
                    names=["node", "part", "piece", "ids"])
                piece += len(texts)

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    pieces = ids.mapInArrow(write, "node string, part int, piece bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "part", "piece").mapInArrow(digest, "node string, ends_sha256 string")
