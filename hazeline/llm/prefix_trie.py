"""Conversations as a tree of shared beginnings, for reusing work on common prefixes.

Each node is one distinct sequence of first turns.  Equal conversations are
collapsed before anything else, and the distinct ones are sorted, so that every
node's members are neighbours however common a beginning is.  Runs of sorted
conversations of bounded size are the shards: each packs its nodes into a
double array (the child of ``node`` by turn ``t`` is slot ``BASE[node] + t`` if
``CHECK`` there is ``node``) over turn ids that are dense within the shard, and
counts by walking all its conversations through the arrays.

Only the beginnings of a shard's first and last conversation can go on in
another shard.  Those upper nodes are merged over all shards, and their
subtrees are summed by pointer doubling; all other nodes are final.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.storage import written
from hazeline.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shard closes at so many turns.
SHARD_TURNS = 1 << 17
# Conversations per sorted partition, about.
PART_CONVERSATIONS = 200_000
# Ids that agree but for so many low bits are listed together.
_ID_BITS = 16
_ROOT = 1
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = (
    "node long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, ends_sha256 string"
)


def turn_key(role: Column, text: Column) -> Column:
    """A turn as its 64-bit hash and its number of words; null roles and texts are empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(role, text).alias("turn"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))


def gather_turns(table: DataFrame, id_col: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order (null first, ties by a hash of role and text)."""
    row = F.struct(F.col(order).alias("at"), turn_key(F.col(role), F.col(text)).alias("key"))
    turns = F.transform(F.array_sort(F.collect_list("row")), lambda r: r["key"])
    known = table.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), row.alias("row"))
    return known.groupBy("conv_id").agg(turns.alias("turns"))


class DoubleArray:
    """A trie in two arrays; slot 0 is the root."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free = self.start = 1

    def _reach(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def add_single(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Only children fill the lowest free slots."""
        slots = np.zeros(0, np.int64)
        while len(slots) < len(parents):
            self._reach(self.free + 2 * len(parents))
            slots = np.flatnonzero(self.check[self.free :] < 0)[: len(parents)] + self.free
            if len(slots) < len(parents):
                self._reach(2 * len(self.check))
        self.check[slots], self.base[parents] = parents, slots - turns
        self.free = slots[-1] + 1 if len(slots) else self.free

    def add_several(self, parent: int, turns: np.ndarray) -> None:
        """Siblings take the first place from the last one on where all of them fit."""
        ahead = turns - turns[0]
        first, tried = max(self.start, self.free), 16
        while True:
            self._reach(first + tried + int(ahead.max()) + 1)
            fits = (self.check[first + np.arange(tried)[:, None] + ahead] < 0).all(1)
            if fits.any():
                break
            first, tried = first + tried, min(2 * tried, 1024)
        self.start = first + int(fits.argmax())
        self.check[self.start + ahead], self.base[parent] = parent, self.start - turns[0]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``."""
        slots = self.base[nodes] + turns
        if (self.check[slots] != nodes).any():
            raise LookupError("a conversation left the trie")
        return slots


def pack(codes: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The trie of a shard's conversations, and the dense id of each turn code.

    ``codes`` holds the turns of all conversations; each begins at ``first``.
    Ids are given as turns are met, level by level, so siblings have near ids.
    """
    trie, ids, met = DoubleArray(2 * len(codes) + 2), np.full(codes.max(initial=-1) + 1, -1, np.int64), 0
    rows, nodes = np.arange(len(first)), np.zeros(len(first), np.int64)
    for depth in range(length.max(initial=0)):
        going = length[rows] > depth
        rows, nodes = rows[going], nodes[going]
        code = codes[first[rows] + depth]
        fresh, at = np.unique(code[ids[code] < 0], return_index=True)
        ids[fresh[np.argsort(at)]] = met + np.arange(len(fresh))
        met += len(fresh)
        pairs = np.unique(nodes * len(codes) + ids[code])
        parents, turns = np.divmod(pairs, len(codes))
        edges = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
        single = edges[:-1][np.diff(edges) == 1]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                trie.add_several(int(parents[a]), turns[a:b])
        trie.add_single(parents[single], turns[single])
        nodes = trie.step(nodes, ids[code])
    return trie, ids


def shard_nodes(keys: np.ndarray, words: np.ndarray, length: np.ndarray, n: np.ndarray, least: np.ndarray, ends: list[str]) -> pa.Table:
    """The nodes of one shard of distinct conversations in order, shared ones with what this shard knows of them."""
    first = np.cumsum(length) - length
    codes = np.unique(keys, return_inverse=True)[1]
    trie, ids = pack(codes, first, length)
    size = len(trie.check)
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    own, depth, path = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, _ROOT, np.uint64)
    levels, shared, last = [], np.zeros(size, bool), np.zeros(len(first), np.int64)
    rows, nodes = np.arange(len(first)), np.zeros(len(first), np.int64)
    for level in range(length.max(initial=0) + 1):
        if level:
            going = length[rows] >= level
            rows, parents = rows[going], nodes[going]
            turn = first[rows] + level - 1
            nodes = trie.step(parents, ids[codes[turn]])
            own[nodes], depth[nodes] = words[turn], level
            path[nodes] = mix(path[parents] * np.uint64(0x9E3779B97F4A7C15) + keys[turn].view(np.uint64))
        np.add.at(members, nodes, n[rows])
        np.minimum.at(smallest, nodes, least[rows])
        shared[nodes[(rows == 0) | (rows == len(first) - 1)]] = True
        last[rows] = nodes
        levels.append(np.unique(nodes))
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for nodes in reversed(levels[1:]):
        whole = nodes[~shared[nodes]]  # what is shared is added when all its members are known
        leaves[whole] += children[whole] == 0
        saved[whole] += (members[whole] - 1) * own[whole]
        for total, part in ((children, 1), (leaves, leaves[whole]), (saved, saved[whole])):
            np.add.at(total, trie.check[whole], part)
    at = np.concatenate(levels)
    up = trie.check[at]
    digest = np.full(size, None, object)
    digest[last] = ends
    named = path.view(np.int64)
    columns = {
        "node": pa.array(named[at], mask=~shared[at]),
        "parent": pa.array(named[up], mask=~shared[up] | (at == 0)),
        "conv_id": smallest[at], "depth": depth[at],
        "parent_conv_id": pa.array(smallest[up], mask=shared[up]),
        "n_convs": members[at], "n_children": children[at], "n_leaves": leaves[at], "saved_tokens": saved[at], "words": own[at],
        "ends_sha256": pa.array(digest[at], pa.string()),
    }
    return pa.table(columns)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted rows with equal turns as one: keys, words, count, least id, and the hash of all ids."""
    held = None
    for batch in batches:
        turns, part = batch.column("turns"), batch.select(["n", "least", "ids"]).to_pydict()
        bounds, flat = turns.offsets.to_numpy(), turns.values
        keys, words = flat.field("turn").to_numpy(), flat.field("words").to_numpy()
        for i, (n, least, ids) in enumerate(zip(part["n"], part["least"], part["ids"])):
            key = keys[bounds[i] : bounds[i + 1]]
            if held and np.array_equal(held[0], key):
                held[4].update(b"," + ids.encode())
                held = (*held[:2], held[2] + n, min(held[3], least), held[4])
                continue
            if held:
                yield held
            held = (key.copy(), words[bounds[i] : bounds[i + 1]].copy(), n, least, hashlib.sha256(ids.encode()))
    if held:
        yield held


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0

    def close() -> Iterator[pa.RecordBatch]:
        keys, words, n, least, ends = zip(*held)
        table = shard_nodes(
            np.concatenate(keys), np.concatenate(words), np.array([len(k) for k in keys]), np.array(n), np.array(least), [e.hexdigest() for e in ends]
        )
        return iter(table.to_batches(max_chunksize=10_000))

    for row in _collapsed(batches):
        held.append(row)
        turns += len(row[0]) + 1
        if turns >= SHARD_TURNS:
            yield from close()
            held, turns = [], 0
    if held:
        yield from close()


def _subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``(node, parent)`` rows summed over each node's subtree, in a logarithm of its depth rounds."""
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    rows = nodes.select("node", F.col("parent").alias("up"), *columns)
    for _ in range(int(depth).bit_length()):
        # Each row knows the sum of its next 2^k levels and its ancestor 2^k levels up.
        below = rows.where("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
        above = rows.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        rows = rows.join(below, "node", "left").join(above, "up", "left").select(
            "node", F.col("_up").alias("up"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns]
        )
        rows = written(rows, "subtree-sums")
    return rows.drop("up")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of ``conversations(conv_id, turns)``, one row each, from the empty one on.

    ``conv_id`` is the least member, ``depth`` the number of turns,
    ``parent_conv_id`` the least member of the beginning one turn shorter (null
    for the empty one), ``n_convs`` the members, ``n_children`` the beginnings
    one turn longer, ``n_leaves`` those in the subtree that nothing continues,
    ``saved_tokens`` the words that need no second reading if each turn of the
    subtree is read once, and ``ends_sha256`` the hash of the ids that end here.
    Conversations without turns belong to the empty beginning.  Ids must be
    unique; ``gather_turns`` makes such rows.  No conversations, no nodes.
    """
    spread = F.shiftright("conv_id", _ID_BITS).alias("range")
    turns = F.coalesce("turns", F.array().cast("array<struct<turn:bigint,words:bigint>>")).alias("turns")
    some = conversations.select("conv_id", turns, spread).groupBy("turns", "range").agg(F.array_sort(F.collect_list("conv_id")).alias("all"))
    some = written(some.select("turns", "range", F.size("all").alias("n"), F.get("all", F.lit(0)).alias("least"), F.array_join("all", ",").alias("ids")), "equal-conversations")
    order = F.transform("turns", lambda t: t["turn"])
    parts = 1 + some.count() // PART_CONVERSATIONS
    ranged = some.repartitionByRange(parts, order).sortWithinPartitions(order, "range").select("turns", F.col("n").cast("long").alias("n"), "least", "ids")
    nodes = written(ranged.mapInArrow(_shards, _NODE), "prefix-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where("node is not null").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"))
    more = upper.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    upper = written(upper.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))), "upper-nodes")
    whole = upper.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    whole = whole.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
    totals = ["n_leaves", "saved_tokens"]
    upper = upper.drop(*totals).join(_subtree_sums(whole, totals), "node")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    everything = nodes.where("node is null").drop("node", "words").unionByName(upper.drop("node", "words", "more"), allowMissingColumns=True)
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv_id"))
    found = everything.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent_conv_id"))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*columns)


def conversation_prefixes(table: DataFrame) -> DataFrame:
    """``prefix_nodes`` of a table of turns (conv_id, turn, role, text)."""
    return prefix_nodes(gather_turns(table))
