"""The tree of shared beginnings against a plain count over all beginnings; the chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazeline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_nodes(rows: list[tuple]) -> Counter:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members = defaultdict(list)
    for c, seq in whole.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    children, leaves, saved, out = defaultdict(list), {}, {}, Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        own = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        saved[p] = sum(saved[q] for q in children[p]) + (len(members[p]) - 1) * own
        ends = ",".join(map(str, sorted(c for c in members[p] if whole[c] == p)))
        parent = min(members[p[:-1]]) if p else None
        out[min(members[p]), len(p), parent, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()] += 1
        if p:
            children[p[:-1]].append(p)
    return out


def made_up_turns(n: int, ids: range) -> list[tuple]:
    rng = random.Random(n)
    says = ["hello", "how are you", "fine thanks", "", None, "tell me more please", "ü b\x1cc"]
    rows = []
    for c in rng.sample(ids, n):
        for t in range(rng.choice([1, 2, 3, 3, 6])):
            rows.append((c, t if t else None, rng.choice(["user", None]), rng.choices(says, weights=[20, 3, 3, 1, 1, 2, 1])[0]))
    return rows


@pytest.mark.parametrize("shard_turns", [1 << 17, 60, 1])
def test_nodes_equal_a_plain_count(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PART_CONVERSATIONS", 100)
    rows = made_up_turns(400, range(-50, 1_000_000)) + [(2_000_000 + i, 0, "user", "the same question") for i in range(300)]
    rows += [(3_000_000, i, "user", f"long talk {i}") for i in range(700)] + [(3_000_001, i, "user", f"long talk {i}") for i in range(650)]
    rows += [(None, 0, "user", "belongs to nothing")]
    got = prefix_trie.conversation_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert Counter(map(tuple, got.collect())) == plain_nodes(rows)


def test_conversations_without_turns_and_no_conversations(spark):
    schema = "conv_id long, turns array<struct<turn:bigint,words:bigint>>"
    got = prefix_trie.prefix_nodes(spark.createDataFrame([(4, []), (3, None)], schema)).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).collect() == []


def test_double_array_finds_every_child():
    rng = np.random.default_rng(2)
    length = rng.integers(0, 9, 500)
    codes = rng.zipf(1.4, length.sum()) % 300
    first = np.cumsum(length) - length
    trie, ids = prefix_trie.pack(codes, first, length)
    reached = {}
    for a, n in zip(first, length):
        node = np.zeros(1, np.int64)
        for d in range(n):
            node = trie.step(node, ids[codes[a + d]])
            assert reached.setdefault(int(node[0]), tuple(codes[a : a + d + 1])) == tuple(codes[a : a + d + 1])
    assert len(reached) == len(set(reached.values())) == (trie.check >= 0).sum() - 1
