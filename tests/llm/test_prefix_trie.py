"""The conversation trie on small made-up conversations, against a trie built turn by turn."""

import hashlib
from collections import defaultdict

import pytest

from kestrel.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def brute_force(conversations):
    nodes, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(conv)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    rows = []
    for path, convs in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ended = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), len(children[path]),
                     sum(not children[p] for p in below),
                     sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("width", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", width)
    talk = [("user", "hello"), ("assistant", "Grüße 🎉"), ("user", ""), ("", "x" * 30_000)]
    conversations = {i: talk[:i % 5] + [("user", f"own {i % 7}")] * (i % 3) for i in range(40)}
    # One role and text must not run into each other, and long conversations must not need recursion.
    conversations |= {50: [("us", "erhello")], 51: [("user", "hello")], 52: [("user", "again")] * 3000}
    rows = [(c, i, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", 1, "x"))
    small = {c: t for c, t in conversations.items() if len(t) < 100}
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 0]], "conv_id int")

    got = prefix_trie.prefix_trie(turns.where("conv_id <> 52 OR conv_id IS NULL"), ids.where("conv_id <> 52"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(small)
    deep = prefix_trie.prefix_trie(turns, ids).where("conv_id = 52").collect()
    assert len(deep) == 3000 and {r.n_leaves for r in deep} == {1}


def test_order_of_turns_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, "system", "a"), (1, 7, "user", "c"), (1, 7, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted(r.depth for r in prefix_trie.prefix_trie(turns).collect()) == [0, 1, 2, 3, 4]
    first = spark.createDataFrame([(2, 0, "system", "a")], turns.schema)
    shared = prefix_trie.prefix_trie(turns.union(first)).where("depth = 1").collect()
    assert [(r.conv_id, r.n_convs) for r in shared] == [(1, 2)]  # the turn without a number is the first
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
