"""The trie of conversations against one built from plain dictionaries."""

import hashlib
import random
import re

import numpy as np
import pytest

from shoplake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """Expected rows from {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n: sum(1 for c in members if len(c) == len(n) + 1 and c[: len(n)] == n) for n in below}
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
            sum(n == 0 for n in children.values()), sum((len(members[n]) - 1) * words(n) for n in below),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 12, 1 << 18])
def test_shared_beginnings_and_copies(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    # Made-up turns.  Most conversations begin alike, and many are copies.
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("assistant", ""), ("", "x\ty z")]
    made = {i: [turns[0]] * rng.randint(0, 2) + rng.choices(turns, k=rng.randint(0, 4)) for i in range(120)}
    made |= {i: made[7] for i in range(200, 240)} | {300: rng.choices(turns, k=60), 301: []}
    rows = [(c, n, *t) for c, ts in made.items() for n, t in enumerate(ts)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=str) == plain(made)


def test_copies_that_fill_several_batches(spark):
    made = {i: [("user", "a b")] for i in range(9)}
    rows = [(c, n, *t) for c, ts in made.items() for n, t in enumerate(ts)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)
    try:
        got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got), key=str) == plain(made)


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(1, 0, "user", "hi", 5), (1, None, None, None, 5), (2, None, "", "", 5), (2, 4, "user", "hi", 5),
            (2, 4, "user", "hi", 5), (None, 0, "user", "lost", 5)]
    df = spark.createDataFrame(rows, SCHEMA + ", depth long")
    expected = plain({1: [("", ""), ("user", "hi")], 2: [("", ""), ("user", "hi"), ("user", "hi")]})
    assert sorted(map(tuple, prefix_trie.conversation_trie(df).collect()), key=str) == expected
    assert prefix_trie.conversation_trie(df.limit(0)).count() == 0


def test_double_array_keeps_children_apart():
    rng, trie = np.random.default_rng(1), prefix_trie.DoubleArray()
    level, expected = np.zeros(1, dtype=np.int64), {}
    for _ in range(6):
        codes = [np.sort(rng.choice(500, size=rng.integers(1, 6), replace=False)) for _ in level]
        parents = np.repeat(level, [len(c) for c in codes])
        level = trie.add_level(parents, np.concatenate(codes))
        expected |= {(int(p), int(c)): int(s) for p, c, s in zip(parents, np.concatenate(codes), level)}
    assert len(set(expected.values())) == len(expected)
    for (parent, code), slot in expected.items():
        assert trie.base[parent] + code == slot and trie.check[slot] == parent
