"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import ngram_join
from shoplake.llm.shingles import shingle_sets


def expected(rows, words, percent):
    """Groups by comparing every pair of rows."""
    sets = []
    for _, text in rows:
        found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets.append(grams)
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min(r[0] for r, y in zip(rows, label) if y == x) for x in set(label)}
    return sorted((r[0], len(s), smallest[x]) for r, s, x in zip(rows, sets, label))


def made_up_texts(rng, groups, passage):
    """Invented texts: edited copies of some, and a passage that many share."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([1, 3, 6, 12, 40, 120, 300]))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join((passage if rng.random() < 0.3 else []) + copy))
    return texts


@pytest.mark.parametrize("block", [1000, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 50 * block)
    monkeypatch.setattr(ngram_join, "SHARED", 5)
    rng = random.Random(11)
    texts = made_up_texts(rng, 60, [f"p{i}" for i in range(30)])
    odd = ["", " \t ", None, "One two", "one  TWO", "one two three", "x " * 5000, "x " * 4000, "é é", " "]
    rows = list(enumerate(texts + odd)) + [(3, texts[3]), (4, texts[9])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in ngram_join.near_duplicates(df, 4, 85).collect())
    assert got == expected(rows, 4, 85)


def test_similar_sets_share_a_segment():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 5, 6, 7, 8, 13, 20, 33, 57, 100, 257]:
        for _ in range(6):
            grams = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            other = grams
            for _ in range(size):
                changed = np.union1d(rng.permutation(other)[rng.integers(0, 2) :], rng.integers(0, 1 << 63, rng.integers(0, 2), dtype=np.uint64))
                same = len(np.intersect1d(grams, changed))
                if 100 * same < 80 * (len(grams) + len(changed) - same):
                    break
                other = changed
            shared = np.intersect1d(ngram_join.segment_hashes(grams, 80), ngram_join.segment_hashes(other, 80))
            assert len(shared), (size, len(other))


def test_odd_keys_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "A b\nc"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.near_duplicates(df).collect()), key=str) == [
        (7, 1, 7), (None, 0, None), (None, 1, 7)]
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0
    assert [len(s) for s in shingle_sets(pa.array(["a b c d e", None, "a a a a a a"]), 3)] == [3, 0, 1]
