"""Repeated passages against a search for equal windows of words."""

import random
from collections import defaultdict

from shoplake.llm import repeated_passages as rp


def test_spans_cover_repeated_windows_and_nothing_else(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    passages = [[word() for _ in range(n)] for n in (49, 51, 70, 200)]
    texts = []
    for i in range(80):  # invented texts that share some passages
        found = [word() for _ in range(rng.randint(0, 60))]
        for passage in rng.sample(passages, rng.randint(0, 2)):
            found += passage + [word() for _ in range(rng.randint(0, 60))]
        texts.append(found)
    texts += [texts[3], [], ["x"] * 120, passages[3] * 2]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, None), (3, " ".join(texts[3]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in rp.repeated_passages(df).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_words == 0

    places = defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            places[tuple(text[at : at + 50])].append((i, at))
    expected = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                expected[i] |= set(range(at, at + 50))
    for i, text in enumerate(texts):
        words = {w for s in got[i].repeated for w in range(s.start, s.end)}
        assert got[i].n_words == len(text)
        assert words == expected[i], i
        assert {w for s in got[i].later for w in range(s.start, s.end)} <= words
    kept = [i for i, t in enumerate(texts) if expected[i] and not got[i].later]
    assert kept and min(i for i in expected if expected[i]) in kept


def test_passages_around_a_frequent_core_are_found(spark, monkeypatch):
    monkeypatch.setattr(rp, "TOGETHER", 20)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    core = [word() for _ in range(49)]
    texts = []
    for _ in range(150):  # invented texts in pairs that share 10 words before and after the core
        before, after = [word() for _ in range(10)], [word() for _ in range(10)]
        texts += [[word() for _ in range(30)] + before + core + after + [word() for _ in range(30)] for _ in range(2)]
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in rp.repeated_passages(df).collect()}
    pairs = defaultdict(list)
    for i, text in enumerate(texts):
        pairs[text[30]].append(i)
        assert [tuple(s) for s in got[i].repeated] == [(30, 99)], i
    assert all([bool(got[i].later) for i in pair] == [False, True] for pair in pairs.values())


def test_long_least_passages_are_found(spark):
    shared = " ".join(f"w{i}" for i in range(150))
    df = spark.createDataFrame([(1, f"a {shared} b"), (2, f"c {shared} d")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.repeated] for r in rp.repeated_passages(df, 120).collect()}
    assert got == {1: [(1, 151)], 2: [(1, 151)]}


def test_empty_table(spark):
    assert rp.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
