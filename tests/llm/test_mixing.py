"""Source mixing: targets, rounding that keeps sums, odd rows."""

import numpy as np

from shoplake.llm import mixing


def test_targets_stop_at_the_limit_and_the_excess_is_reshared():
    targets = mixing.share_out({"a": 10, "b": 100, "c": 100, None: 0})
    assert targets["a"] == 20 and targets[None] == 0
    assert abs(sum(targets.values()) - 315) < 1e-9
    assert abs(targets["b"] - 2 * targets["c"]) < 1e-9 or targets["b"] == 200
    assert mixing.share_out({}) == {} and mixing.share_out({"a": 0}) == {"a": 0.0}


def test_rounding_keeps_the_sum_and_the_expected_parts():
    words = np.array([900.0, 300, 50, 40, 30, 8, 3, 2, 1, 1])
    runs = [mixing.round_pairs(words, np.full(10, 0.3), np.random.default_rng(i)) for i in range(4000)]
    for part in runs:
        assert sum((0 < part) & (part < 1)) <= 1
        assert abs(words @ part - 0.3 * words.sum()) < 1e-3
    assert np.abs(np.mean(runs, axis=0) - 0.3).max() < 0.04


def test_words_taken_come_near_the_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, i % 90) for i in range(4000)] + [(5, "s2", 5), (None, "s1", 4)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, size long, copies int")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 90
        assert own[0].source_size == sum(r.size for r in own)
    assert max(r.copies for r in got) <= 2 and min(r.copies for r in got) >= 0
    assert sorted(map(str, mixing.mix(docs.repartition(7)).collect())) == sorted(map(str, got))
    assert mixing.mix(docs.limit(0)).count() == 0
