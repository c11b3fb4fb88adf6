"""The attention model: gradients, windows and probabilities; word counts against a plain count."""

import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoplake.llm import language_model as lm


def small_model(rng):
    n = lm.KNOWN
    class_of = np.arange(n) % lm.CLASSES
    within = rng.random((n, n))
    for c in range(lm.CLASSES):
        within[:, class_of == c] /= within[:, class_of == c].sum(axis=1, keepdims=True)
    tables = rng.normal(0, 0.5, ((n + 1) * lm.GROUPS, lm.CLASSES)), rng.normal(0, 0.5, (n + 1, 3 * lm.WIDTH))
    return lm.AttentionModel(
        0, np.arange(n + 1), np.zeros(n), class_of, np.log(within), *tables,
        np.where(np.tri(2 * lm.HALF, dtype=bool), 0, -1e9), rng.normal(0, 0.5, (lm.WIDTH, lm.CLASSES)))


def plain_score(model, text):
    """The log10 probability of one text, token by token."""
    row, total = [model.end, *text, model.end], 0.0
    for i in range(1, len(row)):
        first = max(0, ((i - 1) // lm.HALF - 1) * lm.HALF)  # where the window of this token begins
        seen = model.embedding[row[first:i]]
        query, keys, values = seen[-1, : lm.WIDTH], seen[:, lm.WIDTH : 2 * lm.WIDTH], seen[:, 2 * lm.WIDTH :]
        weights = np.exp([query @ key for key in keys])
        context = sum(w * v for w, v in zip(weights, values)) / weights.sum()
        group = model.short[row[i - 2]] % lm.GROUPS if i > 1 else 0
        chances = np.exp(context @ model.out + model.direct[model.short[row[i - 1]] * lm.GROUPS + group])
        found = model.short[row[i]]
        total += math.log(chances[model.class_of[found]] / chances.sum()) + model.follows[model.short[row[i - 1]], found]
        total += model.rare[row[i]]
    return total / math.log(10)


def test_scores_equal_those_of_single_tokens():
    rng = np.random.default_rng(4)
    model = small_model(rng)
    texts = [rng.integers(1, lm.KNOWN, n) for n in (0, 1, 15, 16, 17, 31, 32, 33, 100)]
    assert np.allclose(model.score(texts), [plain_score(model, t) for t in texts], rtol=1e-6)


def test_probabilities_of_all_next_tokens_add_up_to_one():
    model = small_model(np.random.default_rng(1))
    text = list(range(5, 45))
    before = model.score([np.array(text)])[0]
    longer = model.score([np.array([*text, t]) for t in range(lm.KNOWN)])
    end = [model.score([np.array([*text, t])])[0] for t in (3, 9)]
    assert np.allclose(end, longer[[3, 9]])  # the same in any batch
    ids, targets, owners = lm.windows([np.array(text), np.array([], dtype=int)], 0)
    assert (targets >= 0).sum() == len(text) + 2 and owners.tolist() == [0, 0, 0, 1]
    seen = np.where(ids < 0, lm.KNOWN, ids)
    assert np.allclose(np.exp(model.attend(seen)[-1]).sum(axis=2), 1, atol=1e-6)
    assert before < 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    model = small_model(rng)
    seen, targets = lm.training_windows([rng.integers(1, 30, 40), rng.integers(1, 30, 30)], 0, lm.KNOWN)
    classes, used = model.class_of[targets], targets >= 0
    assert used.sum() == 72 and seen.shape == (3, 2 * lm.HALF)

    def loss():
        found = np.take_along_axis(model.attend(seen, 0)[-1], classes[:, :, None], 2)[:, :, 0]
        return -(found * used).sum() / used.sum()

    for name, (rows, found) in lm.gradients(model, seen, classes, used).items():
        table = getattr(model, name)
        slope = np.zeros_like(table)
        slope[rows] = found
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        table[at] += 1e-5
        above = loss()
        table[at] -= 2e-5
        below = loss()
        table[at] += 1e-5
        assert slope[at] == pytest.approx((above - below) / 2e-5, rel=1e-3), name


def test_scores_of_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = pq.read_table(f"{base}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    words = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r["text"] or "")), None] for r in rows}
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in words}
    counts = Counter(w for i, found in words.items() if not held[i] for w in found)
    n, v = sum(counts.values()), len(counts)
    got = lm.score_documents(spark, base).collect()
    assert len(got) == len(rows)
    for r in got:
        own = words[r.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(expected, rel=1e-9)
    new = [r for r in got if r.held_out]
    print(sum(r.score for r in new), sum(r.base_score for r in new), np.mean([r.score > r.base_score for r in new]))
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_attention_trains_on_every_subword(spark):
    model = small_model(np.random.default_rng(3))
    for name in lm.TRAINED:
        setattr(model, name, getattr(model, name).astype(np.float32))
    before = {name: getattr(model, name).copy() for name in lm.TRAINED}
    sizes = [1 + 16 * (i % 40) for i in range(2500)]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").selectExpr("transform(sequence(1, n), i -> int(i % 300)) token_ids")
    assert lm.train_attention(rows.repartition(6), model) == sum(n + 1 for n in sizes)
    changed = (model.embedding != before["embedding"]).any(axis=1)
    assert changed[:300].all() and not changed[300:-1].any()
    assert (model.out != before["out"]).any() and all(np.isfinite(getattr(model, n)).all() for n in lm.TRAINED)


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (1, None), (2, ""), (None, "a b"), (3, "a  B\n")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = lm.score_documents(spark, str(tmp_path)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 3, 3]
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)
