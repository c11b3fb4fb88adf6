"""Log probabilities of texts from a small causal self-attention model.

Texts are sequences of subword ids between two end tokens.  Attention over the
ids before a token predicts the token's class; counts of the whole training
corpus say which token of the class follows the previous one.  The attention is
trained on all texts: every task trains a copy of the model on its own rows, in
windows without overlap, and the copies are averaged.  For scoring, texts are cut
into overlapping windows, in which only the second half is scored, so each token
is scored once and sees at least ``HALF`` tokens before it, where there are so many.

For comparison, ``word_scores`` has the probability by smoothed word counts.
"""

from __future__ import annotations

import os
import uuid
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from shoplake.llm.batches import add_columns, parts
from shoplake.llm.language_id import in_fold
from shoplake.llm.shingles import word_hashes
from shoplake.session import materialize

#: Subwords whose followers are counted one by one; the rest share the short id 0.
#: Attention has an embedding for every subword.
KNOWN = 1024
CLASSES = 32
#: Groups of short ids that are told apart two places before a token.
GROUPS = 64
WIDTH = 16
#: Tokens that a window scores, and tokens before them that it also sees.
HALF = 16
#: What the general frequencies weigh against those after one token, in tokens.
PRIOR = 8
#: Tables that training changes, and rows of them that are averaged together.
TRAINED = ("embedding", "out")
ROWS_TOGETHER = 128
#: Windows that each training step looks at.
STEP_WINDOWS = 64
#: Words that are counted without a shuffle, and words that one task counts.
FREQUENT = 4096
WORDS_PER_TASK = 1 << 20
#: The pieces of a text that subwords never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class AttentionModel:
    """``short`` maps subword ids to short ids.  The id after the last subword,
    and the short id ``KNOWN``, stand for no token."""

    end: int
    short: np.ndarray
    rare: np.ndarray  # log probability of each subword given its short id
    class_of: np.ndarray
    follows: np.ndarray  # log probability of a short id given its class and the one before
    direct: np.ndarray  # log probability of classes after the last two ids, see ``after``
    embedding: np.ndarray  # query, key and value of each subword, side by side
    place: np.ndarray
    out: np.ndarray

    def attend(self, ids: np.ndarray, first: int = HALF) -> tuple[np.ndarray, ...]:
        """Embeddings, attention, its sum and the log probabilities of all classes
        after each id from place ``first`` of its window (windows x 2 HALF ids)."""
        *inner, logits = self.weigh(ids, first)
        return *inner, logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))

    def weigh(self, ids: np.ndarray, first: int = HALF) -> tuple[np.ndarray, ...]:
        """The same, but probabilities still have to be divided by their sum."""
        found = self.embedding.take(ids, axis=0)
        query, key, value = (found[:, :, at : at + WIDTH] for at in range(0, 3 * WIDTH, WIDTH))
        scores = query[:, first:] @ key.transpose(0, 2, 1)
        scores += self.place[first:]
        absent = ids == len(self.short) - 1
        if absent.any():
            scores += np.where(absent, np.float32(-1e9), np.float32(0))[:, None, :]
        np.minimum(scores, np.float32(60), out=scores)
        weights = np.exp(scores, out=scores)
        weights /= weights @ np.ones((2 * HALF, 1), dtype=weights.dtype) + np.float32(1e-30)
        context = weights @ value
        logits = (context.reshape(-1, WIDTH) @ self.out).reshape(*context.shape[:2], CLASSES)
        last = self.short[ids]
        before = np.concatenate([last[:, :1], last[:, :-1]], axis=1)
        logits += self.direct.take(after(before, last, self.short[self.end])[:, first:], axis=0)
        np.minimum(logits, np.float32(60), out=logits)
        return found, weights, context, logits

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text, given as subword ids."""
        ids, targets, owners = windows(texts, self.end)
        total = np.zeros(len(texts))
        for at in range(0, len(ids), 128):  # what fits the processor's cache
            raw, owner = targets[at : at + 128], owners[at : at + 128]
            seen = ids[at : at + 128]
            seen = np.where(seen < 0, len(self.short) - 1, seen)
            used = raw >= 0
            found = self.short[np.maximum(raw, 0)]
            logits = self.weigh(seen)[-1]
            chosen = np.take_along_axis(logits, self.class_of[found][:, :, None], axis=2)[:, :, 0]
            chosen -= np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, dtype=logits.dtype))
            chance = chosen + self.follows[np.minimum(self.short[seen[:, HALF:]], KNOWN - 1), found] + self.rare[raw]
            total += np.bincount(owner, weights=np.where(used, chance, 0).sum(axis=1, dtype=np.float64), minlength=len(texts))
        return total / np.log(10)


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (-1: none), targets for their second half, and the text of each window."""
    blocks = np.array([-(-(len(t) + 1) // HALF) for t in texts], dtype=np.int64)
    firsts = np.cumsum(blocks + 1) - blocks  # a block without tokens stands before each text
    size = int((blocks + 1).sum()) * HALF
    inputs, targets = np.full(size, -1, dtype=np.int64), np.full(size, -1, dtype=np.int64)
    for text, first in zip(texts, firsts * HALF):
        inputs[first], inputs[first + 1 : first + 1 + len(text)] = end, text
        targets[first : first + len(text)], targets[first + len(text)] = text, end
    inputs, targets = inputs.reshape(-1, HALF), targets.reshape(-1, HALF)
    scored = np.ones(len(inputs), dtype=bool)
    scored[firsts - 1] = False
    at = np.flatnonzero(scored)
    return np.concatenate([inputs[at - 1], inputs[at]], axis=1), targets[at], np.repeat(np.arange(len(texts)), blocks)


def after(before: np.ndarray, last: np.ndarray, end: int) -> np.ndarray:
    """A number for the last two short ids.  Of the one before the last only its
    group counts, and nothing if it belongs to another text."""
    return last * GROUPS + np.where(last == end, 0, before % GROUPS)


def training_windows(texts: list[np.ndarray], end: int, none: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, with an end before, between and after them, as windows
    of 2 HALF ids and their next ids (-1: none)."""
    row = np.concatenate([[end], *(x for text in texts for x in (text, [end]))]).astype(np.int64)
    size = 2 * HALF * -(-(len(row) - 1) // (2 * HALF))
    inputs, targets = np.full(size, none), np.full(size, -1)
    inputs[: len(row) - 1], targets[: len(row) - 1] = row[:-1], row[1:]
    return inputs.reshape(-1, 2 * HALF), targets.reshape(-1, 2 * HALF)


def id_lists(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x.values if x.is_valid else [], dtype=np.int64) for x in column]


def token_counts(tokens: DataFrame, size: int, end: int, number: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` occurs.  ``number`` turns a row of
    texts, with an end before, between and after them, into a number for each id
    but the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in (part for whole in batches for part in parts(whole, "token_ids")):
            lists = batch.column("token_ids").fill_null([])
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            values = np.concatenate([[end], np.insert(values, ends, end)])
            found += np.bincount(number(values), minlength=size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["token", "n"])

    counted = tokens.select("token_ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = np.zeros(size, dtype=np.int64)
    rows = counted.toPandas()  # at most ``size``
    found[rows.token.to_numpy(dtype=np.int64)] = rows.n.to_numpy(dtype=np.int64)
    return found


def similar_classes(pairs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Groups ids that stand after similar ones, by k-means."""
    points = np.sqrt(pairs.T / np.maximum(pairs.sum(axis=0), 1)[:, None])
    centres = points[rng.choice(len(points), CLASSES, replace=False)]
    for _ in range(15):
        group = np.argmax(points @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
        for c in np.unique(group):
            centres[c] = points[group == c].mean(axis=0)
    return group


def train(tokens: DataFrame, vocabulary: int, end: int, rate: float = 0.1) -> AttentionModel:
    """A model of the subword ids in ``token_ids``.  Counts and attention cover
    all rows."""
    rng = np.random.default_rng(5)
    single = token_counts(tokens, vocabulary, end, lambda row: row[1:]).astype(float)
    short = np.zeros(vocabulary, dtype=np.int64)
    short[np.argsort(-single, kind="stable")[: KNOWN - 1]] = np.arange(1, KNOWN)
    smoothed = single + 0.1
    rare = np.log(smoothed / np.bincount(short, weights=smoothed, minlength=KNOWN)[short]).astype(np.float32)
    pairs = token_counts(tokens, KNOWN * KNOWN, end, lambda row: short[row[:-1]] * KNOWN + short[row[1:]])
    pairs = pairs.reshape(KNOWN, KNOWN).astype(float)
    class_of = similar_classes(pairs, rng)

    alone = pairs.sum(axis=0) + 0.1
    member = np.zeros((KNOWN, CLASSES))
    member[np.arange(KNOWN), class_of] = 1
    within = alone / (alone @ member)[class_of]
    by_class = pairs @ member
    follows = np.log((pairs + PRIOR * within) / (by_class[:, class_of] + PRIOR))
    overall = alone @ member + 1e-3
    after_one = (by_class + PRIOR * overall / overall.sum()) / (by_class.sum(axis=1, keepdims=True) + PRIOR)

    def classes_after_two(row: np.ndarray) -> np.ndarray:
        row = short[row]
        return after(np.append(row[:1], row[:-2]), row[:-1], short[end]) * CLASSES + class_of[row[1:]]

    triples = token_counts(tokens, KNOWN * GROUPS * CLASSES, end, classes_after_two).reshape(-1, CLASSES)
    direct = triples + PRIOR * np.repeat(after_one, GROUPS, axis=0)
    direct = np.log(direct / direct.sum(axis=1, keepdims=True))

    embedding = rng.normal(0, 0.3, (vocabulary + 1, 3 * WIDTH)).astype(np.float32)  # one more for no token
    model = AttentionModel(
        end, np.append(short, KNOWN), rare, class_of, follows.astype(np.float32),
        np.concatenate([direct, direct[:GROUPS]]).astype(np.float32), embedding,
        np.where(np.tri(2 * HALF, dtype=bool), 0, -1e9).astype(np.float32), np.zeros((WIDTH, CLASSES), dtype=np.float32))
    train_attention(tokens, model, rate)
    return model


def train_attention(tokens: DataFrame, model: AttentionModel, rate: float = 0.1) -> int:
    """Trains the tables of ``model`` on all rows, once, and returns the number
    of subwords and ends that it learned from.

    Each row of a table becomes the mean of what the tasks make of it, weighted
    by how often they changed it."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = replace(start, **{name: getattr(start, name).copy() for name in TRAINED})
        squares = {name: np.full_like(getattr(own, name), 1e-6) for name in TRAINED}
        steps = {name: np.zeros(len(squares[name]), dtype=np.float32) for name in TRAINED}
        rng, count = np.random.default_rng(7), 0
        for batch in (part for whole in batches for part in parts(whole, "token_ids")):
            ids, targets = training_windows(id_lists(batch.column("token_ids")), own.end, len(own.short) - 1)
            used, classes = targets >= 0, own.class_of[own.short[np.maximum(targets, 0)]]
            count += int(used.sum())
            order = rng.permutation(len(ids))
            for at in range(0, len(order), STEP_WINDOWS):
                chosen = order[at : at + STEP_WINDOWS]
                for name, (rows, slope) in gradients(own, ids[chosen], classes[chosen], used[chosen]).items():
                    total = squares[name][rows] + slope**2
                    squares[name][rows] = total
                    getattr(own, name)[rows] -= np.float32(rate) * slope / np.sqrt(total)
                    steps[name][rows] += 1
        for name in TRAINED:
            table = getattr(own, name)
            places = [at for at in range(0, len(table), ROWS_TOGETHER) if steps[name][at : at + ROWS_TOGETHER].any()]
            cut = lambda x: pa.array([x[at : at + ROWS_TOGETHER].tobytes() for at in places], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(places), pa.string()), pa.array(places, pa.int64()), pa.array([count] * len(places), pa.int64()),
                 cut(steps[name]), cut(table)], names=["name", "at", "n", "steps", "found"])

    def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], list] = {}  # at most the size of the model
        for batch in batches:
            for name, at, n, steps, found in batch.itertuples(index=False):
                weights = np.frombuffer(steps, dtype=np.float32).astype(float)
                values = np.frombuffer(found, dtype=np.float32).reshape(len(weights), -1) * weights[:, None]
                own = sums.setdefault((name, at), [0, 0.0, 0.0])
                own[0], own[1], own[2] = own[0] + n, own[1] + weights, own[2] + values
        for (name, at), (n, weights, values) in sums.items():
            found = values / np.maximum(weights, 1)[:, None]
            yield pd.DataFrame({"name": [name], "at": at, "n": n, "steps": [weights.astype(np.float32).tobytes()],
                                "found": [found.astype(np.float32).tobytes()]})

    columns = "name string, at long, n long, steps binary, found binary"
    trained = tokens.select("token_ids").mapInArrow(run, columns).repartition("name", "at").mapInPandas(mean, columns)
    count = 0
    for r in trained.collect():  # the size of the model
        table, changed = getattr(model, r.name), np.frombuffer(r.steps, dtype=np.float32) > 0
        rows = r["at"] + np.flatnonzero(changed)
        table[rows] = np.frombuffer(r.found, dtype=np.float32).reshape(len(changed), -1)[changed]
        count = max(count, r.n)  # every task changes ``out``
    return count


def gradients(
    model: AttentionModel, ids: np.ndarray, classes: np.ndarray, used: np.ndarray
) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Of the mean loss over the targets that are ``used``: the rows of each table
    that matter, and their slopes."""
    found, weights, context, slope = model.weigh(ids, 0)
    np.exp(slope, out=slope)
    flat = slope.reshape(-1, CLASSES)
    scale = (used.reshape(-1, 1) / max(1, used.sum())).astype(slope.dtype)
    flat *= scale / (flat @ np.ones((CLASSES, 1), dtype=slope.dtype))
    flat[np.arange(len(flat)), classes.ravel()] -= scale[:, 0]
    of_context = (flat @ model.out.T).reshape(context.shape)
    query, key, value = (slice(at, at + WIDTH) for at in range(0, 3 * WIDTH, WIDTH))
    of_scores = of_context @ found[:, :, value].transpose(0, 2, 1)
    of_scores -= (of_context * context) @ np.ones((WIDTH, 1), dtype=slope.dtype)
    of_scores *= weights
    own = np.empty_like(found)
    own[:, :, query] = of_scores @ found[:, :, key]
    own[:, :, key] = of_scores.transpose(0, 2, 1) @ found[:, :, query]
    own[:, :, value] = weights.transpose(0, 2, 1) @ of_context

    order = np.argsort(ids.ravel(), kind="stable")
    at = ids.ravel()[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return {"embedding": (at[starts], np.add.reduceat(own.reshape(-1, 3 * WIDTH)[order], starts, axis=0)),
            "out": (slice(None), context.reshape(-1, WIDTH).T @ flat)}


def text_scores(tokens: DataFrame, model: AttentionModel) -> DataFrame:
    """``tokens`` with ``score``, the log10 probability of ``token_ids`` and of
    the end after them.  Null counts as no tokens."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)  # KNOWN squared and the vocabulary

    def make():
        return lambda column: [pa.array(shared.value.score(id_lists(column)), pa.float64())]

    return add_columns(tokens, "token_ids", [StructField("score", DoubleType())], make)


def word_scores(docs: DataFrame) -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` of
    the texts in ``docs`` (row, trains, text) by word counts.

    Tokens are the words and an end.  Counts come from rows with ``trains``, and
    0.1 is added to each.  Rows that share ``row`` must be copies."""
    spark = docs.sparkSession
    hashed = lambda batches: (
        (part, *word_hashes(part.column("text"))) for whole in batches for part in parts(whole, "text"))
    owner = lambda bounds: np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    packed = lambda x: pa.array([v.tobytes() for v in x], pa.binary())
    joined = lambda column, kind: np.frombuffer(b"".join(column), dtype=kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in hashed(batches):
            found, n = np.unique(words, return_counts=True)
            top = np.argsort(-n, kind="stable")[:FREQUENT]
            yield pa.RecordBatch.from_arrays([pa.array(found[top].view(np.int64)), pa.array(n[top])], names=["word", "n"])

    # Any choice of frequent words gives the same scores; these spare most of the shuffle.
    some = docs.where(F.rand(1) < 2000 / F.lit(max(2000, docs.count()))).select("text").mapInArrow(count, "word long, n long")
    top = some.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r.word for r in top], dtype=np.int64).view(np.uint64))

    def is_frequent(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(frequent, words)
        at[at == len(frequent)] = 0
        return at, (frequent[at] == words) if len(frequent) else np.zeros(len(words), dtype=bool)

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(frequent) + 2, dtype=np.int64)  # then all words, and texts
        for part, words, _ in hashed(batches):
            at, there = is_frequent(words)
            found[:-2] += np.bincount(at[there], minlength=len(frequent))
            found[-2:] += len(words), len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["at", "n"])

    sums = docs.where("trains").select("text").mapInArrow(count_frequent, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(frequent) + 2, dtype=np.int64)
    for r in sums.collect():
        counts[r["at"]] = r.n
    n_words, n_texts = int(counts[-2]), int(counts[-1])
    counts = counts[:-2]
    tasks = 1 + n_words // WORDS_PER_TASK

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts its rows, with word counts and sums over the
        frequent words (task -1), and the other words by task.  The place of a
        word's text in the block is doubled, plus one if the text trains."""
        for part, words, bounds in hashed(batches):
            rows, own = part.column("row").to_numpy(zero_copy_only=False), owner(bounds)
            at, there = is_frequent(words)
            known = np.bincount(own[there], weights=counts[at[there]] > 0, minlength=len(rows))
            logs = np.bincount(own[there], weights=np.log10(counts[at[there]] + 0.1), minlength=len(rows))
            trains = part.column("trains").to_numpy(zero_copy_only=False).astype(bool)
            words, own = words[~there], own[~there]
            task = ((words >> np.uint64(20)) % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            held, firsts = np.unique(task[order], return_index=True)
            places = (2 * own + trains[own]).astype(np.int32)[order]
            block = uuid.uuid4().bytes
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * (1 + len(held)), pa.binary()), pa.array([-1, *held], pa.int64()),
                packed([np.concatenate([rows, np.diff(bounds)]), *np.split(words[order], firsts[1:])][: 1 + len(held)]),
                packed([np.concatenate([known, logs]), *np.split(places, firsts[1:])][: 1 + len(held)]),
            ], names=["block", "task", "words", "places"])

    blocks = docs.select("row", "trains", "text").mapInArrow(refer, "block binary, task long, words binary, places binary")
    blocks = materialize(blocks, "words")

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        """Sums over the words of a task: one row for each block, and one without
        a block that has the distinct training words."""
        places = joined(group["places"], np.int32)
        found, at = np.unique(joined(group["words"], np.uint64), return_inverse=True)
        n = np.bincount(at[places % 2 == 1], minlength=len(found))
        sums, start, n_of = [], 0, n[at]
        for size in group["places"].map(len) // 4:
            own, each = places[start : start + size] // 2, n_of[start : start + size]
            texts, own = np.unique(own, return_inverse=True)
            sums.append((texts.astype(np.int32).tobytes(), np.concatenate(
                [np.bincount(own, weights=each > 0), np.bincount(own, weights=np.log10(each + 0.1))]).tobytes()))
            start += size
        return pd.DataFrame({
            "block": [*group["block"], None], "distinct": [0] * len(group) + [int((n > 0).sum())],
            "texts": [*(t for t, _ in sums), None], "sums": [*(v for _, v in sums), None]})

    columns = "block binary, distinct long, texts binary, sums binary"
    others = materialize(blocks.where("task >= 0").groupBy("task").applyInPandas(look_up, columns), "sums")
    distinct = int(others.agg(F.sum("distinct")).first()[0] or 0) + int((counts > 0).sum()) + (n_texts > 0)
    total = n_words + n_texts

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        """The texts of a block, with the sums of all tasks."""
        first = group["rows"].notna()
        rows, sizes = np.split(joined(group["rows"][first], np.int64), 2)
        known, logs = np.split(joined(group["sums"][first], np.float64).copy(), 2)
        for texts, sums in zip(group["texts"][~first], group["sums"][~first]):
            texts, (more_known, more_logs) = np.frombuffer(texts, np.int32), np.split(np.frombuffer(sums), 2)
            known[texts] += more_known  # a text is there once
            logs[texts] += more_logs
        return pd.DataFrame({"row": rows, "words": sizes, "known": known.round().astype(np.int64), "logs": logs})

    none = F.lit(None).cast("binary")
    both = others.where("block is not null").select("block", none.alias("rows"), "texts", "sums").unionByName(
        blocks.where("task < 0").select("block", F.col("words").alias("rows"), none.alias("texts"), F.col("places").alias("sums")))
    sums = both.groupBy("block").applyInPandas(add_up, "row long, words long, known long, logs double").dropDuplicates(["row"])
    n_tokens = F.col("words") + 1
    end_log = float(np.log10(n_texts + 0.1))
    return sums.select(
        "row", n_tokens.alias("n_tokens"), (F.col("known") + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + end_log - n_tokens * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"))


def plain_words(text: str) -> str:
    """The words of a text, A-Z as a-z, with single spaces between them."""
    return b" ".join(text.encode().lower().split()).decode()  # bytes: ASCII letters and white space only


def read_ranks(path: str | None = None) -> bytes:
    """A file of subwords and their ranks: ``path``, or ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def subwords(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a file of ranks, built once in each Python process."""
    known = {b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=known, special_tokens={})


def with_subwords(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the subwords of the plain words of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB: one vocabulary

    def make():
        encode = subwords(shared.value).encode_ordinary
        return lambda texts: [pa.array([encode(plain_words(t or "")) for t in texts.to_pylist()], pa.list_(pa.int32()))]

    return add_columns(docs, "text", [StructField("token_ids", ArrayType(IntegerType()))], make)


def score_documents(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Log10 probability of every document by the attention model and by word
    counts.  Both see a text as its words, A-Z as a-z.  A tenth of the documents,
    ``held_out``, took no part in training.  ``ranks`` is the path of a file of
    subwords."""
    known = read_ranks(ranks)
    end = subwords(known).n_vocab  # the first free id
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("held_out", in_fold("doc_id", 10, 0))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text")).withColumn("trains", ~F.col("held_out"))
    tokens = materialize(with_subwords(docs, known).drop("text"), "tokens")
    model = train(tokens.where("trains"), end + 1, end)
    scored = text_scores(tokens, model).select("row", "doc_id", "held_out", "score")
    return scored.join(word_scores(docs), "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
