"""A trie of conversations: which beginnings they share, and what a cache of
shared beginnings would save.

Conversations with the same turns become one path.  Paths are sorted, so that
those with a common beginning lie together, and cut into shards of bounded size.
Each shard packs its paths into a double array: the child of slot s for turn t
is slot BASE[s] + t if CHECK of that slot is s.  Turns are numbered densely
within a shard, siblings mostly side by side, which keeps the arrays short.
Walking all paths through the arrays, turn by turn, gives the nodes.

Only nodes on the first or the last path of a shard can also be in another one.
There are few of them, mostly near the root; their parts are merged over all
shards, and what lies below them is summed along these paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.mixing import word_count
from shoplake.session import materialize

#: Turns in a shard, unless a single path has more.
SHARD_TURNS = 1 << 18
#: Free slots that are tried for a node's children before they go to the end.
TRIES = 64
NO_IDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """Slot 0 is the root.  A free slot has a CHECK of -1."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0
        self.first, self.end = 1, 1  # no free slot before, none taken from here on

    def reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        found, at = [], self.first
        while count > 0:
            self.reserve(at + count + 256)
            slots = at + np.flatnonzero(self.check[at : at + count + 256] < 0)[:count]
            found.append(slots)
            at += count + 256
            count -= len(slots)
        slots = np.concatenate(found)
        self.first = int(slots[0])
        return slots

    def place(self, codes: np.ndarray) -> int:
        """A base that sends all ``codes`` to free slots."""
        offsets = codes - codes.min()
        starts = np.append(self.free(max(1, TRIES // len(codes))), max(self.end, self.first))
        self.reserve(int(starts[-1] + offsets.max()) + 1)
        fits = (self.check[starts[:, None] + offsets] < 0).all(axis=1)
        return int(starts[np.argmax(fits)] - codes.min())  # the last start always fits

    def add_level(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Slots of new nodes, those with the same parent side by side."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        ends = np.append(starts[1:], len(parents))
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            base = self.base[parents[start]] = self.place(codes[start:end])
            self.check[base + codes[start:end]] = parents[start]
            self.end = max(self.end, int(base + codes[start:end].max()) + 1)
        single = starts[ends - starts == 1]
        if len(single):  # any free slot will do
            slots = self.free(len(single))
            self.base[parents[single]] = slots - codes[single]
            self.check[slots] = parents[single]
            self.end = max(self.end, int(slots[-1]) + 1)
        return self.base[parents] + codes


def dense_ids(turns: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Numbers for distinct turns, by the depth at which they first occur."""
    order = np.argsort(depths, kind="stable")
    pairs = np.ascontiguousarray(turns[order]).view([("a", np.int64), ("b", np.int64)])[:, 0]
    _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
    number = np.empty(len(first), dtype=np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    ids = np.empty(len(turns), dtype=np.int64)
    ids[order] = number[which]
    return ids


NODE = pa.schema([
    ("shard", pa.int64()), ("side", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("conv", pa.int64()), ("parent_conv", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved", pa.int64()), ("words", pa.int64()), ("ends", pa.string()),
])
NODE_DDL = ("shard long, side int, depth long, key binary, parent_key binary, conv long, parent_conv long, n_convs long,"
            " n_children long, n_leaves long, saved long, words long, ends string")


def shard_nodes(shard: int, paths: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted ``paths``.

    Inner nodes are complete, but if their parent is on the first or last path
    (``side`` 0 or 1), its id is left open.  Nodes on these two paths have a
    ``key`` and only what this shard adds to them, without what is below other
    such nodes; a node on both has its numbers on side 0."""
    flat = lambda name: np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in paths.column(name).chunks])
    turns, words = flat("path").astype(np.int64).reshape(-1, 2), flat("words").astype(np.int64)
    copies, first_conv = paths.column("n").to_numpy(), paths.column("conv").to_numpy()
    lengths = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in paths.column("words").chunks]).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    codes = dense_ids(turns, np.arange(len(turns)) - np.repeat(starts, lengths))

    trie, at, sides = DoubleArray(), np.zeros(len(lengths), dtype=np.int64), ([0], [0])
    levels = [(np.zeros(1, dtype=np.int64), copies.sum(keepdims=True), first_conv.min(keepdims=True), np.zeros(1, dtype=np.int64))]
    going = np.flatnonzero(lengths > 0)
    while len(going):
        place, parents = starts[going] + len(levels) - 1, at[going]
        turn = codes[place]
        new = np.flatnonzero(np.diff(parents, prepend=-1).astype(bool) | np.diff(turn, prepend=-1).astype(bool))
        slots = trie.add_level(parents[new], turn[new])
        at[going] = trie.base[parents] + turn
        levels.append((slots, np.add.reduceat(copies[going], new), np.minimum.reduceat(first_conv[going], new), words[place[new]]))
        for side, path in zip(sides, (0, len(lengths) - 1)):
            if lengths[path] >= len(levels) - 1:
                side.append(int(at[path]))
        going = going[lengths[going] >= len(levels)]

    size = len(trie.check)
    on_side = np.full(size, -1, dtype=np.int32)
    on_side[sides[1]], on_side[sides[0]] = 1, 0
    members, conv, n_words, children, leaves, saved = np.zeros((6, size), dtype=np.int64)
    for slots, n, firsts, w in levels:
        members[slots], conv[slots], n_words[slots] = n, firsts, w
    for slots, *_ in reversed(levels):
        inner = slots[on_side[slots] < 0]
        leaves[inner] += children[inner] == 0
        saved[inner] += (members[inner] - 1) * n_words[inner]
        for total, part in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(total, trie.check[inner], part)
    ends = dict(zip(at.tolist(), paths.column("ends").to_pylist()))

    def rows(slots: np.ndarray, depths: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
        columns = {"conv": conv, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved": saved, "words": n_words}
        found = {name: pa.array(values[slots]) for name, values in columns.items()}
        found |= {"shard": pa.array(np.full(len(slots), shard)), "depth": pa.array(depths), "ends": pa.array(
            [ends.get(s) for s in slots.tolist()], pa.string()), **more}
        nulls = lambda field: pa.nulls(len(slots), field.type)
        return pa.RecordBatch.from_arrays([found.get(f.name, nulls(f)) for f in NODE], schema=NODE)

    slots = np.concatenate([level[0] for level in levels])
    depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    slots, depths = slots[on_side[slots] < 0], depths[on_side[slots] < 0]
    parents = trie.check[slots]
    open_ = on_side[parents] >= 0
    yield rows(slots, depths, side=pa.array(on_side[parents], mask=~open_), parent_conv=pa.array(conv[parents], mask=open_))

    for side, path in ((0, 0), (1, len(lengths) - 1)):
        beginning, keys = hashlib.blake2b(digest_size=16), []
        for turn in [b"", *(t.tobytes() for t in turns[starts[path] : starts[path] + lengths[path]])]:
            beginning.update(turn)
            keys.append(beginning.copy().digest())
        slots = np.array(sides[side])
        if side == 1:  # side 0 has told of the nodes on both
            for values in (members, children, leaves, saved):
                values[sides[0]] = 0
            ends = {s: e for s, e in ends.items() if s not in set(sides[0])}
        yield rows(slots, np.arange(len(slots)), side=pa.array(np.full(len(slots), side, dtype=np.int32)),
                   key=pa.array(keys, pa.binary()), parent_key=pa.array([None, *keys[:-1]], pa.binary()))


def distinct_paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns: ``path`` (two hashes a turn), ``words`` of
    its turns, ``n`` conversations, the smallest id ``conv`` and ``ends``, a
    digest of all ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), word_count(text).cast("long").alias("words"))
    found = turns.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        found = ids.where("conv is not null").distinct().join(found, "conv", "left")
    each = F.coalesce("turns", F.array().cast(found.schema["turns"].dataType))
    path = F.flatten(F.transform(each, lambda t: F.array(t["a"], t["b"])))
    found = found.select("conv", path.alias("path"), F.transform(each, lambda t: t["words"]).alias("words"))
    found = materialize(found.withColumns({"a": F.xxhash64("path"), "b": F.xxhash64(F.lit(1), "path")}), "paths")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of equal (a, b), however long it is."""
        names = ["a", "b", "conv", "n", "ends"]
        current, sha = None, hashlib.sha256()
        for batch in batches:
            a, b, convs = (batch.column(name).to_numpy() for name in ("a", "b", "conv"))
            cuts = np.flatnonzero(np.diff(a).astype(bool) | np.diff(b).astype(bool)) + 1
            done = []
            for start, end in zip([0, *cuts], [*cuts, len(a)]):
                if current is None or current[:2] != [a[start], b[start]]:
                    if current is not None:
                        done.append([*current, sha.hexdigest()])
                    current, sha = [a[start], b[start], convs[start], 0], hashlib.sha256()
                sha.update((("," if current[3] else "") + ",".join(map(str, convs[start:end].tolist()))).encode())
                current[3] += end - start
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current, sha.hexdigest())], names=names)

    # Ids of a hot path pass through one task in order, but are never held together.
    in_order = found.select("a", "b", "conv").repartition("a", "b").sortWithinPartitions("a", "b", "conv")
    groups = in_order.mapInArrow(digested, "a long, b long, conv long, n long, ends string")
    return found.join(groups.drop("a", "b"), "conv").select("path", "words", "n", "conv", "ends")


def conversation_trie(
    df: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each node: each distinct sequence of first turns.

    Turns of a conversation follow ``turn``, null first; those with equal
    numbers follow in an order that only their role and text decide.  Two turns
    are equal if role and text are; null counts as empty.  Repeated rows are
    repeated turns.  Rows without a conversation id belong to none.  ``ids`` may
    name all conversations (a column like ``conv``), also those without turns,
    which end at the root.  Without conversations there are no nodes.

    * ``conv_id``: the smallest id of a conversation that begins so; with ``depth``,
      the number of turns, it names the node.  ``parent_conv_id``: that of the
      node one turn up, null for the root;
    * ``n_convs``: conversations that begin so; ``n_children``: nodes one turn
      down; ``n_leaves``: childless nodes from here down, itself included;
    * ``saved_tokens``: words that needn't be read again if every node from here
      down is read once: (n_convs - 1) times the words of its last turn;
    * ``ends_sha256``: digest of the ids of conversations that end here, in
      ascending order, joined by commas."""
    turns = df.select(*(F.col(c).alias(n) for c, n in ((conv, "conv"), (turn, "turn"), (role, "role"), (text, "text"))))
    paths = materialize(distinct_paths(turns, None if ids is None else ids.select(F.col(conv).alias("conv"))), "distinct-paths")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            start = 0
            while start < len(lengths):
                before = int(lengths[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(lengths, before + SHARD_TURNS - count, side="right")))
                held.append(batch.slice(start, end - start))
                count += int(lengths[end - 1]) - before
                start = end
                if count >= SHARD_TURNS:
                    yield from shard_nodes(shard, pa.Table.from_batches(held))
                    held, count, shard = [], 0, shard + 1
        if held:
            yield from shard_nodes(shard, pa.Table.from_batches(held))

    nodes = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(packed, NODE_DDL)
    nodes = materialize(nodes, "nodes")

    border = nodes.where("key is not null")
    merged = border.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv").alias("conv"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner_children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved").alias("saved"), F.first("words").alias("words"), F.max("ends").alias("ends"),
        F.min(F.struct("shard", "side")).alias("owner"))
    below = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = materialize(merged.join(below, "key", "left").withColumn("n_children", F.col("inner_children") + F.coalesce("more", F.lit(0))), "border")

    # Each node counts on one path, and there for itself and all nodes above it.
    on_path = border.select("key", "shard", "side", "depth").join(merged.drop("depth"), "key")
    owned = F.struct("shard", "side") == F.col("owner")
    upwards = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    own_leaves = F.col("leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    own_saved = F.col("saved") + (F.col("n_convs") - 1) * F.col("words")
    summed = on_path.select("key", *(
        F.sum(F.when(owned, own).otherwise(0)).over(upwards).alias(name)
        for name, own in (("n_leaves", own_leaves), ("saved_tokens", own_saved))))
    totals = summed.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    up = merged.select(F.col("key").alias("parent_key"), F.col("conv").alias("parent_conv_id"))
    upper = merged.join(totals, "key").join(up, "parent_key", "left")

    at_border = on_path.select("shard", "side", (F.col("depth") + 1).alias("depth"), F.col("conv").alias("found"))
    inner = nodes.where("key is null").join(at_border, ["shard", "side", "depth"], "left")
    inner = inner.withColumns({"parent_conv_id": F.coalesce("parent_conv", "found"), "saved_tokens": F.col("saved")})
    columns = [F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256")]
    return inner.select(columns).unionByName(upper.select(columns))
