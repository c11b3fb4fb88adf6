"""Near-duplicate documents: an exact similarity join on sets of word n-grams.

Two documents link if the Jaccard similarity of their sets is high enough.  The
result is the connected groups of links, so links within a group already known
to be connected needn't be listed, and no group is ever expanded into pairs.

1. Documents with equal sets become one node.
2. A set is split by hash into more segments than similar sets can differ in,
   so similar ones share a whole segment.  Nodes that share one are candidates,
   unless bitmaps of their sets show that they differ in too many n-grams.
   Connected candidates make a cluster; no link leads out of a cluster.
3. Within a cluster, each node looks for others with a T-occurrence search over
   inverted lists: a heap merges the short lists, and the documents found often
   enough there are looked up in the long lists by binary search (DivideSkip).

Clusters too large for one task are searched in blocks that share some nodes.
Nodes that are then still apart from the cluster's largest group are searched
for in all of its blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import parts
from shoplake.llm.shingles import mixed, shingle_sets
from shoplake.operators.graph import connected_components
from shoplake.session import materialize

#: Nodes that are compared at once, and their n-grams together, unless one has more.
BLOCK = 1000
BLOCK_GRAMS = 1 << 20
#: Nodes of a large cluster that all its blocks share.
SHARED = 64
#: Segment hashes that one task groups.
SEGMENTS_PER_TASK = 1 << 17
#: Bits in the bitmap of a small set.
LEAST_BITS = 512
#: Sizes of sets that are segmented alike lie within this factor.
SIZE_STEP = 1.6


def most_apart(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """In how many n-grams two similar sets with ``total`` n-grams may differ."""
    return (100 - percent) * total // (100 + percent)


def node_of(grams: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mixed(mixed(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def bitmap(grams: np.ndarray) -> bytes:
    """For each of some groups of n-grams, whether the set has an odd number of
    them.  Two bitmaps differ in no more bits than their sets in n-grams.

    There are at least as many groups as n-grams, a power of two."""
    bits = max(LEAST_BITS, 1 << int(len(grams)).bit_length())
    odd = np.bincount((grams >> np.uint64(7)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def same_length(bitmaps: list[bytes]) -> np.ndarray:
    """``bitmaps`` as rows of 64-bit words, longer ones folded to the shortest."""
    words = min(map(len, bitmaps)) // 8
    return np.array([np.bitwise_xor.reduce(np.frombuffer(b, dtype=np.uint64).reshape(-1, words), axis=0) for b in bitmaps])


def segment_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two similar sets share at least one.

    Sets of size class k meet similar larger ones in the scheme of class k, so
    each set uses its own class and, if a similar smaller set may be in it, the
    class below.  Segments without n-grams don't count; where too many lack
    them, the set is split again by another hash."""
    size, found = len(grams), []
    own = int(log(size) / log(SIZE_STEP) + 1e-9)
    for k in (own, own - 1):
        largest = SIZE_STEP ** (k + 1)
        if k < 0 or size > largest * 100 / percent + 1:
            continue
        differ = int(most_apart(int(largest + largest * 100 / percent) + 2, percent))
        segments = np.uint64(differ + 3 + differ // 8)
        for attempt in range(64):
            salt = np.uint64(k * 64 + attempt)
            segment = (mixed(grams + salt) % segments).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            starts = np.flatnonzero(np.diff(segment[order], prepend=-1))
            sums = np.add.reduceat(mixed(grams ^ np.uint64(0x5BD1E995))[order], starts)
            found.append(mixed(sums * np.uint64(3) + mixed(segment[order][starts].astype(np.uint64) * np.uint64(4096) + salt)))
            if len(starts) > differ:
                break
        else:
            raise ValueError(f"a set of {size} n-grams fills too few of {segments} segments")
    return np.concatenate(found)


def connect(count: int, near: Callable[[int, np.ndarray], np.ndarray], label: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects, without those inside a group.

    ``near(i, others)`` gives those of ``others`` that are near i; it is asked
    for items with ``asks`` about items that have another ``label``."""
    links, label = [], label.copy()
    for i in np.flatnonzero(asks):
        others = np.flatnonzero(label != label[i])
        if not len(others):
            break
        hits = near(int(i), others)
        _, first = np.unique(label[hits], return_index=True)
        for j in hits[first]:
            links.append((int(i), int(j)))
            label[label == label[j]] = label[i]
    return links


class InvertedLists:
    """The sets of a block by n-gram, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, grams))
        self.owners = owners[order]
        self.grams, self.starts = np.unique(grams[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(grams))
        ranks = np.repeat(np.arange(len(self.grams)), self.ends - self.starts)
        self.places = ranks * len(sets) + self.owners  # sorted: (n-gram, owner)

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose sets are similar to that of i."""
        size = self.sizes[i]
        ranks = np.searchsorted(self.grams, self.sets[i])
        lengths = self.ends[ranks] - self.starts[ranks]
        ranks = ranks[np.argsort(lengths, kind="stable")]
        needed = -(-self.percent * size // 100)  # any similar set has that many of these n-grams
        n_long = min(int(needed / (0.01 * log(max(lengths.max(), 2)) + 1)), int(needed) - 1)
        short, long = ranks[: size - n_long], ranks[size - n_long :]
        wanted = np.zeros(len(self.sets), dtype=bool)
        wanted[others] = True
        lists = [self.owners[self.starts[r] : self.ends[r]] for r in short]
        merged = heapq.merge(*(x[wanted[x]].tolist() for x in lists))
        often = [(doc, n) for doc, n in ((d, sum(1 for _ in run)) for d, run in groupby(merged)) if n >= needed - n_long]
        if not often:
            return others[:0]
        docs, shared = np.array(often).T
        for part in np.array_split(long, 1 + len(long) * len(docs) // BLOCK_GRAMS):
            probes = part[:, None] * len(self.sets) + docs[None, :]
            at = np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)
            shared = shared + (self.places[at] == probes).sum(axis=0)
        return docs[100 * shared >= self.percent * (size + self.sizes[docs] - shared)]


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc``, ``node`` (null for an empty set), ``size`` and ``bits`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text")):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([bitmap(s) for s in sets], pa.binary()),
            ], names=["doc", "node", "size", "bits"])

    return docs.mapInArrow(run, "doc long, node long, size long, bits binary")


def candidate_groups(docs: DataFrame, words: int, percent: int, tasks: int) -> DataFrame:
    """Groups of nodes that share a segment: ``members`` (a hash of who is in
    the group), ``n`` and ``node``.  Equal groups appear once."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys = np.concatenate([k for k, _ in held])
            nodes = np.repeat(np.array([n for _, n in held], dtype=np.int64), [len(k) for k, _ in held])
            task = keys % np.uint64(tasks)
            order = np.argsort(task, kind="stable")
            task, keys, nodes = task[order], keys[order], nodes[order]
            starts = np.flatnonzero(np.diff(task.astype(np.int64), prepend=-1))
            cut = lambda x: [part.tobytes() for part in np.split(x, starts[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(task[starts].astype(np.int64)), pa.array(cut(keys)), pa.array(cut(nodes))],
                names=["task", "keys", "nodes"],
            )

        held, count, seen = [], 0, set()
        for batch in (part for whole in batches for part in parts(whole, "text")):
            for grams in shingle_sets(batch.column("text"), words):
                if len(grams) and (node := node_of(grams)) not in seen:
                    seen.add(node)
                    held.append((segment_hashes(grams, percent), node))
                    count += len(held[-1][0])
            if count > 1 << 20:
                yield packed()
                held, count, seen = [], 0, set()
        if held:
            yield packed()

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64)
        nodes = np.frombuffer(b"".join(rows["nodes"]), dtype=np.int64)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])  # copies in several batches
        keys, nodes = keys[new], nodes[new]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
        sizes = np.diff(np.append(starts, len(keys)))
        members = np.add.reduceat(mixed(nodes.view(np.uint64)), starts)
        once = np.zeros(len(starts), dtype=bool)
        once[np.unique(members, return_index=True)[1]] = True
        chosen = np.repeat(once & (sizes > 1), sizes)
        return pd.DataFrame({
            "members": np.repeat(members, sizes)[chosen].view(np.int64), "n": np.repeat(sizes, sizes)[chosen],
            "node": nodes[chosen]})

    blocks = docs.select("text").mapInArrow(hashed, "task long, keys binary, nodes binary")
    return blocks.groupBy("task").applyInPandas(grouped, "members long, n long, node long").distinct()


def candidate_links(groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst`` that connect all nodes of a group which may be similar.

    Many different texts may have a common phrase.  A group of more than ``BLOCK``
    nodes is split by size, since similar sets lie in the same size class or in
    neighbouring ones, and further into blocks of which any two meet once."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows["class"] = np.floor(np.log(rows["size"]) / log(100 / percent))
        for _, group in rows.groupby("members"):
            for c in group["class"].unique():
                near_size = group[(group["class"] == c) | (group["class"] == c + 1)]
                count, own, sizes = len(near_size), near_size.node.to_numpy(), near_size["size"].to_numpy()
                if count < 2:
                    continue
                bits = same_length(near_size.bits.tolist())

                def near(i: int, others: np.ndarray, bits=bits, sizes=sizes) -> np.ndarray:
                    differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
                    return others[differ <= most_apart(sizes[others] + sizes[i], percent)]

                found += [(own[i], own[j]) for i, j in connect(count, near, np.arange(count), np.ones(count, dtype=bool))]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    sized = groups.join(nodes, "node")
    classes = F.floor(F.log("size") / log(100 / percent))
    large = sized.where(F.col("n") > BLOCK).withColumn("class", F.explode(F.array(classes, classes - 1)))
    counts = large.groupBy("members", "class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    slot = F.pmod(F.xxhash64("node"), "blocks")
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64(
        "members", "class", F.least(slot, other), F.greatest(slot, other)))
    large = large.join(counts, ["members", "class"]).withColumn("members", F.explode(pair))
    columns = ["members", "node", "size", "bits"]
    task = F.pmod(F.col("members"), F.lit(4 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    blocks = sized.where(F.col("n") <= BLOCK).select(columns).unionByName(large.select(columns))
    return blocks.withColumn("task", task).groupBy("task").applyInPandas(compared, "src long, dst long").distinct()


def search(members: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst`` that connect the similar nodes of each ``block``.

    Small blocks are searched together, as many as have ``BLOCK_GRAMS`` n-grams.

    ``members``: block, node, label (equal for nodes known to be connected),
    asks (whether to search for it) and grams (its set)."""

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("block"):
            group = group.sort_values("asks", ascending=False).drop_duplicates("node")
            lists = InvertedLists([np.frombuffer(x, dtype=np.uint64) for x in group.grams], percent)
            label, own = np.unique(group.label, return_inverse=True)[1], group.node.to_numpy()
            found += [(own[i], own[j]) for i, j in connect(len(group), lists.similar, label, group.asks.to_numpy())]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    grams = members.agg(F.sum(F.octet_length("grams"))).first()[0] or 0
    task = F.pmod(F.xxhash64("block"), F.lit(1 + grams // (8 * BLOCK_GRAMS)))
    return members.withColumn("task", task).groupBy("task").applyInPandas(searched, "src long, dst long")


def cluster_sets(docs: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    """``clusters`` (doc, node and more) with the set of each node as ``grams``."""
    names = [c for c in clusters.columns if c != "doc"]
    texts = clusters.join(docs, "doc").select(*names, "text")
    schema = ", ".join(f"{n} {t}" for n, t in clusters.dtypes if n != "doc") + ", grams binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text")):
            sets = shingle_sets(batch.column("text"), words)
            # Rows that share an id may differ in their text.
            right = [len(s) > 0 and node_of(s) == n for s, n in zip(sets, batch.column("node").to_pylist())]
            columns = [*batch.columns[:-1], pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "grams"]).filter(pa.array(right, pa.bool_()))

    return texts.mapInArrow(run, schema)


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``df``.

    A text's set holds its distinct sequences of ``words`` words between ASCII
    white space, A-Z as a-z; a shorter text is one sequence.  Rows link if their
    sets have a Jaccard similarity of at least ``percent`` / 100, and
    ``component_id`` is the smallest key among all that links connect.  A text
    that is null or has no words links with nothing.  Rows with a null key take
    part like others and come last in that order."""
    last = (1 << 63) - 1
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("doc"), F.col(text).alias("text"))
    sets = materialize(document_sets(docs, words), "sets")
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    total = sets.agg(F.sum("size")).first()[0] or 0
    groups = materialize(candidate_groups(docs, words, percent, 1 + total // (3 * SEGMENTS_PER_TASK)), "candidates")
    clusters = connected_components(candidate_links(groups, nodes.select("node", "size", "bits"), percent))

    placed = nodes.select("node", "doc", "size").join(clusters, "node")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_GRAMS))
    sizes = placed.groupBy("component").agg(F.count("*").alias("count"), needed.alias("blocks"))
    placed = placed.join(sizes, "component").drop("size")
    members = materialize(cluster_sets(docs, placed, words).withColumn("label", F.col("node")), "clusters")
    slot = F.pmod(F.xxhash64("node"), F.col("blocks"))
    all_slots = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.xxhash64("component", "slot").alias("block")
    shared = F.least(F.lit(SHARED), F.ceil(F.col("count") / F.col("blocks")))  # a block at most doubles
    is_shared = F.pmod(F.xxhash64("node", F.lit(1)), "count") < shared
    columns = [block, "node", "label", "asks", "grams"]
    first = members.withColumn("asks", F.lit(True)).withColumn(
        "slot", F.explode(F.when((F.col("blocks") > 1) & is_shared, all_slots).otherwise(F.array(slot))))
    links = materialize(search(first.select(*columns), percent), "links")

    large = members.where("blocks > 1")
    if large.limit(1).count():
        known = connected_components(links).withColumnRenamed("component", "found")
        large = large.join(known, "node", "left").withColumn("label", F.coalesce("found", "node")).drop("found")
        counts = large.groupBy("component", "label").agg(F.count("*").alias("n"))
        main = counts.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
        large = large.join(main, "component").withColumn("asks", F.col("label") != F.col("main"))
        again = large.withColumn("slot", F.explode(F.when(F.col("asks"), all_slots).otherwise(F.array(slot))))
        links = links.unionByName(materialize(search(again.select(*columns), percent), "links"))

    grouped = connected_components(links)
    firsts = grouped.join(nodes.select("node", "doc"), "node")
    smallest = firsts.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = nodes.select("node", F.col("doc").alias("own")).join(
        grouped.join(smallest, "component").select("node", "smallest"), "node", "left")
    found = sets.select("doc", "node", "size").join(named, "node", "left")
    real = lambda c: F.when(c != last, c)
    return found.select(
        real(F.col("doc")).alias("doc_id"), F.col("size").alias("n_shingles"),
        real(F.coalesce("smallest", "own", "doc")).alias("component_id"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: sequences of four words and
    a similarity of at least 0.85."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), 4, 85)
