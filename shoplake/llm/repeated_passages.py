"""Passages that repeat within or across documents, by sparse suffix arrays.

Of every ``WINDOW`` neighbouring places in a text, only the one whose next
``STEM`` words have the smallest hash starts a suffix.  Equal passages choose
equal places, so any passage of ``STEM + WINDOW - 1`` words or more has one.
Suffixes that begin alike are sorted by the words after and, again, by the words
before; neighbours are compared and their match extended both ways.  Where too
many for one task begin alike, all tasks sort them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import parts
from shoplake.llm.shingles import rolled_hashes, word_hashes
from shoplake.session import materialize

STEM = 32
WINDOW = 19
#: Words before and after the start of a suffix that are compared; more after it
#: for longer passages.
BEFORE, AFTER = 32, 64
#: Suffixes that one task groups, and those with the same stem that one task sorts.
SUFFIXES_PER_TASK = 1 << 18
TOGETHER = 4096


def suffix_starts(stems: np.ndarray) -> np.ndarray:
    """Places with the smallest hash in some window; all in one if there are fewer."""
    if not len(stems):
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(stems, min(WINDOW, len(stems)))
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


def shared_words(side: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the rows ``one`` and ``other`` of ``side`` share from the start."""
    differ = (side[one] != side[other]) | (side[one] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), side.shape[1])


def matches(group: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that each suffix shares before and after its start with a
    neighbour of its ``group``, for the neighbour with the longest match.

    Rows hold the hashes of the words nearest to the start first; 0: none."""
    left, right = np.zeros(len(after), dtype=np.int64), np.zeros(len(after), dtype=np.int64)
    for first, second in ((after, before), (before, after)):
        keys = np.ascontiguousarray(np.concatenate([group.reshape(-1, 1).view(np.uint32), first, second], axis=1))
        order = np.argsort(keys.view(f"S{4 * keys.shape[1]}").ravel(), kind="stable")
        together = group[order[:-1]] == group[order[1:]]
        one, other = order[:-1][together], order[1:][together]
        common = [shared_words(side, one, other) for side in (before, after)]
        for own in (one, other):
            longer = common[0] + common[1] > left[own] + right[own]
            left[own[longer]], right[own[longer]] = common[0][longer], common[1][longer]
    return left, right


def neighbour_spans(suffixes: DataFrame, least: int) -> DataFrame:
    """``doc``, ``copy``, ``later``, ``start`` and ``end`` of the passages that
    neighbours share in the order of all ``suffixes``.

    Ranges of the order are searched in parallel.  Their first and last suffixes
    (with a ``slot``) are then compared with those of the next range."""
    columns = ["doc", "copy", "at", "stem", "before", "after"]
    names = ["later", "start", "end", "slot", *columns]
    kinds = [pa.bool_(), pa.int64(), pa.int64(), pa.int64(), *[pa.int64()] * 4, pa.binary(), pa.binary()]
    schema = "later boolean, start long, end long, slot long, doc long, copy long, at long, stem long, before binary, after binary"

    def filled(n: int, **values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values[c], k) if c in values else pa.nulls(n, k) for c, k in zip(names, kinds)], names=names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, held, count = 2 * TaskContext.get().partitionId(), None, 0
        edge = lambda row, slot: filled(1, slot=[slot], **row.to_pydict())
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                yield edge(batch.slice(0, 1), slot)
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held, count = batch.slice(batch.num_rows - 1), count + batch.num_rows
            doc, copy, at, stem = (rows[c].to_numpy() for c in columns[:4])
            sides = [np.frombuffer(b"".join(rows[c].to_pylist()), dtype=np.uint32).reshape(len(rows), -1) for c in columns[4:]]
            one = np.flatnonzero((stem[1:] == stem[:-1]) & ((doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (at[1:] != at[:-1])))
            left, right = (shared_words(side, one, one + 1) for side in sides)
            long = left + right >= least
            one, left, right = one[long], left[long], right[long]
            other = one + 1
            after = (doc[other] > doc[one]) | (doc[other] == doc[one]) & (
                (copy[other] > copy[one]) | (copy[other] == copy[one]) & (at[other] > at[one]))
            for own, later in ((one, ~after), (other, after)):
                yield filled(len(own), doc=doc[own], copy=copy[own], later=later, start=at[own] - left, end=at[own] + right)
        if count > 1:
            yield edge(held, slot + 1)

    found = []
    for sides in (["after", "before"], ["before", "after"]):
        order = ["stem", *sides, "doc", "copy", "at"]
        ranges = suffixes.select(columns).repartitionByRange(*order).sortWithinPartitions(*order)
        spans = materialize(ranges.mapInArrow(compared, schema), "spans")
        edges = spans.where("slot is not null").repartition(1).sortWithinPartitions("slot").select(columns)
        found += [x.where("slot is null").select("doc", "copy", "later", "start", "end") for x in (spans, edges.mapInArrow(compared, schema))]
    return reduce(DataFrame.unionByName, found)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def repeated_suffixes(docs: DataFrame, tasks: int) -> DataFrame:
    """``doc``, ``at``, ``stem``, ``n`` (suffixes with this stem) and ``later``
    (not the first of them) where another suffix has the same stem."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text")):
            words, bounds = word_hashes(batch.column("text"))
            rolled = rolled_hashes(words, STEM)
            starts = [suffix_starts(rolled[a : max(a, b - STEM + 1)]) for a, b in zip(bounds[:-1], bounds[1:])]
            at = np.concatenate(starts)
            sizes = [len(s) for s in starts]
            stems = rolled[at + np.repeat(bounds[:-1], sizes)]
            doc = np.repeat(batch.column("doc").to_numpy(zero_copy_only=False), sizes)
            task = (stems % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            cuts = np.flatnonzero(np.diff(task[order], prepend=-1))
            packed = [pa.array([x.tobytes() for x in np.split(v[order], cuts[1:])] if len(cuts) else [], pa.binary()) for v in (stems, doc, at)]
            yield pa.RecordBatch.from_arrays([pa.array(task[order][cuts]), *packed], names=["task", "stems", "docs", "places"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        stems, doc, at = (np.frombuffer(b"".join(rows[c]), dtype=np.int64) for c in ("stems", "docs", "places"))
        order = np.lexsort((at, doc, stems))
        stems, doc, at = stems[order], doc[order], at[order]
        starts = np.flatnonzero(np.concatenate([[True], stems[1:] != stems[:-1]]))
        sizes = np.diff(np.append(starts, len(stems)))
        later = np.ones(len(stems), dtype=bool)
        later[starts] = False
        n = np.repeat(sizes, sizes)
        found = pd.DataFrame({"doc": doc, "at": at, "stem": stems, "n": n, "later": later})
        return found[n > 1]

    blocks = docs.mapInArrow(chosen, "task long, stems binary, docs binary, places binary")
    return blocks.groupBy("task").applyInPandas(shared, "doc long, at long, stem long, n long, later boolean")


def repeated_passages(df: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``repeated`` and ``later`` of each document.

    ``repeated`` has the spans (start, end) of words that belong to a passage of
    at least ``least`` words which occurs elsewhere, in this document or another.
    ``later`` has those that aren't the first occurrence, by key and place: they
    can go without losing text.  Words stand between ASCII white space, A-Z count
    as a-z.  Null texts have no words.  Rows with the same key are one document
    if their texts are equal; null keys come last.

    A passage of ``least + WINDOW - 1`` words is always found; a shorter one may be
    missed where other occurrences share more on one side of a suffix's start."""
    last, reach = (1 << 63) - 1, max(AFTER, least)
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("doc"), F.col(text).alias("text"))
    docs = docs.withColumn("copy", F.xxhash64("text"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc", "copy", n_words.alias("n_words")), "sizes")
    total = sizes.agg(F.sum("n_words")).first()[0] or 0
    tasks = 1 + 2 * total // (WINDOW + 1) // SUFFIXES_PER_TASK
    found = materialize(repeated_suffixes(docs.select("doc", "text"), tasks), "suffixes")

    def with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, "text")):
            words, bounds = word_hashes(batch.column("text"))
            rolled, words = rolled_hashes(words, STEM), (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            rows = []
            docs_, copies = batch.column("doc").to_pylist(), batch.column("copy").to_pylist()
            for doc, copy, wanted, a, b in zip(docs_, copies, batch.column("places").to_pylist(), bounds[:-1], bounds[1:]):
                own = np.concatenate([np.zeros(BEFORE, np.uint32), words[a:b], np.zeros(reach, np.uint32)])
                for p in wanted:
                    at = p["at"]
                    if a + at + STEM <= b and rolled[a + at].view(np.int64) == p["stem"]:  # else of another row with this key
                        rows.append((doc, copy, at, p["stem"], p["n"], p["later"],
                                     own[at : at + BEFORE][::-1].tobytes(), own[at + BEFORE : at + BEFORE + reach].tobytes()))
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["doc", "copy", "at", "stem", "n", "later", "before", "after"]

    def suffixes(found: DataFrame) -> DataFrame:
        places = found.distinct().groupBy("doc").agg(F.collect_list(F.struct("at", "stem", "n", "later")).alias("places"))
        return docs.join(places, "doc").mapInArrow(
            with_words, "doc long, copy long, at long, stem long, n long, later boolean, before binary, after binary")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["stem", "doc", "copy", "at"])
        sides = [np.frombuffer(b"".join(rows[c]), dtype=np.uint32).reshape(len(rows), -1) for c in ("before", "after")]
        left, right = matches(rows.group.to_numpy(), *sides)
        at = rows["at"].to_numpy()
        return rows[["doc", "copy", "later"]].assign(start=at - left, end=at + right)[left + right >= least]

    few = suffixes(found.where(F.col("n") <= TOGETHER)).withColumn("group", F.xxhash64("stem"))
    task = F.pmod("group", F.lit(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    spans = few.withColumn("task", task).groupBy("task").applyInPandas(
        compared, "doc long, copy long, later boolean, start long, end long")
    many = found.where(F.col("n") > TOGETHER)
    if not many.isEmpty():
        spans = spans.unionByName(neighbour_spans(materialize(suffixes(many), "frequent"), least))
    union = F.udf(lambda found: merged([(s["start"], s["end"]) for s in found]), "array<struct<start:long,end:long>>")
    span = F.struct("start", "end")
    by_doc = spans.groupBy("doc", "copy").agg(
        union(F.collect_set(span)).alias("repeated"), union(F.collect_set(F.when(F.col("later"), span))).alias("later"))
    none = F.array().cast("array<struct<start:long,end:long>>")
    keyed = [sizes["doc"] == by_doc["doc"], sizes["copy"] == by_doc["copy"]]
    return sizes.join(by_doc, keyed, "left").select(
        F.when(sizes["doc"] != last, sizes["doc"]).alias("doc_id"), "n_words",
        F.coalesce("repeated", none).alias("repeated"), F.coalesce("later", none).alias("later"))


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of at least 50 words that occur more than once in all documents."""
    return repeated_passages(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
