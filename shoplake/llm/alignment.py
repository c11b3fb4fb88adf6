"""Aligns the tokens that two tokenizers make of the same text.

Both libraries tell which characters a token spans.  These spans are the coarse
cuts.  Where a token ends inside a character, as with bytes that stand for
parts of one, the bytes of the tokens themselves give the exact place.  Byte
offsets at which tokens of both sides end cut a text into groups; within a
group, the tokens whose bytes overlap are linked.

The second question is which token of one vocabulary usually goes with a token
of the other.  Links are counted over all texts.  Texts are read in blocks of a
few megabytes, and only the distinct pairs of a block travel to be counted and
come back with their counts.

Words repeat, so each task remembers the alignment of those it has met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.batches import parts
from shoplake.llm.bpe import byte_letters, read_definition
from shoplake.session import materialize

#: Bytes of text in a block, unless a single text has more.
BLOCK_BYTES = 2 << 20
#: Words that a task remembers before it drops half of them, and the longest.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64
#: Words that are encoded together.
AT_ONCE = 4096
#: Marks a blank in the pieces of a sentencepiece model.
BLANK = "▁"
#: Where neither tokenizer can make a token across: a blank between two words.
between_words = re.compile(r"(?<=\S) (?=\S)").split

Alignment = tuple[int, int, int, str, bytes]
NOTHING: Alignment = (0, 0, 0, "", b"")


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte offset at which each token ends, from the spans of all tokens.

    A token without a span, or one that the next token overlaps, ends inside a
    character; there the tokens' own sizes lead to its end."""
    inside = starts == ends
    inside[:-1] |= starts[1:] < ends[:-1]
    return np.where(inside, np.cumsum(sizes), ends)


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values of ``rows``, and how many each row has."""
    counts = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    return np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=int(counts.sum())), counts


class Side:
    """Bytes of a tokenizer's tokens, and their ids as text with what may follow."""

    def __init__(self, content: dict[int, bytes], last: str):
        self.content = [content.get(i, b"") for i in range(max(content) + 1)]
        self.sizes = np.array([len(c) for c in self.content])
        self.names = np.array([[f"{i},", f"{i}{last}"] for i in range(len(self.content))], dtype=object)


class Aligner:
    """``first`` is the definition of a byte-level BPE for the tokenizers
    library, ``second`` a sentencepiece model that puts a blank before a text.
    The strings of special tokens in a text are ordinary text for both."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        letters, vocabulary = byte_letters(), json.loads(first)["model"]["vocab"]
        self.a = Side({i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}, "|")
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = Side({
            i: bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(BLANK, " ").encode()
            for i, p in enumerate(pieces)
        }, ";")
        # A piece with a blank after other characters could span two words.
        spanning = any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.split = (lambda text: [text]) if spanning else between_words
        self.known: dict[str, Alignment | None] = {}

    def align(self, texts: list[str]) -> list[Alignment | None]:
        """For each text the numbers of tokens of both sides and of groups, the
        groups as text, and the linked pairs; None if the tokens' bytes aren't
        those of the text."""
        if not texts:
            return []
        ours = self.first.encode_batch([" " + t for t in texts], add_special_tokens=False)
        theirs = [x.pieces for x in self.second.encode(texts, return_type="proto", num_threads=1)]
        a_rows, b_rows = [x.ids for x in ours], [[p.id for p in row] for row in theirs]
        wholes = [f" {t}".encode() for t in texts]
        right = [
            b"".join(map(self.a.content.__getitem__, a)) == whole == b"".join(map(self.b.content.__getitem__, b))
            for a, b, whole in zip(a_rows, b_rows, wholes)
        ]
        if not all(right):
            aligned = iter(self.align([t for t, ok in zip(texts, right) if ok]))
            return [next(aligned) if ok else None for ok in right]

        # From here on, all texts are one after the other.
        content = np.frombuffer(b"".join(wholes), dtype=np.uint8)
        place = np.append(np.flatnonzero((content & 0xC0) != 0x80), len(content))  # of each character
        text_ends = np.cumsum([len(w) for w in wholes])
        (a, n_a), (b, n_b) = flat(a_rows), flat(b_rows)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in ours)), dtype=np.int64).reshape(-1, 2).T
        spans = place[spans + np.repeat(np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]), n_a)]
        a_ends = token_ends(*spans, self.a.sizes[a])
        # These spans are in bytes, leave out the blank before the text and begin
        # where the one before ends.
        ends = np.array([p.end for row in theirs for p in row]) + np.repeat(np.append(0, text_ends[:-1]) + 1, n_b)
        b_ends = token_ends(np.append(0, ends[:-1]), ends, self.b.sizes[b])

        # Between two neighbouring ends of any side lies what two tokens share.
        ends = np.union1d(a_ends, b_ends)
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        pairs = a[of_a] << 32 | b[of_b]
        cuts = ends[(a_ends[of_a] == ends) & (b_ends[of_b] == ends)]
        group = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        is_last = lambda e: np.isin(e, cuts, assume_unique=True).astype(np.int64)
        names = np.concatenate([self.a.names[a, is_last(a_ends)], self.b.names[b, is_last(b_ends)]])
        names = names[np.argsort(group, kind="stable")].tolist()
        bounds = lambda x: np.append(0, np.searchsorted(x, text_ends, side="right")).tolist()
        n_groups, links, tokens = bounds(cuts), bounds(ends), np.append(0, np.cumsum(n_a + n_b)).tolist()
        return [
            (x, y, n_groups[i + 1] - n_groups[i], "".join(names[tokens[i] : tokens[i + 1]])[:-1], pairs[links[i] : links[i + 1]].tobytes())
            for i, (x, y) in enumerate(zip(n_a.tolist(), n_b.tolist()))
        ]

    def align_block(self, texts: list[str | None]) -> list[Alignment]:
        """The alignments of whole texts; nothing for null and empty ones, and
        for those which the tokens of a side don't give back exactly."""
        if len(self.known) > REMEMBERED:
            # Frequent words are mostly among the first that were met.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        words = [self.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for i in range(0, len(new), AT_ONCE):
            self.known.update(zip(new[i : i + AT_ONCE], self.align(new[i : i + AT_ONCE])))
        found = []
        for text, row in zip(texts, words):
            aligned = [self.known[w] for w in row]
            if None in aligned:  # the words don't tell, but the whole text does
                aligned = [self.align([text])[0] or NOTHING]
            if not aligned or aligned == [NOTHING]:
                found.append(NOTHING)
                continue
            a, b, n, groups, pairs = zip(*aligned)
            found.append((sum(a), sum(b), sum(n), ";".join(groups), b"".join(pairs)))
        for w in new:
            if len(w) > REMEMBERED_LENGTH:
                del self.known[w]
        return found


@lru_cache(maxsize=2)
def aligner(first: str, second: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python process."""
    return Aligner(first, second)


def align_tokens(
    df: DataFrame, first: str, second: bytes, key: str = "doc_id", text: str = "text",
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """For each row of ``df`` its ``doc_id`` (the column ``key``) and

    * ``n_a``, ``n_b``: tokens that the first and the second tokenizer make;
    * ``n_groups``, ``groups``: the groups, written like ``5,7|2;8|3,1`` with
      the ids of both sides in order, or what ``keep`` makes of that text;
    * ``n_links``: pairs of tokens whose bytes overlap;
    * ``count_sum``: over its links, how often the two ids are linked in all texts;
    * ``n_best``: links for which no other first id is linked more often with
      the same second id.

    A text that is null or empty, or that the tokens of a side don't give back
    exactly, has no tokens: all numbers are 0 and the groups are empty.  Repeated
    rows and rows without a key stay and count like others."""
    shared = df.sparkSession.sparkContext.broadcast((first, second))  # a few MB: two vocabularies

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*shared.value).align_block
        block = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in parts(batch, "text", BLOCK_BYTES)):
            aligned = align(part.column("text").to_pylist())
            pairs = np.frombuffer(b"".join(x[4] for x in aligned), dtype=np.int64)
            distinct, links, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            ends = np.cumsum([len(x[4]) // 8 for x in aligned])
            rest = [None] * (len(aligned) - 1)  # the first row carries the pairs of the block
            yield pa.RecordBatch.from_arrays([
                part.column("doc"),
                *(pa.array([x[i] for x in aligned], pa.int64()) for i in range(3)),
                pa.array([x[3] for x in aligned], pa.string()),
                pa.array([block] * len(aligned), pa.int64()),
                pa.array([x.astype(np.int32).tobytes() for x in np.split(links, ends[:-1])], pa.binary()),
                pa.array([distinct, *rest], pa.list_(pa.int64())),
                pa.array([counts, *rest], pa.list_(pa.int64())),
            ], names=["doc", "n_a", "n_b", "n_groups", "groups", "block", "links", "pairs", "counts"])
            block += 1

    made = df.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        run, f"doc {dict(df.dtypes)[key]}, n_a long, n_b long, n_groups long, groups string,"
        " block long, links binary, pairs array<long>, counts array<long>")
    made = materialize(made.withColumn("groups", F.when(F.col("n_a") > 0, keep(F.col("groups"))).otherwise("")), "aligned")

    zipped = F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "of")
    asked = made.where("pairs is not null").select("block", zipped).select("block", "at", "of.*")
    totals = asked.groupBy("pairs").agg(F.sum("counts").alias("total"))
    second_id = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))  # at most one row for each first id
    is_best = F.col("total") == F.max("total").over(Window.partitionBy(second_id))
    answers = asked.join(totals.withColumn("best", is_best), "pairs").select(F.col("block").alias("of"), "at", "total", "best")
    names = ["doc", "n_a", "n_b", "n_groups", "groups"]

    def summed(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        total, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        at = pairs.column("at").to_numpy()
        total[at], best[at] = pairs.column("total").to_numpy(), pairs.column("best").to_numpy()
        links = [np.frombuffer(x, dtype=np.int32) for x in rows.column("links").to_pylist()]
        return pa.table({
            **{name: rows.column(name) for name in names},
            "n_links": pa.array([len(x) for x in links], pa.int64()),
            "n_best": pa.array([int(best[x].sum()) for x in links], pa.int64()),
            "count_sum": pa.array([int(total[x].sum()) for x in links], pa.int64()),
        })

    types = dict(made.dtypes)
    schema = ", ".join(f"{n} {types[n]}" for n in names) + ", n_links long, n_best long, count_sum long"
    rows = made.drop("pairs", "counts").groupBy("block")
    return rows.cogroup(answers.groupBy("of")).applyInArrow(summed, schema).withColumnRenamed("doc", "doc_id")


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model: ``path``, or ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def align_documents(spark: SparkSession, base: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """The alignment of every document, with a digest of its groups.  ``first``
    and ``second`` are paths of tokenizer files."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = align_tokens(docs, read_definition(first), read_model(second), keep=lambda groups: F.sha2(groups, 256))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
