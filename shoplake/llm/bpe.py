"""Byte-pair encoding of texts to token ids, and decoding back.

The encoder finds exact merges in time linear in the text.  An Aho-Corasick
automaton lists the tokens that start at each position; the encoder takes the
longest one that is compatible with the token before it, and steps back where
none is.  Two neighbouring tokens are compatible if merging their joined bytes
would give just these two; answers are kept in a table.  Decoding copies bytes
by the tokens' offsets in one table.

Words repeat, so each task remembers the ids of the words it has met.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import pre_tokenizers

from shoplake.llm.batches import add_columns

#: Words, and pairs of tokens, that a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 100_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1
    characters for themselves, and those from code point 256 on, in order, for
    the rest."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the format of the tokenizers library.

    ``definition`` is the text of its JSON file.  Texts are encoded as that
    library does without adding special tokens; the strings of special tokens
    in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        letters = byte_letters()
        # Tokens are numbered by when merging makes them: single bytes, then merges.
        order = {letter: i for i, letter in enumerate(letters)}
        for left, right in pairs:
            order.setdefault(left + right, len(order))
        self.bytes = len(letters)
        self.halves = [(i, i) for i in range(self.bytes)] + [(0, 0)] * (len(order) - self.bytes)
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in pairs:
            pair, whole = (order[left], order[right]), order[left + right]
            if pair not in self.merged:
                self.merged[pair] = whole
                if self.halves[whole] == (0, 0):
                    self.halves[whole] = pair
        self.ids = np.array([vocabulary[token] for token in order], dtype=np.int32)
        self.lengths = [len(token) for token in order]
        self.automaton = ahocorasick.Automaton()
        for token, i in order.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.compatible_pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)
        self.known_pieces = _Pieces(self)

        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = added
        self.split_added = re.compile(
            "(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")"
        ).split if added else None
        self.pieces = pre_tokenizers.ByteLevel(
            add_prefix_space=spec["pre_tokenizer"].get("add_prefix_space", False)
        ).pre_tokenize_str

        content = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in added}
        content |= {i: text.encode() for text, i in added.items()}
        sizes = np.zeros(max(content) + 2, dtype=np.int64)
        for i, value in content.items():
            sizes[i + 1] = len(value)
        self.offsets = np.cumsum(sizes)
        self.table = np.frombuffer(b"".join(content[i] for i in sorted(content)), dtype=np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are merged.

        Undoes merges from the last one back.  The tokens touching the border
        at each point in time must not merge before their own next merge."""
        known = self.compatible_pairs.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.halves)
        while True:
            if self.merged.get((a, b), before) < before:
                answer = False
                break
            if max(a, b) < self.bytes:
                answer = True
                break
            if a > b:
                before, a = a, self.halves[a][1]
            else:  # of equal merges the left one comes first
                before, b = b + 1, self.halves[b][0]
        if len(self.compatible_pairs) >= REMEMBERED_PAIRS:
            self.compatible_pairs.clear()
        self.compatible_pairs[left, right] = answer
        return answer

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece, which is written in the letters for bytes."""
        starting: list[list[int]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece):
            starting[end + 1 - self.lengths[token]].append(token)  # shorter ones first
        tokens: list[int] = []
        at, end = 0, len(piece)
        while at < end:
            options = starting[at]
            while options and tokens and not self.compatible(tokens[-1], options[-1]):
                options.pop()
            if options:
                tokens.append(options[-1])
                at += self.lengths[options[-1]]
            else:  # nothing fits here: drop the token that led here
                at -= self.lengths[tokens.pop()]
                starting[at].pop()
        return tokens

    def encode_exactly(self, text: str) -> bytes:
        """Ids of a text without special tokens, as 32-bit integers."""
        return b"".join([self.known_pieces[piece] for piece, _ in self.pieces(text)])

    def encode(self, text: str) -> np.ndarray:
        if self.split_added and any(token in text for token in self.added):
            found = [
                np.array([self.added[part]], dtype=np.int32).tobytes() if i % 2 else self.encode_ordinary(part)
                for i, part in enumerate(self.split_added(text))
            ]
            return np.frombuffer(b"".join(found), dtype=np.int32)
        return np.frombuffer(self.encode_ordinary(text), dtype=np.int32)

    def encode_ordinary(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return b"".join([self.encode_exactly(first), *map(self.words.__getitem__, rest)])
        except TypeError:  # white space runs across words
            return self.encode_exactly(text)

    def decode(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(starts - ends + sizes, sizes) + np.arange(total)
        return self.table[at].tobytes().decode("utf-8", errors="replace")


class _Pieces(dict):
    """Ids of pieces.  Many words differ only in what stands around a piece."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.bpe.ids[self.bpe.encode_piece(piece)].tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class _Words(dict):
    """Ids of words after a space.  None for those that begin with white space,
    which may belong to one piece with what stands before."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            return None
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.bpe.encode_exactly(" " + word)
        if len(word) < 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> ByteBpe:
    """The vocabulary of a definition, built once in each Python process."""
    return ByteBpe(definition)


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file: ``path``, or ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, definition: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of the column ``text``; none for a null text."""
    shared = df.sparkSession.sparkContext.broadcast(definition)  # a few MB: one vocabulary

    def make():
        bpe = vocabulary(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [bpe.encode(t or "") for t in texts.to_pylist()]
            offsets = np.zeros(len(found) + 1, dtype=np.int32)
            np.cumsum([len(x) for x in found], out=offsets[1:])
            values = np.concatenate(found) if found else np.zeros(0, dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))]

        return compute

    return add_columns(df, text, [StructField(to, ArrayType(IntegerType()))], make)


def decode(df: DataFrame, definition: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``df`` with the text that the token ids in the column ``ids`` stand for;
    an empty text for null.  Bytes that aren't UTF-8 become U+FFFD."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def make():
        bpe = vocabulary(shared.value)

        def compute(lists: pa.Array) -> list[pa.Array]:
            lists = lists.fill_null([])
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            return [pa.array([bpe.decode(x) for x in np.split(values, ends[:-1])] if len(ends) else [], type=pa.string())]

        return compute

    return add_columns(df, ids, [StructField(to, StringType())], make)


def encode_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them."""
    definition = read_definition(tokenizer)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, definition).drop("text"), definition)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
