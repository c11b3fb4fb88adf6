"""Counts the tokens of texts without making them.

Byte-pair merging joins the neighbours whose pair has the lowest rank until no
pair is left that may merge.  Each merge takes one symbol away, so a piece has
as many tokens as symbols at the start, less the merges.  A heap holds the
pairs by rank and a linked list the neighbours, so the time grows with
n log n in the length of a piece, however long it is.

Words repeat, so each task remembers the counts of the words it has met.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from shoplake.llm.batches import add_columns

#: Words, and pieces of words, that a task remembers before it starts anew.
REMEMBERED = 1_000_000
#: Longest word that is remembered.
REMEMBERED_LENGTH = 64
#: The row of the query is marked if its text has more tokens.
LIMIT = 2048


class _Remembered(dict):
    """Answers of ``compute`` for short texts, and fresh ones for long texts."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> int:
        answer = self.compute(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = answer
        return answer


class TokenCounter:
    """Counts as the tokenizers library would with the BPE definition.

    Texts are normalized and cut into pieces by the library's own rules.  The
    strings of special tokens in a text count as one token each; no others are
    added.  The definition must cut pieces at white space and drop it, so that
    words can be counted one by one."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, library = spec["model"], Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        if self.pieces("a b") != [("a", (0, 1)), ("b", (2, 3))]:
            raise ValueError("the tokenizer keeps white space in its pieces")
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = len(self.ids)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(pairs):
            self.ranks[self.ids[left] * self.size + self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")").split if added else lambda text: [text]
        self.of_piece = _Remembered(self.count_piece)
        self.of_word = _Remembered(self.count_word)

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece, which is written in the letters for bytes."""
        ids, ranks, size = self.ids, self.ranks, self.size
        symbols = [ids[letter] for letter in piece[:-1]]
        symbols.append(ids[piece[-1] + self.suffix])
        n = count = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(symbols[i] * size + symbols[i + 1])
            if rank is not None:
                heap.append(rank * n + i)
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            # Either symbol may have merged with another since the pair was noted.
            if symbols[i] < 0 or j == n or ranks.get(symbols[i] * size + symbols[j]) != rank:
                continue
            whole = symbols[i] = self.merged[rank]
            symbols[j] = -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(whole * size + symbols[k])
                if rank is not None:
                    heappush(heap, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(symbols[h] * size + whole)
                if rank is not None:
                    heappush(heap, rank * n + h)
        return count

    def count_word(self, word: str) -> int:
        """Tokens of a text in which only other white space than blanks may be."""
        total = 0
        for i, part in enumerate(self.split_added(word)):
            if i % 2:
                total += 1
            elif part:
                total += sum(self.of_piece[piece] for piece, _ in self.pieces(self.normalize(part)))
        return total

    def count(self, text: str) -> int:
        return sum(map(self.of_word.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """The counter of a definition, built once in each Python process."""
    return TokenCounter(definition)


def count_tokens(df: DataFrame, definition: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of its column ``text``; 0 for a null or
    empty text.  All other columns and all rows stay; a column that is already
    named ``to`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(definition)  # a few MB: one vocabulary

    def make():
        count = counter(shared.value).count
        return lambda texts: [pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]

    return add_columns(df, text, [StructField(to, LongType())], make)


def measure_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a
    context of ``LIMIT`` tokens.  ``tokenizer`` is the path of a definition; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, definition).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"),
    )
