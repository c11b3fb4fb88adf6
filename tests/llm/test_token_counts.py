"""Token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplake.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: odd characters, special tokens and runs without breaks.
ODD_TEXTS = [
    "", " ", "a  b", "\n\n a\tb\r\nc", "don't WE'LL 'S 'ss", "x" * 5000, "ab" * 3000, "!?" * 2000, "ΟΔΟΣ ΣΑΣ İstanbul ẞ",
    "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|startoftext|> <|endoftext", "<|ENDOFTEXT|>", "é́ é ́x ñ 漢字 🙂🙂",
    "1234567 12.5%", "\x00\x01 \x1c\x1c \x85 \xa0y", " a　b c", "a가 ᅡ", "ThE\r\nend\r\n", "ﬁ ① Ⅷ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def test_counts_equal_the_library_for_odd_and_random_texts(library, definition):
    rng = random.Random(7)
    letters = "aaabeehinorstTHE  \n.,'éßñΣ漢🙂0́ "
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(5000)]
    counter = token_counts.counter(definition)
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert counter.count(text) == len(found.ids), text


def test_frames_keep_rows_and_replace_clashing_columns(spark, library, definition):
    rows = [(1, None, "x"), (1, None, "x"), (None, "on the\nway", None), (3, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_tokens string")
    got = token_counts.count_tokens(df, definition)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    expected = [(1, None, 0), (1, None, 0), (None, "on the\nway", 3), (3, "", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(df.limit(0), definition).count() == 0


def test_every_document_is_measured(spark, tiny, library):
    got = {r.doc_id: r for r in token_counts.measure_documents(spark, tiny).collect()}
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc, found in zip(docs, library.encode_batch([d.text or "" for d in docs], add_special_tokens=False)):
        row, n = got[doc.doc_id], len(found.ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((doc.text or "").encode()), n, n > 2048)
