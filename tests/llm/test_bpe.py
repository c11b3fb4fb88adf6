"""The encoder against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe

ODD_TEXTS = [
    "", " ", "   ", "a  b", "a   b", " \n a", "a \n\n  b ", "\t\tx", "don't  we'll 's", "x" * 3000, "ab" * 2000,
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "  　x", "é́ ñ ß 漢字 🙂🙂",
    "1234567 12.5%", "\x00\x01 \x1c \x85", "�", "aaaaaaaa aaaaaaa", "ThE\r\nend\r\n",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def own():
    return bpe.vocabulary(bpe.read_definition())


def test_ids_equal_the_library_for_odd_and_random_texts(library, own):
    rng = random.Random(5)
    letters = "aaabeehinorst  \n.,'éßñ漢🙂0 "
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_every_token_encodes_as_in_the_library(library, own):
    texts = [library.decode([i]) for i in range(0, library.get_vocab_size(), 7)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == found.ids


def test_frames_keep_rows_and_replace_clashing_columns(spark, library):
    rows = [(1, None, "x"), (1, None, "x"), (None, "on the\nway", None), (3, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    definition = bpe.read_definition()
    got = bpe.decode(bpe.encode(df, definition), definition).collect()
    assert sorted(((r.doc_id, r.decoded, list(r.token_ids)) for r in got), key=str) == sorted(
        [(1, "", []), (1, "", []), (None, "on the\nway", library.encode("on the\nway").ids), (3, "", [])], key=str
    )
    assert bpe.encode(df.limit(0), definition).count() == 0
