"""Token alignments against one that compares bytes of whole texts."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import alignment, bpe

# Made up: odd characters, special tokens and runs of blanks.
ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a   b  ", "\n", "a\n b", "a \n\n  b ", "x▁y", "<s></s><unk><|endoftext|> <0x0A>",
    "é́ é ñ ß 漢字 🙂🙂 \U0001f468‍\U0001f469", "　x　 y", "a\x00b \x1c c", "w" * 500, "�  z", "don't  we'll", "12 345.6%",
]


def plain(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and the groups of each text."""
    definition = bpe.read_definition()
    a_model = Tokenizer.from_str(definition)
    a_model.encode_special_tokens = True
    letters = bpe.byte_letters()
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in json.loads(definition)["model"]["vocab"].items()}
    b_model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    def owners(ids, size_of):
        return [n for n, i in enumerate(ids) for _ in range(len(size_of(i)))]

    rows, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes.get, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            rows.append(([], [], [], ""))
            continue
        of_a, of_b = owners(a, a_bytes.get), owners(b, b_bytes)
        links = sorted(set(zip(of_a, of_b)))
        groups, start = [], 0
        for i in range(len(whole)):
            if i + 1 == len(whole) or of_a[i] != of_a[i + 1] and of_b[i] != of_b[i + 1]:
                ids = [",".join(str(x[n]) for n in sorted(set(of[start : i + 1]))) for x, of in ((a, of_a), (b, of_b))]
                groups.append("|".join(ids))
                start = i + 1
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        rows.append((a, b, pairs, ";".join(groups)))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (len(a), len(b), len(groups.split(";")) if groups else 0, len(pairs),
         sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), groups)
        for a, b, pairs, groups in rows
    ]


def as_tuple(r):
    return r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_odd_and_random_texts(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    rng = random.Random(3)
    letters = "aabehinorst  \n.,'éß漢🙂0"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    got = alignment.align_tokens(df, bpe.read_definition(), alignment.read_model(), key="id").collect()
    assert [as_tuple(r) for r in sorted(got, key=lambda r: r.doc_id)] == plain(texts)


def test_repeated_rows_missing_ids_and_clashing_names(spark):
    rows = [(None, "on the way", "x"), (None, "on the way", "x"), (2, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, links string")
    got = alignment.align_tokens(df, bpe.read_definition(), alignment.read_model()).collect()
    expected = plain([r[1] for r in rows])
    assert sorted([(r.doc_id, *as_tuple(r)) for r in got], key=str) == sorted(
        [(row[0], *e) for row, e in zip(rows, expected)], key=str)
    assert alignment.align_tokens(df.limit(0), bpe.read_definition(), alignment.read_model()).count() == 0


def test_every_document_is_aligned(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = [
        (d.doc_id, *e[:6], hashlib.sha256(e[6].encode()).hexdigest() if e[6] else "")
        for d, e in zip(docs, plain([d.text for d in docs]))
    ]
    got = alignment.align_documents(spark, odd)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
