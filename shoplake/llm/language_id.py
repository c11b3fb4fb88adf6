"""Language identification from hashed character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of character
1- to 3-grams, trained by follow-the-regularised-leader with elastic-net
penalties.  A temperature, fitted on rows kept out of training, calibrates its
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from shoplake.llm.batches import add_columns, parts

#: Hash buckets of n-grams.
BUCKETS = 1 << 15
#: Labelled documents that training collects, spread evenly over the languages.
TRAINING_ROWS = 2000
UNDETERMINED = "und"


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the n-grams of a text fall into, and how many fall into each."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    value = np.zeros(len(codes), dtype=np.uint32)
    for n in range(3):
        value = (value[: len(codes) - n] + codes[n:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        counts += np.bincount(value & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        return values / (np.linalg.norm(values) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability.  A text without letters is undetermined."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        buckets, counts = gram_counts(text)
        chances = softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)  # the last one counts texts
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found[gram_counts(text)[0]] += 1
                found[BUCKETS] += 1
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found[buckets])], names=["bucket", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(run, "bucket long, n long")
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket
        found[row.bucket] = row.n
    return found[:BUCKETS], int(found[BUCKETS])


def training_sample(docs: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``rows`` labelled documents, as many of each language where there
    are enough: language, buckets and counts of its n-grams."""
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return []
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / len(sizes) / n)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                found = [gram_counts(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), *(pa.array([x[i] for x in found], type=pa.list_(pa.int64())) for i in (0, 1))],
                    names=["lang", "buckets", "counts"],
                )

    chosen = docs.where(F.rand(7) < rates[F.col("lang")]).select("lang", "text")
    found = chosen.mapInArrow(run, "lang string, buckets array<long>, counts array<long>").collect()
    return [(r.lang, np.array(r.buckets), np.array(r.counts)) for r in found]


def train(
    docs: DataFrame,
    rows: int = TRAINING_ROWS,
    epochs: int = 5,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """A model of the languages in the column ``lang``, learnt from ``text``.

    Rows without either are left out.  Inverse document frequencies cover every
    labelled row; weights are fitted on a sample of about ``rows`` of them.
    Without labelled rows the model calls every text undetermined.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sample = training_sample(labelled, rows)
    seen, total = document_frequencies(labelled) if sample else (np.zeros(BUCKETS, dtype=np.int64), 0)
    languages = sorted({lang for lang, _, _ in sample})
    model = LanguageModel(languages, np.log((1 + total) / (1 + seen)) + 1, np.zeros((BUCKETS, len(languages))))
    if not sample:
        return model

    rng = np.random.default_rng(7)
    examples = [(languages.index(lang), b, model.features(b, c)) for lang, b, c in sample]
    examples = [examples[i] for i in rng.permutation(len(examples))]
    aside, examples = examples[: len(examples) // 5], examples[len(examples) // 5 :]
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, values = examples[i]
            weights = model.weights[buckets]
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            before = np.sqrt(squares[buckets])
            squares[buckets] += gradient**2
            after = np.sqrt(squares[buckets])
            pull[buckets] += gradient - (after - before) / rate * weights
            z = pull[buckets]
            model.weights[buckets] = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + after) / rate + l2)

    if aside:
        scores = np.array([values @ model.weights[buckets] for _, buckets, values in aside])
        labels = np.array([label for label, _, _ in aside])
        options = np.geomspace(0.05, 20, 61)
        loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
        model.temperature = float(options[int(np.argmin(loss))])
    return model


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, the likeliest language of the whole text, and
    ``score``, its calibrated probability.  ``und`` with score 0 for texts that
    are null or have no letter."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # buckets x languages

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [shared.value.predict(t) for t in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return compute

    return add_columns(df, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], make)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document.  A quarter of them, ``held_out``, took no
    part in training and shows how well the model does on new texts."""
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = train(docs.where("not held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
