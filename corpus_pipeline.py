"""Prepares a text collection for training a language model.

``STAGES`` names the steps in order.  Each takes (spark, docs, sf_dir), works on
all documents that the step before kept, and returns the columns of
``documents``; the last adds token ids.  ``run`` writes each result as Parquet
to the shared checkpoint folder and reads it for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, language_id, line_dedup, mixing, ngram_join
from shoplake.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A document stays if its language is at least so likely.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear.  A missing ``lang`` is filled in."""
    found = language_id.predict(docs, language_id.train(docs))
    clear = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those of
    which nothing is left go."""
    found = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; null
    comes last.  Documents that only share their id, or have none, all stay."""
    rows = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "rows")
    found = ngram_join.near_duplicates(rows.select("row", "text"), key="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text"), "row")
    firsts = rows.select("row", order.alias("place")).join(found, "row").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(firsts.select("first.row"), "row").select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    row = F.xxhash64("doc_id", "source", "text").alias("row")  # ids may be missing or shared
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"), row)
    copies = mixing.mix(materialize(sized, "sizes")).select("row", "copies").where("copies > 0")
    times = copies.groupBy("row").agg(F.max("copies").alias("copies"))
    found = docs.select(*COLUMNS, row).join(times, "row")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, which decode to the text."""
    return bpe.encode(docs, bpe.read_definition())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mixing", mixed_sources),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "documents")
    return docs
