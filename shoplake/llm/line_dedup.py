"""Removal of runs of lines that an earlier document, or an earlier place of
the same one, already has.

Winnowing picks fingerprints: of every ``WINDOW`` neighbouring hashes of
``GRAM`` lines, the smallest.  So any repeated run of ``GRAM + WINDOW - 1``
lines shares one.  Lines of ``LONG`` words or more, and neighbours that have so
many together, are always fingerprints, so that a long passage is found however
few lines it has.  Each fingerprint is joined with the first place where it
occurs, the match is extended both ways, and the later run goes.

That first place may have only the middle of a run which stands whole elsewhere.
So repeated fingerprints are also joined with one more line before and after
them.  Each line of a repeated run of three lines or more is in one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.batches import parts
from shoplake.llm.mixing import word_count
from shoplake.session import materialize

GRAM = 2
WINDOW = 2
#: Words that make a run worth removing even if it is a single line.
LONG = 50


def repeated_lines(lines: list[int], matches: list[dict]) -> list[bool]:
    """Which of the hashed ``lines`` repeat earlier ones.

    Each match names an earlier document by its hashed lines, ``there`` (None:
    this document), and the ``places``: positions ``at`` here and ``first_at``
    there from which the same lines follow."""
    gone = [False] * len(lines)
    for match in matches:
        there = lines if match["there"] is None else match["there"]
        reached: dict[int, int] = {}  # by the shift between the two, the end of the last run
        for at, first in sorted((p["at"], p["first_at"]) for p in match["places"]):
            start, end, shift = at, at, first - at
            if at < reached.get(shift, 0):
                continue
            while start > 0 and start + shift > 0 and lines[start - 1] == there[start - 1 + shift]:
                start -= 1
            while end < len(lines) and end + shift < len(there) and lines[end] == there[end + shift]:
                end += 1
            gone[start:end] = [True] * (end - start)
            reached[shift] = end
    return gone


def with_first_place(prints: DataFrame) -> DataFrame:
    """The rows of ``prints`` whose ``gram`` occurs more than once, with
    ``first_doc`` and ``first_at``, where it does so first."""
    firsts = prints.groupBy("gram").agg(F.min(F.struct("place", "at", "doc")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("gram", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
    return prints.join(firsts, "gram")


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the repeated runs in its column ``text``, and with
    ``n_lines`` and ``n_removed``.

    Earlier means a smaller key; null keys come last.  Rows with the same key
    and text count as one document and keep the same lines.  A null text stays
    null and has no lines.  A document with fewer than ``GRAM`` lines goes if an
    earlier one consists of the same lines; nothing of its text remains then."""
    added = ("n_lines", "n_removed")
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in added])
    lines = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    doc = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("id"), F.xxhash64(text).alias("text"))
    doc_key = F.xxhash64(F.lit(1), key, text)
    sizes = F.transform(F.split(text, "\n"), word_count)
    hashed = df.where(F.col(text).isNotNull()).select(
        doc_key.alias("doc"), doc.alias("place"), lines.alias("lines"), sizes.alias("sizes"))

    count = F.greatest(F.size("lines") - (GRAM - 1), F.lit(1))
    grams = F.transform(F.sequence(F.lit(1), count), lambda i: F.struct(
        F.xxhash64(F.slice("lines", i, GRAM)).alias("gram"), (i - 1).alias("at")))
    windows = F.sequence(F.lit(1), F.greatest(F.size("grams") - (WINDOW - 1), F.lit(1)))
    smallest = F.transform(windows, lambda i: F.array_min(F.slice("grams", i, WINDOW)))
    words = lambda at: F.aggregate(F.slice("sizes", at + 1, GRAM), F.lit(0).cast("long"), lambda total, n: total + n)
    long_grams = F.filter("grams", lambda gram: words(gram["at"]) >= LONG)
    long_lines = F.transform(
        F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.element_at("sizes", i) >= LONG),
        lambda i: F.struct(F.xxhash64(F.slice("lines", i, 1)).alias("gram"), (i - 1).alias("at")))
    wider = lambda at: F.when((at >= 0) & (at + GRAM < F.size("lines")), F.xxhash64(F.slice("lines", at + 1, GRAM + 1)))
    chosen = F.transform(F.array_distinct(F.concat(smallest, long_grams, long_lines)), lambda gram: F.struct(
        gram["gram"].alias("gram"), gram["at"].alias("at"),
        F.when(gram["at"] > 0, wider(gram["at"] - 1)).alias("with_before"), wider(gram["at"]).alias("with_after")))
    prints = hashed.withColumn("grams", grams).select("doc", "place", F.explode(chosen).alias("print"))
    prints = materialize(prints.select("doc", "place", "print.*"), "fingerprints")
    shared = materialize(with_first_place(prints), "shared-fingerprints")
    more = F.array(F.struct(F.col("with_before").alias("gram"), (F.col("at") - 1).alias("at")),
                   F.struct(F.col("with_after").alias("gram"), F.col("at").alias("at")))
    widened = shared.select("doc", "place", F.explode(more).alias("print")).select("doc", "place", "print.*")
    widened = with_first_place(widened.where("gram is not null").distinct())
    columns = ["doc", "at", "first_doc", "first_at"]
    later = shared.select(columns).unionByName(widened.select(columns)).where("doc != first_doc or at != first_at")

    there = hashed.groupBy(F.col("doc").alias("first_doc")).agg(F.first("lines").alias("there"))
    pairs = later.groupBy("doc", "first_doc").agg(F.collect_set(F.struct("at", "first_at")).alias("places"))
    own = pairs.where("doc = first_doc").withColumn("there", F.lit(None).cast("array<long>"))
    others = pairs.where("doc != first_doc").join(there, "first_doc")
    matches = own.unionByName(others).groupBy("doc").agg(F.collect_list(F.struct("places", "there")).alias("matches"))
    longest = "_" * max(map(len, df.columns))  # names that no column of df has
    own, found = f"{longest}_doc", f"{longest}_matches"
    matches = matches.withColumnsRenamed({"doc": own, "matches": found})
    marked = df.withColumn(own, doc_key).join(matches, own, "left").select(
        *[df[c] for c in df.columns], found, F.when(F.col(found).isNotNull(), lines).alias(f"{longest}_lines")
    )
    schema = StructType(df.schema.fields + [StructField(c, LongType()) for c in added])
    text_at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, text)):
            kept, totals, removed = [], [], []
            *columns, found, hashed_lines = batch.columns
            for value, matched, hashes in zip(columns[text_at].to_pylist(), found.to_pylist(), hashed_lines.to_pylist()):
                split = value.split("\n") if value is not None else []
                gone = repeated_lines(hashes, matched) if matched else [False] * len(split)
                kept.append(None if value is None else "\n".join(x for x, g in zip(split, gone) if not g))
                totals.append(len(split))
                removed.append(sum(gone))
            columns[text_at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals), pa.array(removed)], names=schema.names)

    return marked.mapInArrow(run, schema)


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
