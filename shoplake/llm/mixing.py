"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size is the number of copies that each of its
documents should get on average.  The whole part is certain.  The fractions are
rounded in pairs: words move from one document to the other at random, such
that the expected copies of both stay the same and their expected words add up
to the same sum, until one of them has a whole number of copies.  Buckets of
documents leave one fraction each, and these are combined in turn by the same
step, so that the words of a source miss its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Fractions that one step of the reduction combines.
BUCKET_ROWS = 512
WORD = r"[^\x20\x09-\x0D]+"


def share_out(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """The target of each source.

    Sources in code point order, null last, weigh ``weights`` in turn and split
    ``share`` times the sum of all sizes.  No target is over ``most`` times its
    source's size; what is above goes to the others by their weights."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, rest = share * sum(sizes.values()), order
    while rest:
        unit = left / sum(weight[s] for s in rest)
        above = [s for s in rest if unit * weight[s] >= most * sizes[s]]
        for s in above:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        rest = [s for s in rest if s not in targets]
        if not above:
            return targets | {s: unit * weight[s] for s in rest}
    return targets


def round_pairs(words: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round the fractions ``part`` of documents with so many ``words``; at most
    one stays a fraction.  The sum of words times part doesn't change."""
    part = part.copy()
    held = -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        up = min((1 - part[held]) * words[held], part[i] * words[i])
        down = min(part[held] * words[held], (1 - part[i]) * words[i])
        moved = up if rng.random() * (up + down) < down else -down
        part[held] += moved / words[held]
        part[i] -= moved / words[i]
        for k in (held, i):
            if min(part[k], 1 - part[k]) * words[k] < 1e-6:
                part[k] = round(part[k])
        held = next((k for k in (held, i) if 0 < part[k] < 1), -1)
    return part


def round_groups(units: DataFrame, most_rows: int, seed: int) -> DataFrame:
    """``units`` (source, unit, words, part) with every part 0 or 1."""
    columns = "source string, unit long, words long, part double"

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "unit"], ascending=[False, True], ignore_index=True)
        key = f"{seed} {group.source[0]} {group.unit.min()}"
        rng = np.random.default_rng(crc32(key.encode("utf-8", "surrogatepass")))
        group["part"] = round_pairs(group.words.to_numpy(dtype=float), group.part.to_numpy(), rng)
        return group[["source", "unit", "words", "part"]]

    done, rest, level = [], units, 0
    while most_rows > 1:
        slots = max(1, -(-most_rows // BUCKET_ROWS))
        slot = F.pmod(F.xxhash64("unit", F.lit(level)), F.lit(slots))
        solved = materialize(
            rest.withColumn("slot", slot).groupBy("source", "slot").applyInPandas(settle, columns), "rounded"
        )
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(solved.where(~is_open))
        rest, most_rows, level = solved.where(is_open), slots if slots > 1 else 1, level + 1
    return reduce(DataFrame.unionByName, [*done, rest.withColumn("part", F.round("part"))])


def mix(
    df: DataFrame,
    size: str = "size",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """``df`` with ``source_size``, ``target`` and ``copies``, the number of
    times that the mix takes the document.

    ``df`` has a column ``source`` and the words of each document in ``size``.
    Rows that share key, source and size get the same copies.  Documents
    without words get the whole part of their copies.  Reruns agree."""
    added = ("source_size", "target", "copies")
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in added])
    spark = df.sparkSession
    totals = df.groupBy("source").agg(F.sum(size).cast("long").alias("words"), F.count("*").alias("n")).collect()
    sizes = {r.source: r.words or 0 for r in totals}  # one row for each source
    targets = share_out(sizes, weights, share, most)
    sources = spark.createDataFrame(
        [(s, sizes[s], targets[s], targets[s] / sizes[s] if sizes[s] else 0.0) for s in sizes],
        "from_source string, source_size long, target double, ratio double",
    )
    unit = F.xxhash64(F.lit(seed), key, "source", size)
    ratio = F.col("ratio") + 1e-9
    rows = df.withColumn("unit", unit).join(sources, F.col("source").eqNullSafe(F.col("from_source")), "left")
    units = (
        rows.where((F.col(size) > 0) & (ratio - F.floor(ratio) > 2e-9))
        .groupBy("source", "unit", "ratio")
        .agg(F.sum(size).cast("long").alias("words"))
        .select("source", "unit", "words", (F.col("ratio") - F.floor(ratio)).alias("part"))
    )
    rounded = round_groups(units, max([r.n for r in totals], default=0), seed)
    extra = rounded.select("unit", F.col("part").cast("int").alias("extra"))
    return (
        rows.join(extra, "unit", "left")
        .withColumn("copies", F.floor(ratio).cast("int") + F.coalesce("extra", F.lit(0)))
        .drop("unit", "from_source", "ratio", "extra")
    )


def word_count(text: str = "text"):
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
