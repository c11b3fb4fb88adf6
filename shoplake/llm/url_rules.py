"""Allow and block rules for URLs, applied by a sort-merge range join.

A host with its labels reversed, such as ``org.example.``, is a prefix of the
keys of all its subdomains.  So a rule covers an interval of the sorted keys.
Pages and rules are dealt out in slices of keys and sorted; one sweep over a
slice keeps a stack of the nested rules that cover the current key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Keys from which the bounds of each slice are chosen.  Bounds only balance the work.
KEYS_PER_SLICE = 20
ADDED = ("host", "path", "rule", "verdict")


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def reversed_host(host: str) -> Column:
    """``a.example.org`` as ``org.example.a.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class Sweep:
    """The rules that cover the current key, outermost host first."""

    def __init__(self):
        self.slice, self.active = None, []  # (host key, {path: (rule, verdict)})

    def move(self, slice_: int, key: str) -> None:
        if slice_ != self.slice:
            self.slice, self.active = slice_, []
        while self.active and not key.startswith(self.active[-1][0]):
            self.active.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.active or self.active[-1][0] != key:
            self.active.append((key, {}))
        known = self.active[-1][1].get(path)
        if known is None or verdict == "block":
            self.active[-1][1][path] = (rule, verdict)

    def longest(self, path: str) -> tuple[str, str] | None:
        found = []
        for _, paths in self.active:
            for n in sorted({len(p) for p in paths if len(p) <= len(path)}, reverse=True):
                if path[:n] in paths:
                    found.append(paths[path[:n]])
                    break
        return max(reversed(found), key=lambda f: len(f[0]), default=None)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict (allow or block).  A rule
    fits its host and all subdomains if the path starts with its path; the
    longest rule wins, of equally long ones that with the longer host, and of
    equal ones that which blocks.  Where none fits, ``rule`` is null and the
    verdict is ``otherwise``.  Rules without host or verdict are left out."""
    pages = pages.select(*[f"`{c}`" for c in pages.columns if c.lower() not in ADDED])
    host, path = url_parts(url)
    keyed = pages.select(F.struct(*[f"`{c}`" for c in pages.columns]).alias("page"), host.alias("host"), path.alias("path"))
    key = F.concat(reversed_host("host"), F.lit("/"), "path")
    keyed = keyed.withColumn("key", F.when(F.col("host") == "", F.lit("")).otherwise(key))

    slices = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rate = min(1.0, slices * KEYS_PER_SLICE / max(1, pages.count()))
    sample = sorted(r.key for r in keyed.select("key").where(F.rand(3) < rate).collect())
    cuts = [sample[i * len(sample) // slices] for i in range(1, slices)] if sample else []

    @F.udf("int")
    def slice_of(key, spread):
        low, high = bisect_left(cuts, key), bisect_right(cuts, key)  # a frequent key has several slices
        return low + spread % (high - low + 1)

    @F.udf("array<int>")
    def slices_of(prefix):
        return list(range(bisect_left(cuts, prefix), bisect_right(cuts, prefix + chr(0x10FFFF)) + 1))

    named = rules.where("host is not null and host != '' and verdict is not null").select(
        F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    starts = named.select(
        F.explode(slices_of(reversed_host("host"))).alias("slice"), reversed_host("host").alias("key"),
        "host", "path", "verdict")
    dealt = keyed.withColumn("slice", slice_of("key", F.monotonically_increasing_id()))
    rows = (
        starts.unionByName(dealt, allowMissingColumns=True)
        .repartition("slice")
        .sortWithinPartitions("slice", "key", F.col("verdict").isNull())
        .select("slice", "key", "host", "path", "verdict", "page.*")
    )
    schema = StructType(pages.schema.fields + [StructField(c, StringType()) for c in ADDED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = Sweep()
        for batch in batches:
            found = []
            columns = [c.to_pylist() for c in batch.columns[:5]]
            for slice_, key, host, path, verdict in zip(*columns):
                sweep.move(slice_, key)
                if verdict is not None:
                    sweep.add(key, path, host + path, verdict)
                else:
                    found.append((host, path, *(sweep.longest(path) or (None, otherwise))))
            kept = batch.filter(batch.column(4).is_null())
            new = [pa.array([f[i] for f in found], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*kept.columns[5:], *new], names=schema.names)

    return rows.mapInArrow(run, schema)
