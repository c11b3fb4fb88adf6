"""Mergeable distinct-count sketches (HyperLogLog).

Sketches are built per fine grain with partial aggregation, can be stored as
binary columns, and are merged to coarser grains without rereading facts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: 2**14 buckets give a relative standard
# error of about 0.8%, so 95% of estimates fall within 2%.
HLL_LG_K = 14


def hll_sketch(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: HLL sketch of the distinct non-null values of ``c``."""
    return F.hll_sketch_agg(c, lg_k)


def hll_merge(c: Column | str) -> Column:
    """Aggregate: union of HLL sketches."""
    return F.hll_union_agg(c, True)


def hll_estimate(c: Column | str) -> Column:
    """Estimated distinct count of a sketch, as a bigint."""
    return F.hll_sketch_estimate(c).cast("bigint")
