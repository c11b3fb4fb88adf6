"""Products that are viewed in the same sessions.

Listing all pairs of a session would not do: a crawler views thousands of
products in one.  Instead products are dealt into blocks.  A block gets each
session that holds one of its products, once and with all its products, and
counts in memory how often each of its own products meets every other.  Only the
best of each product leave it.  A block with too many sessions, as that of a very
popular product, is split into slices, whose counts are added up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.clickstream import Clicks
from shoplake.session import materialize

BEST = 10
LEAST_SESSIONS = 2
#: Products of sessions that one task reads, about.
VIEWS_PER_TASK = 2_000_000
#: Pairs that a task counts at once.
PAIRS_AT_ONCE = 4_000_000


def pair_counts(own: list[np.ndarray], all_: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many rows hold a in ``own`` and another b in ``all_``: a, b and counts."""
    products = np.unique(np.concatenate(all_))
    size, keys, counts, held = len(products), [], [], 0

    def reduced() -> tuple[np.ndarray, np.ndarray]:
        pairs, where = np.unique(np.concatenate(keys), return_inverse=True)
        return pairs, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)

    for a, b in zip(own, all_):
        a, b = np.searchsorted(products, a), np.searchsorted(products, b)
        step = max(1, PAIRS_AT_ONCE // len(b))
        for i in range(0, len(a), step):
            found = (a[i : i + step, None] * size + b).ravel()
            keys.append(found)
            counts.append(np.ones(len(found), dtype=np.int64))
            held += len(found)
            if held > PAIRS_AT_ONCE:
                pairs, n = reduced()
                keys, counts, held = [pairs], [n], 0
    pairs, n = reduced()
    a, b = np.divmod(pairs, size)
    return products[a[a != b]], products[b[a != b]], n[a != b]


def counted(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one slice of a block; of a block in one piece only the best."""
    a, b, n = pair_counts(list(rows["own"]), list(rows["products"]))
    if rows["slices"].iloc[0] == 1:
        order = np.lexsort((b, -n, a))
        a, b, n = a[order], b[order], n[order]
        starts = np.flatnonzero(np.diff(a, prepend=-1 - a[:1]))
        place = np.arange(len(a)) - np.repeat(starts, np.diff(np.append(starts, len(a))))
        kept = (place < BEST) & (n >= LEAST_SESSIONS)
        a, b, n = a[kept], b[kept], n[kept]
    return pd.DataFrame({"product_a": a, "product_b": b, "sessions": n})


def in_blocks(sessions: DataFrame, views_per_task: int) -> DataFrame:
    """``sessions`` (products, n) once for each ``block`` of products they hold, with
    the block's ``own`` among them.

    A session goes to at most as many blocks as it has products, so the squares of
    the sizes tell how many products, and how many pairs, all tasks get together."""
    size = F.size("products").cast("long")
    total = sessions.agg(F.sum(size * size)).first()[0] or 0
    block_of = lambda product: F.pmod(F.xxhash64(product), F.lit(1 + total // views_per_task))
    blocks = sessions.withColumn("block", F.explode(F.array_distinct(F.transform("products", block_of))))
    slices = blocks.groupBy("block").agg(F.ceil(F.sum(size) / (2 * views_per_task)).alias("slices"))
    dealt = blocks.join(slices, "block").withColumn("slice", F.pmod("n", "slices"))
    dealt = dealt.withColumn("own", F.filter("products", lambda p: block_of(p) == F.col("block")))
    return dealt.select("block", "slice", "slices", "own", "products")


def co_viewed_report(session_events: DataFrame, views_per_task: int = VIEWS_PER_TASK) -> DataFrame:
    """For each product the ``BEST`` others by sessions that viewed both, if at
    least ``LEAST_SESSIONS`` did; of equal ones the smaller id comes first."""
    views = session_events.filter("event_type = 'product_view' and product_id is not null").select(
        "visitor_id", "session_start", "product_id").distinct()
    views = materialize(views, "views")
    repeated = views.groupBy("product_id").count().filter(F.col("count") >= LEAST_SESSIONS)
    sessions = views.join(repeated, "product_id", "left_semi").groupBy("visitor_id", "session_start").agg(
        F.collect_list("product_id").alias("products")).filter(F.size("products") > 1)
    sessions = materialize(sessions.select("products", F.monotonically_increasing_id().alias("n")), "session-products")
    pairs = in_blocks(sessions, views_per_task).groupBy("block", "slice").applyInPandas(
        counted, "product_a long, product_b long, sessions long")

    summed = pairs.groupBy("product_a", "product_b").agg(F.sum("sessions").alias("sessions"))
    order = Window.partitionBy("product_a").orderBy(F.desc("sessions"), "product_b")
    ranked = summed.filter(F.col("sessions") >= LEAST_SESSIONS).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= BEST).select("product_a", "rank", "product_b", "sessions")


def co_viewed_products(spark: SparkSession, base: str) -> DataFrame:
    """For each product the ten most often viewed in the same session."""
    return co_viewed_report(Clicks(spark, base).session_events)
