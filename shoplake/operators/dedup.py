"""Keep one version per key from change feeds and repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def _sort_cols(order_by: Sequence[Column | str], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if descending:
        return [c.desc_nulls_last() for c in cols]
    return [c.asc_nulls_last() for c in cols]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """The row with the greatest ``order_by`` tuple per key.

    ``order_by`` must be a total order within a key up to exact copies (for a
    change feed: update time, then the change sequence number).  The filter on
    ``row_number() == 1`` lets Catalyst insert a partial per-partition limit
    before the shuffle, so repeated versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_sort_cols(order_by, descending=True))
    return (
        df.withColumn(_RANK, F.row_number().over(w))
        .filter(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """The row with the least ``order_by`` tuple per key (first arrival wins)."""
    w = Window.partitionBy(*keys).orderBy(*_sort_cols(order_by, descending=False))
    return (
        df.withColumn(_RANK, F.row_number().over(w))
        .filter(F.col(_RANK) == 1)
        .drop(_RANK)
    )
