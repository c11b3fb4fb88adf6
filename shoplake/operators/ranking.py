"""Exact ranks, running sums and discrete percentiles without one-task windows.

A window with no partition (or a partition per large group) sorts all of its
rows in a single task.  These operators range-partition the rows by
``(group, order)`` instead, so every task sorts a contiguous slice, then add
the counts and sums of earlier slices as offsets.  Only a small table with one
row per (slice, group) is windowed globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

_PID = "__slice"
_LOCAL = "__local_rank"
_LOCAL_SUM = "__local_sum"


def _slices(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    sum_col: str | None = None,
    running_col: str | None = None,
) -> DataFrame:
    """Add the 1-based ``rank_col`` of each row within its group.

    ``order_cols`` must be sort orders (e.g. ``F.col("v").desc()``) forming a
    total order within a group for a deterministic rank; ties of equal values
    get distinct consecutive ranks.  With ``sum_col`` set, ``running_col``
    holds the sum of ``sum_col`` over rows ranked strictly earlier in the
    group (exact for decimals).
    """
    groups = [F.col(c) for c in group_cols]
    # Both uses of the slices below must see the same ones.  Spark could plan an
    # exchange for each, with its own bounds, so the slices are written once.
    ranged = materialize(
        df.repartitionByRange(_slices(df), *groups, *order_cols).withColumn(
            _PID, F.spark_partition_id()
        ),
        "slices",
    )
    w = Window.partitionBy(_PID, *groups).orderBy(*order_cols)
    local = ranged.withColumn(_LOCAL, F.row_number().over(w))
    if sum_col is not None:
        local = local.withColumn(
            _LOCAL_SUM,
            F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        )
    aggs = [F.count(F.lit(1)).alias("__n")]
    if sum_col is not None:
        aggs.append(F.sum(sum_col).alias("__s"))
    per_slice = ranged.groupBy(_PID, *groups).agg(*aggs)
    wo = (
        Window.partitionBy(*groups)
        .orderBy(_PID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offs = [F.coalesce(F.sum("__n").over(wo), F.lit(0)).alias("__off_n")]
    if sum_col is not None:
        offs.append(F.sum("__s").over(wo).alias("__off_s"))
    offsets = per_slice.select(_PID, *group_cols, *offs)
    joined = local.join(offsets, [_PID, *group_cols], "inner")
    out = joined.withColumn(rank_col, (F.col(_LOCAL) + F.col("__off_n")).cast("bigint"))
    if sum_col is not None:
        zero = F.lit(0).cast(df.schema[sum_col].dataType)
        out = out.withColumn(
            running_col or f"{sum_col}_before",
            F.coalesce(F.col("__off_s"), zero) + F.coalesce(F.col(_LOCAL_SUM), zero),
        )
    return out.drop(_PID, _LOCAL, _LOCAL_SUM, "__off_n", "__off_s")


def discrete_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact discrete percentiles per group.

    For each name -> p in ``probs``, the smallest value ``v`` such that at
    least a share ``p`` of the group's rows have a value ``<= v``: the value
    at rank ``ceil(p * n)``.  Null values are ignored.  Returns one row per
    group with a column per name, plus ``__n`` (the non-null count).
    """
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    ranked = global_rank(vals, group_cols, [F.col(value_col).asc()], rank_col="__r")
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    targets = sizes.select(
        *group_cols,
        "__n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("__name"),
                        F.greatest(
                            F.lit(1),
                            F.ceil(F.col("__n") * F.lit(p) - F.lit(1e-9)),
                        ).cast("bigint").alias("__r"),
                    )
                    for name, p in probs.items()
                ]
            )
        ).alias("__t"),
    ).select(*group_cols, "__n", "__t.__name", "__t.__r")
    picked = ranked.join(targets, [*group_cols, "__r"], "inner")
    pivoted = (
        picked.groupBy(*group_cols, "__n")
        .pivot("__name", list(probs))
        .agg(F.first(value_col))
    )
    return pivoted


def middle_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Exact median per group as the mean of the two middle values when even.

    Returns ``group_cols`` and ``median`` (double).  Null values are ignored.
    """
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    ranked = global_rank(vals, group_cols, [F.col(value_col).asc()], rank_col="__r")
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    lo = F.floor((F.col("__n") + 1) / 2).cast("bigint")
    hi = F.ceil((F.col("__n") + 1) / 2).cast("bigint")
    targets = sizes.select(
        *group_cols, F.explode(F.array_distinct(F.array(lo, hi))).alias("__r")
    )
    picked = ranked.join(targets, [*group_cols, "__r"], "inner")
    return picked.groupBy(*group_cols).agg(
        F.avg(F.col(value_col).cast("double")).alias("median")
    )
