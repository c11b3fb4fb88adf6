"""Gap-based sessionization that splits long timelines across tasks.

A window partitioned by visitor puts a visitor's whole history into one task;
one crawler can send a tenth of all traffic.  Here each visitor's timeline is
cut into time buckets (one hour by default).  Session starts are found with
a window per ``(visitor, bucket)``; the only cross-bucket facts -- the last
event time and the still-open session of the previous non-empty bucket -- come
from a small table with one row per ``(visitor, bucket)``.  The result equals
a single ordered scan per visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def assign_sessions(
    events: DataFrame,
    key: str = "visitor_id",
    ts: str = "event_ts",
    tiebreak: str = "event_id",
    gap_minutes: int = 30,
    bucket_minutes: int = 60,
    start_col: str = "session_start",
    first_col: str = "is_session_start",
) -> DataFrame:
    """Add ``start_col``, the start time of the event's session, and
    ``first_col``, true on the event that opens its session.

    Events of one ``key`` are ordered by ``(ts, tiebreak)``.  A session starts
    at the first event and at every event more than ``gap_minutes`` after the
    previous one; a gap of exactly ``gap_minutes`` stays in the session.
    ``bucket_minutes`` only controls how the work is split, never the result.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    bucket_micros = bucket_minutes * MICROS_PER_MINUTE
    us = F.unix_micros(F.col(ts))
    e = events.withColumn("__us", us).withColumn(
        "__bucket", F.floor(F.col("__us") / F.lit(bucket_micros))
    )
    w_in = Window.partitionBy(key, "__bucket").orderBy(ts, tiebreak)
    e = e.withColumn("__prev", F.lag("__us").over(w_in))
    internal_start = F.col("__prev").isNotNull() & (
        (F.col("__us") - F.col("__prev")) > F.lit(gap)
    )
    e = e.withColumn("__istart", internal_start)

    per_bucket = e.groupBy(key, "__bucket").agg(
        F.min("__us").alias("__first"),
        F.max("__us").alias("__last"),
        F.max(F.when(F.col("__istart"), F.col("__us"))).alias("__last_istart"),
    )
    w_b = Window.partitionBy(key).orderBy("__bucket")
    per_bucket = per_bucket.withColumn("__prev_last", F.lag("__last").over(w_b))
    first_is_start = F.col("__prev_last").isNull() | (
        (F.col("__first") - F.col("__prev_last")) > F.lit(gap)
    )
    per_bucket = per_bucket.withColumn("__first_start", first_is_start).withColumn(
        "__bucket_open",
        F.coalesce(
            F.col("__last_istart"),
            F.when(F.col("__first_start"), F.col("__first")),
        ),
    )
    per_bucket = per_bucket.withColumn(
        "__carried",
        F.last("__bucket_open", ignorenulls=True).over(
            w_b.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(key, "__bucket", "__first_start", "__carried")

    joined = e.join(per_bucket, [key, "__bucket"], "inner")
    is_start = F.col("__istart") | (F.col("__prev").isNull() & F.col("__first_start"))
    joined = joined.withColumn(
        "__start_us", F.when(is_start, F.col("__us"))
    ).withColumn(
        "__run",
        F.max("__start_us").over(
            w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    start_us = F.coalesce(F.col("__run"), F.col("__carried"))
    return joined.withColumn(start_col, F.timestamp_micros(start_us)).withColumn(
        first_col, F.coalesce(is_start, F.lit(False))
    ).drop(
        "__us", "__bucket", "__prev", "__istart", "__first_start", "__carried",
        "__start_us", "__run",
    )


def previous_in_key(
    events: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    out_col: str,
    bucket_minutes: int = 60,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous event of the same key.

    Ordered by ``(ts, tiebreak)``; null for a key's first event.  Split into
    time buckets like ``assign_sessions``.
    """
    bucket_micros = bucket_minutes * MICROS_PER_MINUTE
    e = events.withColumn(
        "__bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros))
    )
    w_in = Window.partitionBy(key, "__bucket").orderBy(ts, tiebreak)
    e = e.withColumn("__lag", F.lag(value).over(w_in)).withColumn(
        "__pos", F.row_number().over(w_in)
    )
    per_bucket = e.groupBy(key, "__bucket").agg(
        F.max_by(F.col(value), F.struct(ts, tiebreak)).alias("__last_val")
    )
    w_b = Window.partitionBy(key).orderBy("__bucket")
    per_bucket = per_bucket.select(
        key, "__bucket", F.lag("__last_val").over(w_b).alias("__carried")
    )
    joined = e.join(per_bucket, [key, "__bucket"], "inner")
    return joined.withColumn(
        out_col,
        F.when(F.col("__pos") == 1, F.col("__carried")).otherwise(F.col("__lag")),
    ).drop("__bucket", "__lag", "__pos", "__carried")


def last_match_before(
    events: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    condition,
    out_col: str,
    bucket_minutes: int = 60,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the latest strictly earlier event of the
    same key for which ``condition`` holds (null if none).

    Ordered by ``(ts, tiebreak)``.  Within a bucket a running ``last`` finds
    the match; otherwise the latest match of any earlier bucket is carried
    forward through the small per-bucket table.
    """
    bucket_micros = bucket_minutes * MICROS_PER_MINUTE
    e = events.withColumn(
        "__bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros))
    ).withColumn("__match", F.when(condition, F.col(value)))
    w_in = Window.partitionBy(key, "__bucket").orderBy(ts, tiebreak)
    e = e.withColumn(
        "__in",
        F.last("__match", ignorenulls=True).over(
            w_in.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    per_bucket = (
        e.filter(F.col("__match").isNotNull())
        .groupBy(key, "__bucket")
        .agg(F.max_by(F.col("__match"), F.struct(ts, tiebreak)).alias("__last"))
    )
    buckets = e.select(key, "__bucket").distinct()
    w_b = Window.partitionBy(key).orderBy("__bucket")
    carried = (
        buckets.join(per_bucket, [key, "__bucket"], "left")
        .select(
            key,
            "__bucket",
            F.last("__last", ignorenulls=True)
            .over(w_b.rowsBetween(Window.unboundedPreceding, -1))
            .alias("__carried"),
        )
    )
    joined = e.join(carried, [key, "__bucket"], "inner")
    return joined.withColumn(
        out_col, F.coalesce(F.col("__in"), F.col("__carried"))
    ).drop("__bucket", "__match", "__in", "__carried")
