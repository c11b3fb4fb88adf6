"""Point-in-time lookups without range joins.

Spark has no as-of join.  Two exact rewrites keep an equality key so the join
is a plain hash or sort-merge join:

* ``daily_rates`` turns a sparse quote table (weekdays, gaps) into one row per
  currency and calendar day carrying the last quote forward.  Its size is
  bounded by currencies times days in the quote range, not by the facts, so it
  is broadcast.  Facts dated after the last quote look up the last quote day.
* ``lookup_version`` joins facts to type-2 versions on the entity key and
  keeps the version whose ``[valid_from, valid_to)`` holds the fact time.
  Versions of one key never overlap, so at most one matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """One row per (currency, day) from the first quote to the last quote day.

    Columns: ``currency``, ``day``, ``rate_date`` (the quote in force), ``rate``,
    plus ``last_day``: the latest quote day of all currencies.  Exact repeated
    quotes count once; if a day has two different quotes the larger wins,
    which keeps the result deterministic.
    """
    quotes = (
        fx_rates.select("currency", "rate_date", F.col("vnd_per_unit").alias("rate"))
        .groupBy("currency", "rate_date")
        .agg(F.max("rate").alias("rate"))
    )
    last_day = quotes.agg(F.max("rate_date")).scalar()
    days = (
        quotes.groupBy("currency")
        .agg(F.min("rate_date").alias("first_day"))
        .withColumn("last_day", last_day)
        .select(
            "currency",
            "last_day",
            F.explode(F.sequence("first_day", "last_day")).alias("day"),
        )
    )
    filled = days.join(
        quotes.withColumnRenamed("rate_date", "day").withColumn(
            "rate_date", F.col("day")
        ),
        ["currency", "day"],
        "left",
    )
    w = (
        Window.partitionBy("currency")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.select(
        "currency",
        "day",
        "last_day",
        F.last("rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("rate", ignorenulls=True).over(w).alias("rate"),
    )


def attach_rate(
    facts: DataFrame,
    rates: DataFrame,
    currency: Column,
    on_date: Column,
    home_currency: str = "VND",
    last_day=None,
) -> DataFrame:
    """Add ``rate`` and ``rate_date``: the quote in force on ``on_date``.

    The home currency converts at 1 with ``rate_date = on_date``.  A currency
    or date before its first quote gets nulls.  ``rates`` is the bounded
    output of ``daily_rates`` and is broadcast.  ``last_day`` (the latest
    quote day) may be given when already known; otherwise it is a scalar
    subquery over ``rates``.
    """
    if last_day is None:
        last_day = rates.agg(F.max("last_day")).scalar()
    else:
        last_day = F.lit(last_day)
    keyed = (
        facts.withColumn("__cur", currency)
        .withColumn("__on", on_date)
        .withColumn(
            "__day",
            F.when(F.col("__on").isNotNull(), F.least(F.col("__on"), last_day)),
        )
    )
    r = F.broadcast(
        rates.select(
            F.col("currency").alias("__cur"),
            F.col("day").alias("__day"),
            F.col("rate_date").alias("__rate_date"),
            F.col("rate").alias("__rate"),
        )
    )
    joined = keyed.join(r, ["__cur", "__day"], "left")
    home = F.col("__cur") == F.lit(home_currency)
    return joined.withColumn(
        "rate",
        F.when(home, F.lit(1).cast("decimal(14,2)")).otherwise(F.col("__rate")),
    ).withColumn(
        "rate_date",
        F.when(home, F.col("__on")).otherwise(F.col("__rate_date")),
    ).drop("__cur", "__on", "__day", "__rate_date", "__rate")


def lookup_version(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left-join each fact to the version of ``key`` valid at time ``at``.

    A version covers ``valid_from <= at < valid_to``; a null ``valid_to`` is an
    open end.  A fact exactly at ``valid_to`` belongs to the next version.
    The join keeps the entity key as an equality, so Spark plans a hash or
    sort-merge join rather than a nested loop.
    """
    v = versions.withColumnRenamed(key, "__vkey")
    cond = (
        (F.col(key) == F.col("__vkey"))
        & (F.col(valid_from) <= F.col(at))
        & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    )
    return facts.join(v, cond, "left").drop("__vkey")
