"""Daily traffic metrics that are kept up to date as events arrive, late ones too.

A new event changes the figures of its own day.  It can also change which event
opens a session, but only its own status and that of events up to half an hour
later, because nothing else looks back at it.  So the days to recompute are those
of the new events and of half an hour after them, and each is recomputed from its
own events and the last half hour before it.  Events are kept by week, so that
only the weeks around these days are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.functions.timeparts import local_date, utc_date
from shoplake.operators.conform import write_table
from shoplake.operators.sessions import assign_sessions
from shoplake.plans.clickstream import SESSION_GAP_MINUTES, Clicks, clean_events, daily_traffic_report, validate_events
from shoplake.session import materialize, run_folder
from shoplake.sources.raw import Tables
from shoplake.streaming.sinks import EpochTable

METRICS = ["visitors", "events", "purchases", "sessions", "shoppers"]


def _day_after_gap() -> Column:
    return local_date(F.col("event_ts") + F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"))


def _week(day: Column | str) -> Column:
    return F.trunc(day, "week")


def _within(date: Column | str, days: Iterable[dt.date]) -> Column:
    """Whether ``date`` is one of ``days``, told by runs of days without a gap."""
    ordered = sorted(set(days))
    firsts = [d for at, d in enumerate(ordered) if not at or ordered[at - 1] < d - dt.timedelta(days=1)]
    lasts = [d for at, d in enumerate(ordered) if d == ordered[-1] or ordered[at + 1] > d + dt.timedelta(days=1)]
    date = F.col(date) if isinstance(date, str) else date
    return reduce(or_, [date.between(*run) for run in zip(firsts, lasts)], F.lit(False))


def _on(days: Iterable[dt.date]) -> Column:
    """Whether an event is of ``days``; other weeks are not read."""
    weeks = {d - dt.timedelta(days=d.weekday()) for d in days}
    return F.col("event_week").isin(weeks) & _within("event_date", days)


def metrics_of(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Metrics of ``days``.  ``events`` holds these days and the half hour before
    each, with ``arrived``, the UTC date on which an event first came."""
    e = assign_sessions(events, gap_minutes=SESSION_GAP_MINUTES).filter(_within("event_date", days))
    e = materialize(e.select("event_date", "visitor_id", "event_type", "is_session_start", "shopper_id", "arrived"), "judged-events")
    per_visitor = e.groupBy("event_date", "visitor_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        F.count(F.when(F.col("is_session_start"), 1)).alias("sessions"),
        F.collect_set("arrived").alias("arrived"),
    )
    total = lambda c: F.sum(c).cast("bigint").alias(c)
    by_day = per_visitor.groupBy("event_date").agg(F.count(F.lit(1)).alias("visitors"), *map(total, ("events", "purchases", "sessions")))
    arrivals = per_visitor.select("event_date", F.explode("arrived").alias("arrived")).distinct().groupBy("event_date").agg(
        F.count(F.lit(1)).alias("updates"), F.max("arrived").alias("last_update"))
    shoppers = e.filter("shopper_id is not null").select("event_date", "shopper_id").distinct().groupBy("event_date").agg(
        F.count(F.lit(1)).alias("shoppers"))
    found = by_day.join(arrivals, "event_date").join(shoppers, "event_date", "left").fillna(0, ["shoppers"])
    return found.select("event_date", *METRICS, "updates", "last_update")


class TrafficTable:
    """The metrics under ``root``, with the narrow events that they are made of."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events = EpochTable(spark, f"{root}/events", ["event_week"])
        self.path = f"{root}/metrics"

    def apply(self, number: int, raw_events: DataFrame) -> list[dt.date]:
        """Add the raw rows of batch ``number`` and recompute the days that they
        change, which are returned.  Numbers grow with the arrival; applying a
        batch again changes nothing."""
        new = clean_events(validate_events(raw_events)).select(
            "event_id", "visitor_id", "event_ts", "event_type", "shopper_id", "event_date", utc_date("received_ts").alias("arrived"))
        new = materialize(new.withColumn("event_week", _week("event_date")), "new-events")
        days = {row[0] for row in new.select("event_date").distinct().collect()}
        known = self.events.read_before(number)
        if known is not None:  # a repeated delivery has the day of the first one
            new = new.join(known.filter(_on(days)).select("event_id"), "event_id", "left_anti")
        self.events.write(new, number)
        try:
            added = self.spark.read.parquet(self.events.path).filter(F.col("batch_id") == number)
        except AnalysisException:  # no event has come yet
            return []
        both = F.explode(F.array("event_date", _day_after_gap()))
        touched = sorted(row[0] for row in added.select(both).distinct().collect())
        if touched:
            near = _on(touched) | (_on({d - dt.timedelta(days=1) for d in touched}) & _within(_day_after_gap(), touched))
            write_table(metrics_of(self.events.read().filter(near), touched), self.path, ["event_date"])
        return touched

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("event_date", *METRICS, "updates", "last_update")


def compared_with_full(kept: DataFrame, full: DataFrame) -> DataFrame:
    """``kept`` with ``matches_full``: whether all its metrics are those of ``full``."""
    whole = full.select("event_date", F.struct(*METRICS).alias("whole"))
    same = F.struct(*METRICS) == F.col("whole")
    return kept.join(whole, "event_date", "full").withColumn("matches_full", F.coalesce(same, F.lit(False))).drop("whole")


def incremental_traffic_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic after all arrivals, quarter by quarter, compared with a full
    recomputation.  Days of arrival that wait together are applied together; each
    still counts as an update of its own."""
    raw = Tables(spark, base).web_events
    table = TrafficTable(spark, run_folder(spark, "traffic"))
    quarter = F.date_trunc("quarter", "received_ts")
    for number, (start,) in enumerate(sorted(raw.select(quarter).distinct().collect())):
        table.apply(number, raw.filter(quarter == F.lit(start)))
    clicks = Clicks(spark, base)
    return compared_with_full(table.read(), daily_traffic_report(clicks.events, clicks.sessions))
