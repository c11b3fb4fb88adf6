"""Incrementally maintained views equal their full recomputation."""

import datetime as dt
import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.conform import write_table
from shoplake.plans.dims import ShopperHistoryTable, shopper_history
from shoplake.plans.traffic import TrafficTable
from shoplake.sources.raw import Tables
from shoplake.sources.schemas import WEB_EVENTS


def _folder(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:10]}"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_traffic_recomputes_only_what_late_events_change(spark):
    """Made-up events: a late one joins two sessions across midnight."""
    midnight = dt.datetime(2025, 3, 1, 17, tzinfo=dt.timezone.utc)  # local time is seven hours ahead

    def rows(*events):
        made = [(i, who, None, midnight + dt.timedelta(minutes=m), midnight + dt.timedelta(days=day), kind) + (None,) * 10
                for i, who, m, day, kind in events]
        return spark.createDataFrame(made, WEB_EVENTS)

    first = rows((1, "v", -20, 1, "search"), (2, "v", 25, 1, "purchase"), (3, "v", 3000, 1, "search"), (4, "w", 5, 1, "odd"))
    late = rows((5, "v", 5, 3, "search"), (2, "v", 25, 3, "purchase"))
    table = TrafficTable(spark, _folder(spark, "traffic"))
    one, two, three = (dt.date(2025, 3, d) for d in (1, 2, 3))
    assert table.apply(0, first) == [one, two, three + dt.timedelta(days=1)]
    before = {r.event_date: r for r in table.read().collect()}
    assert (before[two].sessions, before[two].updates) == (1, 1)
    for _ in range(2):
        assert table.apply(1, late) == [two]
        after = {r.event_date: tuple(r)[1:] for r in table.read().collect()}
        assert after[two] == (1, 2, 1, 0, 0, 2, dt.date(2025, 3, 4))
        assert after[one] == tuple(before[one])[1:]


def test_traffic_of_many_days_makes_few_folders_of_events(spark):
    """Made-up events of 60 days, with a gap of some days among them."""
    start = dt.datetime(2025, 3, 3, 3, tzinfo=dt.timezone.utc)
    days = [d for d in range(70) if not 20 <= d < 30]
    made = [(d, "v", None, start + dt.timedelta(days=d), start + dt.timedelta(days=d), "search") + (None,) * 10 for d in days]
    folder = _folder(spark, "traffic")
    table = TrafficTable(spark, folder)
    assert table.apply(0, spark.createDataFrame(made, WEB_EVENTS)) == [start.date() + dt.timedelta(days=d) for d in days]
    assert [r.events for r in table.read().collect()] == [1] * 60
    assert len([name for name in os.listdir(f"{folder}/events") if name.startswith("event_")]) == 9


def test_few_rows_of_many_partitions_are_written_by_several_tasks(spark):
    path = _folder(spark, "table")
    write_table(spark.range(40).withColumn("day", F.col("id") % 20), path, ["day"])
    writers = {name.split("-")[1] for _, _, files in os.walk(path) for name in files if name.startswith("part-")}
    assert len(writers) > 1 and spark.read.parquet(path).count() == 40


def test_shopper_history_rebuilds_late_changes(spark, tiny):
    t = Tables(spark, tiny)
    updates = t.profile_updates
    # Deliver changes by ingestion time: a late change of an old state arrives last.
    ordered = updates.withColumn("__b", F.ntile(3).over(Window.orderBy("ingested_at", "update_id")))
    table = ShopperHistoryTable(spark, _folder(spark, "history"))
    for b in range(1, 4):
        table.apply(
            t.shoppers,
            ordered.filter(F.col("__b") <= b).drop("__b"),
            ordered.filter(F.col("__b") == b).drop("__b"),
        )
    full = shopper_history(t.shoppers, updates)
    got = table.read()
    assert _same(got, full)
