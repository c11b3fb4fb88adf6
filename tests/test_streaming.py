"""Streams replayed from arrival-ordered files end equal to the batch jobs."""

import datetime as dt
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.plans.clickstream import Clicks
from shoplake.sources.raw import Tables
from shoplake.streaming import orders as od
from shoplake.plans import warehouse as wh


def _folder(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:10]}"


def _write_feed(df, folder, order_cols, chunks, extra=None):
    staged_path = folder + "-assigned"
    df.withColumn("__c", F.ntile(chunks).over(Window.orderBy(*order_cols))).write.parquet(staged_path)
    staged = df.sparkSession.read.parquet(staged_path)
    for i in range(1, chunks + 1):
        staged.filter(F.col("__c") == i).drop("__c").coalesce(1).write.parquet(f"{folder}/c{i:03d}")
    if extra is not None:
        extra.coalesce(1).write.parquet(f"{folder}/c{chunks + 1:03d}")
    return f"{folder}/*/*.parquet"


def _closing_event(spark, events):
    """A made-up purchase four days after the last event, closing every window."""
    last = events.agg(F.max("event_ts")).collect()[0][0]
    ts = last + dt.timedelta(days=4)
    row = (-1, "__closing__", None, ts, ts, "purchase") + (None,) * 10
    return spark.createDataFrame([row], events.schema)


def test_order_upserts_and_counts(spark, tiny):
    feed = Tables(spark, tiny).shop_orders
    writer = od.OrderUpserts(spark, _folder(spark, "orders"))
    rows = feed.withColumn("__b", F.ntile(3).over(Window.orderBy(F.monotonically_increasing_id())))
    # Arrival order differs from the file order: the last third comes first.
    parts = [rows.filter(F.col("__b") == k).drop("__b") for k in (3, 1, 2)]
    for epoch, part in enumerate(parts):
        writer(part, epoch)
    writer(parts[-1], len(parts) - 1)  # replayed micro-batch is skipped
    expected = wh.upsert_orders(feed)
    got = writer.read()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    counts = {r.status: (r.orders, r.order_total_sum) for r in writer.status_counts().collect()}
    exp = {
        r.status: (r.n, r.t)
        for r in expected.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("order_total"), F.lit(0)).alias("t"))
        .collect()
    }
    assert counts == exp
