"""Invariants that hold on any drop: totals are preserved and nothing is lost."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from shoplake.plans import clickstream, dims, quality, sales
from shoplake.plans.warehouse import Warehouse

DROPS = ["sf0.001", "odd"]


def _sum(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


@pytest.mark.parametrize("drop", DROPS)
def test_rollup_levels_and_cube_sum_to_total(spark, drop):
    base = os.path.join(data_root(), drop)
    wh = Warehouse(spark, base)
    total = _sum(wh.fact_sales, "net_vnd")
    rolled = sales.sales_rollup_geo_time(spark, base)
    for level in ("year", "province", "area", "total"):
        assert _sum(rolled.filter(F.col("level") == level), "revenue") == total
    cube = sales.sales_cube_channel_category(spark, base)
    for gid in (0, 1, 2, 3):
        assert _sum(cube.filter(F.col("grouping_id") == gid), "revenue") == total
    monthly = sales.sales_by_month_area(spark, base)
    assert _sum(monthly, "revenue") == total
    pivot = sales.sales_pivot_channel_by_month(spark, base)
    assert _sum(pivot, "total") == total


@pytest.mark.parametrize("drop", DROPS)
def test_validation_keeps_every_line(spark, drop):
    base = os.path.join(data_root(), drop)
    lines = quality.load_order_lines(spark, base)
    raw = Warehouse(spark, base).raw.order_lines.select("order_id", "line_no").distinct().count()
    assert lines.count() == raw
    assert lines.filter(F.col("accepted") != (F.size("failed_rules") == 0)).count() == 0
    validated = clickstream.validate_events(Warehouse(spark, base).raw.web_events)
    assert validated.count() == Warehouse(spark, base).raw.web_events.count()


@pytest.mark.parametrize("drop", DROPS)
def test_versions_never_overlap(spark, drop):
    base = os.path.join(data_root(), drop)
    for history, key in (
        (dims.build_dim_shopper_scd2(spark, base), "shopper_id"),
        (dims.build_product_price_history(spark, base), "product_id"),
    ):
        w = Window.partitionBy(key).orderBy("version")
        nxt = history.withColumn("next_from", F.lead("valid_from").over(w))
        bad = nxt.filter(
            (F.col("valid_to").isNull() & F.col("next_from").isNotNull())
            | (F.col("valid_to") != F.col("next_from"))
            | (F.col("valid_from") > F.col("valid_to"))
        )
        assert bad.count() == 0
        assert history.groupBy(key).agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open")).filter(
            F.col("open") != 1
        ).count() == 0


@pytest.mark.parametrize("drop", DROPS)
def test_sessions_cover_every_event(spark, drop):
    base = os.path.join(data_root(), drop)
    c = clickstream.Clicks(spark, base)
    assert _sum(c.sessions, "events") == c.events.count()
    funnel = clickstream.conversion_funnel(spark, base)
    assert _sum(funnel, "sessions") == c.sessions.count()
    bad = funnel.filter(
        (F.col("reached_cart") > F.col("reached_view"))
        | (F.col("reached_checkout") > F.col("reached_cart"))
        | (F.col("reached_purchase") > F.col("reached_checkout"))
    )
    assert bad.count() == 0
