"""Conforming raw columns, typed event properties, and plan shapes of reports."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from shoplake.operators.conform import conform, typed_json
from shoplake.plans import clickstream, sales
from shoplake.plans.warehouse import Warehouse


def test_conform_trims_casts_and_names_failures(spark):
    # Made-up raw export rows: a blank string, a failed cast, Vietnamese text.
    raw = spark.createDataFrame(
        [(" 12 ", " Hà Nội ", "3.50"), ("", "  ", "abc"), ("x1", "Huế", None)],
        "id string, city string, fee string",
    )
    out = conform(
        raw, {"order_id": ("id", "bigint"), "city": ("city", "string"), "fee": ("fee", "decimal(12,2)")}
    ).collect()
    assert (out[0].order_id, out[0].city, str(out[0].fee), out[0].cast_errors) == (12, "Hà Nội", "3.50", [])
    assert (out[1].order_id, out[1].city, out[1].fee, out[1].cast_errors) == (None, None, None, ["fee"])
    assert (out[2].order_id, out[2].cast_errors) == (None, ["order_id"])


def test_typed_props_keep_bad_rows(spark):
    # Made-up event properties, one of them cut off.
    df = spark.createDataFrame([('{"ua":"x","ab":"B"}',), ('{"ua":"y', ), (None,)], "props string")
    out = df.select(typed_json("props", "ua string, ab string").alias("p")).collect()
    assert out[0].p.ab == "B"
    assert out[1].p is None or out[1].p.ua is None
    assert len(out) == 3


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_push_filters(spark):
    base = os.path.join(data_root(), "sf0.001")
    wh = Warehouse(spark, base)
    flagship = _physical(sales.sales_by_month_area(spark, base))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in flagship
    filtered = _physical(wh.raw.shop_orders.filter(F.col("channel") == "web").select("order_id"))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,web)]" in filtered
    assert "ReadSchema: struct<order_id:bigint,channel:string>" in filtered
    sessions = _physical(clickstream.sessionize_web_events(spark, base))
    assert "CartesianProduct" not in sessions and "BroadcastNestedLoopJoin" not in sessions


def test_events_for_daily_partitions_are_shuffled_once(spark):
    validated = clickstream.validate_events(Warehouse(spark, os.path.join(data_root(), "odd")).raw.web_events)
    by_day, expected = clickstream.clean_events_by_day(validated), clickstream.clean_events(validated)
    assert _physical(by_day).count("Exchange hashpartitioning") == 1
    assert by_day.columns == expected.columns
    assert by_day.exceptAll(expected).count() == 0 and expected.exceptAll(by_day).count() == 0
