"""Cases at the edge of a rule, and ranks over inputs that span many slices."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators.ranking import global_rank
from shoplake.plans.dims import price_check_report
from shoplake.plans.sales import abc_classes_report, brand_share_report
from shoplake.sources.exports import read_export, split_exports, write_exports
from shoplake.sources.schemas import SHOP_ORDERS


def test_global_rank_keeps_every_row_of_a_large_wide_table(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("extra")
    )
    ranked = global_rank(df, ["g"], [F.col("v").asc()]).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("rank").alias("ranks"), F.max("rank").alias("last"), F.count_distinct("extra").alias("rows")
    )
    assert [tuple(r)[1:] for r in ranked.collect()] == [(100_000,) * 4] * 3


def test_a_prior_share_of_exactly_four_fifths_is_class_b(spark):
    rows = [(1, Decimal("2.4")), (2, Decimal("0.45")), (3, Decimal("0.15"))]
    sales = spark.createDataFrame(rows, "product_id long, net_vnd decimal(38,4)")
    got = {r.product_id: r["class"] for r in abc_classes_report(sales).collect()}
    assert got == {1: "A", 2: "B", 3: "C"}


def test_a_catalog_price_of_zero_is_a_price(spark):
    ts = dt.datetime(2025, 1, 2)
    lines = spark.createDataFrame(
        [(1, 1, 5, ts, Decimal(3), "VND"), (2, 1, 6, ts, Decimal(3), "VND")],
        "order_id long, line_no int, product_id long, order_ts timestamp, unit_price decimal(12,2), currency string",
    )
    history = spark.createDataFrame(
        [(5, Decimal(0), dt.datetime(2024, 1, 1), None)],
        "product_id long, effective_price decimal(12,2), valid_from timestamp, valid_to timestamp",
    )
    got = {r.order_id: (r.ratio, r.flag) for r in price_check_report(lines, history).collect()}
    assert got == {1: (None, "ok"), 2: (None, "no_price")}


def test_brands_keep_inner_spaces_and_ignore_case(spark):
    day = dt.date(2025, 1, 2)
    rows = [("c", day, " Áo  Dài", Decimal(1)), ("c", day, "áo  dài ", Decimal(2)), ("c", day, None, Decimal(1))]
    df = spark.createDataFrame(rows, "category string, order_date date, brand string, net_vnd decimal(38,4)")
    assert {r.brand: int(r.revenue) for r in brand_share_report(df).collect()} == {"áo  dài": 3, "unknown": 1}


def test_malformed_export_lines_go_to_quarantine(spark, tmp_path):
    row = {f.name: None for f in SHOP_ORDERS.fields} | {"order_id": 7, "status": "paid"}
    write_exports(spark.createDataFrame([tuple(row.values())], SHOP_ORDERS), f"{tmp_path}/csv", f"{tmp_path}/json")
    (tmp_path / "json" / "broken.json").write_text('{"order_id": 8, "sta\n')  # made up: a cut-off line
    good, bad = split_exports(read_export(spark, f"{tmp_path}/json", "json"))
    assert [r.order_id for r in good.collect()] == [7]
    assert [r.corrupt_record for r in bad.collect()] == ['{"order_id": 8, "sta']
