"""Report rules at their boundaries, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.plans.customers import lapsed_report
from shoplake.plans.quality import reconcile_order_totals_report, reconcile_payments_report
from shoplake.plans.sales import abc_classes_report, discount_band_report

UTC = dt.timezone.utc
D = Decimal


def test_reconcile_totals_tolerance_and_labels(spark):
    orders = spark.createDataFrame(
        [
            (1, "VND", D("100.01"), D("0.00")),  # exactly 0.01 over: match
            (2, "VND", D("100.02"), D("0.00")),  # 0.02 over: mismatch
            (3, "VND", None, D("5.00")),  # no total
            (4, "USD", D("5.00"), D("5.00")),  # no lines
            (5, "VND", D("10.00"), None),  # only a cancelled line, null fee counts 0
        ],
        "order_id bigint, currency string, order_total decimal(14,2), ship_fee decimal(12,2)",
    )
    lines = spark.createDataFrame(
        [
            (1, 1, D("50.00"), None, "ok"),
            (2, 1, D("50.00"), None, "ok"),
            (3, 1, D("50.00"), D("1.00"), "ok"),
            (5, 1, D("10.00"), None, "cancelled"),
        ],
        "order_id bigint, qty int, unit_price decimal(12,2), discount_amount decimal(12,2), line_status string",
    ).withColumn("qty", F.lit(2))
    out = {r.order_id: (r.label, r.diff) for r in reconcile_order_totals_report(orders, lines).collect()}
    assert out[1] == ("match", D("0.01"))
    assert out[2] == ("mismatch", D("0.02"))
    assert out[3][0] == "no_total"
    assert out[4][0] == "no_lines"
    assert out[5] == ("mismatch", D("10.00"))


def test_payment_states_first_match_wins(spark):
    orders = spark.createDataFrame(
        [(1, "cancelled", D("10.00")), (2, "paid", D("10.00")), (3, "paid", None),
         (4, "paid", D("10.00")), (5, "paid", D("10.00")), (6, "paid", D("10.00"))],
        "order_id bigint, status string, order_total decimal(14,2)",
    )
    payments = spark.createDataFrame(
        [(3, "captured", D("4.00")), (4, "captured", D("10.01")), (5, "captured", D("9.00")),
         (6, "captured", D("12.00")), (6, "declined", None), (99, "captured", D("1.00"))],
        "order_id bigint, outcome string, amount decimal(14,2)",
    )
    out = {r.order_id: r.state for r in reconcile_payments_report(orders, payments).collect()}
    assert out == {1: "cancelled_unpaid", 2: "unpaid", 3: "unknown_total", 4: "paid",
                   5: "underpaid", 6: "overpaid"}


def test_abc_share_of_exactly_eighty_percent_is_b(spark):
    sales = spark.createDataFrame(
        [(1, D("80.0000")), (2, D("15.0000")), (3, D("4.0000")), (4, D("1.0000")), (5, D("0.0000"))],
        "product_id bigint, net_vnd decimal(38,4)",
    )
    out = {r.product_id: (r.rank, r["class"]) for r in abc_classes_report(sales).collect()}
    assert out[1] == (1, "A")
    assert out[2] == (2, "B")  # 80 of 100 ranked earlier: exactly 0.80
    assert out[3] == (3, "C")  # 95 earlier: exactly 0.95
    assert out[5] == (5, "C")


def test_discount_band_edges(spark):
    rows = [
        (D("100.00"), D("100.00"), None, D("1.00"), " ", 1),  # no discount, blank voucher
        (D("100.00"), D("90.00"), D("10.00"), D("1.00"), "V1", 1),  # 0.10 exactly: light
        (D("100.00"), D("75.00"), D("25.00"), D("1.00"), None, 1),  # 0.25 exactly: medium
        (D("100.00"), D("74.99"), D("25.01"), D("1.00"), None, 1),  # deep
        (D("0.00"), D("0.00"), None, D("1.00"), None, 1),  # gross 0: excluded
    ]
    df = spark.createDataFrame(
        rows,
        "gross decimal(23,2), net decimal(24,2), discount_amount decimal(12,2), rate decimal(14,2), "
        "voucher_code string, qty int",
    ).withColumn("net_vnd", F.col("net") * F.col("rate"))
    out = {(r.band, r.voucher): r.lines for r in discount_band_report(df).collect()}
    assert out == {("none", False): 1, ("light", True): 1, ("medium", False): 1, ("deep", False): 1}


def test_lapsed_boundary_of_180_days(spark):
    last_day = dt.date(2025, 12, 31)  # as_of is 2026-01-01
    sales = spark.createDataFrame(
        [
            (1, last_day),
            (2, dt.date(2025, 7, 5)),  # exactly 180 days before as_of: active
            (3, dt.date(2025, 7, 4)),  # 181 days: lapsed
        ],
        "shopper_id bigint, order_date date",
    )
    shoppers = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i in (1, 2, 3, 4)],
        "shopper_id bigint, signup_ts timestamp",
    )
    out = {r.shopper_id: (r.label, r.days_since) for r in lapsed_report(shoppers, sales).collect()}
    assert out == {3: ("lapsed", 181), 4: ("never_bought", None)}
