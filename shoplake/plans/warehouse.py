"""Core warehouse tables: current orders and lines, the sales and order facts.

Every report over sales reads ``Warehouse.fact_sales`` -- one row per valid
current order line -- so the business rules for "what counts as a sale" live
in one place:

* the current version of an order or line is its row with the greatest
  ``(updated_at, source_lsn)``; repeated deliveries collapse;
* a sale line has ``qty > 0``, a known product, is not cancelled, and its
  current order exists and is not cancelled;
* amounts stay decimal; ``net_vnd`` converts with the exchange rate in force
  on the local (UTC+7) order date.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import normalize_code, top_category
from shoplake.functions.timeparts import local_date, month_start
from shoplake.operators.asof import attach_rate, daily_rates
from shoplake.operators.dedup import latest_per_key
from shoplake.sources.raw import Tables

# Order of versions in both change feeds: update time, then change sequence.
VERSION_ORDER = ["updated_at", "source_lsn"]

FACT_SALES_COLUMNS = [
    "order_id",
    "line_no",
    "shopper_id",
    "product_id",
    "order_ts",
    "order_date",
    "channel",
    "currency",
    "ship_province_code",
    "qty",
    "gross",
    "net",
    "tax",
    "rate",
    "net_vnd",
    "is_returned",
]

UPSERT_ORDER_COLUMNS = [
    "order_id",
    "order_code",
    "shopper_id",
    "order_ts",
    "status",
    "channel",
    "payment_method",
    "currency",
    "ship_province_code",
    "voucher_code",
    "ship_fee",
    "order_total",
    "updated_at",
    "source_lsn",
]


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Latest version of each order, with the status trimmed and lower-cased."""
    latest = latest_per_key(shop_orders, ["order_id"], VERSION_ORDER)
    return latest.withColumn("status", normalize_code("status"))


def upsert_orders(shop_orders: DataFrame) -> DataFrame:
    """Current-state order table: one row per order from the change feed.

    Keeps the full image with the greatest ``(updated_at, source_lsn)``, plus
    ``first_seen_at`` (least ``updated_at``) and ``versions`` (distinct change
    sequence numbers).  The result depends only on the set of rows seen, so
    any batching, ordering or replay of the feed gives the same table.  One
    aggregation keyed by ``order_id``: the distinct count is planned as a
    partial aggregate on ``(order_id, source_lsn)`` and one shuffle.
    """
    image = F.struct(*[F.col(c) for c in UPSERT_ORDER_COLUMNS])
    agg = shop_orders.groupBy("order_id").agg(
        F.max_by(image, F.struct(*VERSION_ORDER)).alias("img"),
        F.min("updated_at").alias("first_seen_at"),
        F.count_distinct("source_lsn").alias("versions"),
    )
    out = agg.select(
        *[
            F.col(f"img.{c}").alias(c) if c != "order_id" else F.col("order_id")
            for c in UPSERT_ORDER_COLUMNS
        ],
        "first_seen_at",
        "versions",
    )
    return out.withColumn("status", normalize_code("status"))


def current_lines(order_lines: DataFrame) -> DataFrame:
    """Latest version of each ``(order_id, line_no)``.

    Lines are clustered by ``order_id`` alone: that distribution satisfies
    the per-line window and is the one the join to orders needs, so the
    lines are shuffled once instead of twice.
    """
    clustered = order_lines.repartition("order_id")
    return latest_per_key(clustered, ["order_id", "line_no"], VERSION_ORDER)


def product_categories(products: DataFrame) -> DataFrame:
    """``product_id`` with its top-level category, name, brand and unit cost."""
    return products.select(
        "product_id",
        top_category("category_path").alias("category"),
        "product_name",
        "brand",
        "unit_cost",
        "list_price",
    )


def sale_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    fx_rates: DataFrame,
    rates: DataFrame | None = None,
    last_rate_day=None,
) -> DataFrame:
    """Valid current order lines with order attributes and amounts.

    ``orders`` and ``lines`` are the current versions.  The result carries the
    fact columns plus order context used by reports (status, voucher, payment
    method, unit price, discount).  ``rates`` is an already built
    ``daily_rates`` table; when omitted it is derived from ``fx_rates``.
    """
    o = orders.filter(F.col("status") != F.lit("cancelled")).select(
        "order_id",
        "shopper_id",
        "order_ts",
        "status",
        "channel",
        "currency",
        "ship_province_code",
        "voucher_code",
        "payment_method",
    )
    l = lines.filter(
        (F.col("qty") > 0) & (F.col("line_status") != F.lit("cancelled"))
    ).select(
        "order_id",
        "line_no",
        "product_id",
        "qty",
        "unit_price",
        "discount_amount",
        "tax_rate",
        "line_status",
    )
    known = products.select("product_id")
    joined = l.join(known, "product_id", "left_semi").join(o, "order_id", "inner")
    gross = F.col("qty") * F.col("unit_price")
    net = F.col("gross") - F.coalesce(F.col("discount_amount"), F.lit(0))
    with_amounts = (
        joined.withColumn("order_date", local_date("order_ts"))
        .withColumn("gross", gross)
        .withColumn("net", net)
        .withColumn("tax", F.col("net") * F.col("tax_rate"))
        .withColumn(
            "is_returned",
            (F.col("line_status") == F.lit("returned"))
            | (F.col("status") == F.lit("returned")),
        )
    )
    if rates is None:
        rates = daily_rates(fx_rates)
    rated = attach_rate(
        with_amounts, rates, F.col("currency"), F.col("order_date"), last_day=last_rate_day
    )
    return rated.withColumn("net_vnd", F.col("net") * F.col("rate"))


def fact_sales_columns(sales: DataFrame) -> DataFrame:
    return sales.select(*FACT_SALES_COLUMNS)


def fact_orders(
    orders: DataFrame,
    sales: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """One row per current order with line totals, payments and shipments.

    Orders without sale lines (cancelled ones included) get zero totals.  Each
    side is aggregated by ``order_id`` before the joins, so the joins only
    meet one row per order and reuse the ``order_id`` partitioning.
    """
    line_totals = sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("net").alias("net"),
        F.sum("net_vnd").alias("net_vnd"),
    )
    pay = payments.groupBy("order_id").agg(
        F.sum(
            F.when(F.col("outcome") == F.lit("captured"), F.col("amount"))
        ).alias("captured"),
        F.sum(
            F.when(F.col("outcome") == F.lit("refunded"), F.col("amount"))
        ).alias("refunded"),
    )
    ship = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.max("delivered_ts").alias("delivered_at"),
    )
    zero = F.lit(0)
    out = (
        orders.select(
            "order_id",
            "shopper_id",
            "order_ts",
            local_date("order_ts").alias("order_date"),
            "status",
            "channel",
            "currency",
            "order_total",
            "ship_fee",
            "ship_province_code",
            "voucher_code",
        )
        .join(line_totals, "order_id", "left")
        .join(pay, "order_id", "left")
        .join(ship, "order_id", "left")
    )
    return out.select(
        "order_id",
        "shopper_id",
        "order_date",
        "status",
        "channel",
        "currency",
        "order_total",
        "ship_fee",
        F.coalesce("lines", zero.cast("bigint")).alias("lines"),
        F.coalesce("units", zero.cast("bigint")).alias("units"),
        F.coalesce("net", zero.cast("decimal(34,2)")).cast("decimal(34,2)").alias("net"),
        F.coalesce("net_vnd", zero.cast("decimal(38,4)")).alias("net_vnd"),
        F.coalesce("captured", zero.cast("decimal(24,2)")).alias("captured"),
        F.coalesce("refunded", zero.cast("decimal(24,2)")).alias("refunded"),
        F.coalesce("shipments", zero.cast("bigint")).alias("shipments"),
        "delivered_at",
        # context used by order-level reports, dropped by the fact writer
        "order_ts",
        "ship_province_code",
        "voucher_code",
    )


FACT_ORDERS_COLUMNS = [
    "order_id",
    "shopper_id",
    "order_date",
    "status",
    "channel",
    "currency",
    "order_total",
    "ship_fee",
    "lines",
    "units",
    "net",
    "net_vnd",
    "captured",
    "refunded",
    "shipments",
    "delivered_at",
]


class Warehouse:
    """Lazily built warehouse tables over one drop of raw feeds.

    Properties return DataFrames whose plans are built once per handle; no
    data is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.raw = Tables(spark, base)

    @cached_property
    def current_orders(self) -> DataFrame:
        return current_orders(self.raw.shop_orders)

    @cached_property
    def current_lines(self) -> DataFrame:
        return current_lines(self.raw.order_lines)

    @cached_property
    def sale_lines(self) -> DataFrame:
        return sale_lines(
            self.current_orders,
            self.current_lines,
            self.raw.products,
            self.raw.fx_rates,
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales_columns(self.sale_lines)

    @cached_property
    def sales_with_product(self) -> DataFrame:
        """Sale lines with the product's top-level category and attributes."""
        return self.sale_lines.join(
            product_categories(self.raw.products), "product_id", "left"
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(
            self.current_orders,
            self.sale_lines,
            self.raw.payments,
            self.raw.shipments,
        )

    @cached_property
    def provinces(self) -> DataFrame:
        # 63 provinces: a fixed reference table, safe to broadcast.
        return F.broadcast(self.raw.provinces)


def area_of(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``area`` of the line's ship province; 'unknown' when unmatched."""
    p = provinces.select(
        F.col("province_code").alias("ship_province_code"),
        F.col("area").alias("__area"),
    )
    return sales.join(p, "ship_province_code", "left").withColumn(
        "area", F.coalesce(F.col("__area"), F.lit("unknown"))
    ).drop("__area")


def order_month(c: str = "order_date"):
    return month_start(c)
