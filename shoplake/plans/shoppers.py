"""One wide row per shopper, for campaigns and customer service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.clickstream import Clicks
from shoplake.plans.dims import profile_snapshot
from shoplake.plans.warehouse import Warehouse
from shoplake.session import materialize

REVENUE = "decimal(38,4)"


def purchases_by_shopper(sales: DataFrame) -> DataFrame:
    """Orders, revenue, last order, returned lines and best category of each buyer.

    ``sales`` is read twice, so it should be a written table."""
    bought = sales.filter("shopper_id is not null")
    revenue = F.coalesce(F.sum("net_vnd"), F.lit(0)).cast(REVENUE)
    totals = bought.groupBy("shopper_id").agg(
        F.count_distinct("order_id").alias("orders"),
        revenue.alias("revenue"),
        F.max("order_date").alias("last_order"),
        F.count_if("is_returned").alias("returned_lines"),
    )
    by_category = bought.groupBy("shopper_id", "category").agg(revenue.alias("spent"))
    best = by_category.groupBy("shopper_id").agg(
        F.min_by("category", F.struct(-F.col("spent"), "category")).alias("top_category")
    )
    return totals.join(best, "shopper_id")


def shopper_report(
    profiles: DataFrame, sales: DataFrame, sessions: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """``profiles`` with what each shopper bought, visited and charged back.

    Every source is reduced to one row per shopper before it is joined, so none
    multiplies another.  Guests and accounts without a profile give no row."""
    visits = sessions.filter("shopper_id is not null").groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("session_end").alias("last_seen")
    )
    disputed = payments.filter("chargeback").select("order_id")
    chargebacks = (
        disputed.join(orders.filter("shopper_id is not null").select("order_id", "shopper_id"), "order_id")
        .groupBy("shopper_id")
        .agg(F.count(F.lit(1)).alias("chargebacks"))
    )
    found = profiles.select("shopper_id", "tier", "province_code")
    for part in (purchases_by_shopper(sales), visits, chargebacks):
        found = found.join(part, "shopper_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(
        "shopper_id",
        "tier",
        "province_code",
        number("orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        "last_order",
        number("returned_lines"),
        "top_category",
        number("sessions"),
        "last_seen",
        number("chargebacks"),
    )


def shopper_360(spark: SparkSession, base: str) -> DataFrame:
    """Profile, purchases, returns, web visits and chargebacks of every current shopper."""
    wh = Warehouse(spark, base)
    columns = ["shopper_id", "order_id", "order_date", "category", "net_vnd", "is_returned"]
    return shopper_report(
        profile_snapshot(wh.raw.shoppers, wh.raw.profile_updates),
        materialize(wh.sales_with_product.select(*columns), "shopper-sales"),
        Clicks(spark, base).sessions,
        wh.raw.payments,
        wh.current_orders,
    )
