"""What price promotions sell, beside the regular pace of their products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparts import MICROS_PER_DAY
from shoplake.operators.asof import lookup_version
from shoplake.plans.dims import price_history
from shoplake.plans.warehouse import Warehouse

SPAN = (dt.date(2024, 1, 1), dt.date(2026, 1, 1))


def _micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def promotion_report(history: DataFrame, sales: DataFrame, span: tuple[dt.date, dt.date] = SPAN) -> DataFrame:
    """One row for each price version with a sale price that lasts within ``span``.

    Versions of a product don't overlap, so its time and units outside promotions
    are those of the whole span less those of its promotions."""
    first, last = map(_micros, span)
    start = F.greatest(F.unix_micros("valid_from"), F.lit(first))
    end = F.least(F.coalesce(F.unix_micros("valid_to"), F.lit(last)), F.lit(last))
    promotions = history.filter("sale_price is not null").withColumn("time", end - start).filter("time > 0")
    sold = sales.filter(F.unix_micros("order_ts").between(first, last - 1)).select("product_id", "order_ts", "qty", "net_vnd")
    during = lookup_version(sold, promotions.select("product_id", "version", "valid_from", "valid_to"), "product_id", "order_ts")
    # One row for each promotion, and one without a version for the regular sales.
    units = during.groupBy("product_id", "version").agg(F.sum("qty").cast("long").alias("units"), F.sum("net_vnd").alias("revenue"))
    regular = units.filter("version is null").select("product_id", F.col("units").alias("regular_units"))
    promoted = promotions.groupBy("product_id").agg(F.sum("time").alias("promoted"))

    days = lambda micros: F.col(micros).cast("double") / MICROS_PER_DAY
    outside: Column = F.nullif(F.lit(last - first) - F.col("promoted"), F.lit(0))
    pace = F.coalesce("regular_units", F.lit(0)) / (outside / MICROS_PER_DAY)
    found = promotions.join(units, ["product_id", "version"], "left").join(promoted, "product_id").join(regular, "product_id", "left")
    found = found.withColumns({"days": days("time"), "units": F.coalesce("units", F.lit(0)), "regular_daily_units": pace})
    return found.select(
        "product_id",
        "version",
        "sale_price",
        "days",
        "units",
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        "regular_daily_units",
        (F.try_divide(F.col("units") / F.col("days"), "regular_daily_units") - 1).alias("uplift"),
    )


def promotion_impact(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue of every promotion against the product's regular pace."""
    wh = Warehouse(spark, base)
    return promotion_report(price_history(wh.raw.products, wh.raw.price_changes), wh.fact_sales)
