"""Monthly revenue as known when the month closed, beside what is known now.

Both change feeds carry update times, so any past state can be told from them.
An order counts in the months that its versions name, usually one.  For each of
these its rows from before the close are taken, and for the present all rows:
one pass over the feeds answers for every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparts import LOCAL_OFFSET_MICROS, MICROS_PER_DAY, local_date, month_start
from shoplake.plans.warehouse import current_lines, current_orders, sale_lines
from shoplake.sources.raw import Tables

#: Stands for the present among the months as of which a state is asked for.
NOW = dt.date(9999, 1, 1)


def _close(month: Column | str) -> Column:
    """The instant at which the next local month begins, in epoch microseconds."""
    return F.unix_date(F.add_months(month, 1)).cast("long") * MICROS_PER_DAY - LOCAL_OFFSET_MICROS


def restatement_report(orders: DataFrame, lines: DataFrame, products: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One row per month with a sale line in either state, from the change feeds
    of orders and lines."""
    months = orders.select("order_id", month_start(local_date("order_ts")).alias("as_of")).distinct()
    months = months.unionByName(orders.select("order_id", F.lit(NOW).alias("as_of")).distinct())

    def known(feed: DataFrame) -> DataFrame:
        """Rows of ``feed`` known at each close; order and close are one key."""
        rows = feed.join(months, "order_id").filter(F.unix_micros("updated_at") < _close("as_of"))
        return rows.withColumn("order_id", F.struct("order_id", "as_of")).drop("as_of")

    sales = sale_lines(current_orders(known(orders)), current_lines(known(lines)), products, fx_rates)
    month, as_of = month_start("order_date"), F.col("order_id.as_of")
    per_order = sales.select("order_id.order_id", month.alias("order_month"), as_of.alias("as_of"), "net_vnd").filter(
        (F.col("as_of") == F.col("order_month")) | (F.col("as_of") == F.lit(NOW)))
    revenue = lambda now: F.coalesce(F.sum(F.when((F.col("as_of") == F.lit(NOW)) == now, F.col("net_vnd"))), F.lit(0)).cast("decimal(38,4)")
    per_order = per_order.groupBy("order_month", "order_id").agg(revenue(False).alias("reported"), revenue(True).alias("current"))
    return per_order.groupBy("order_month").agg(
        F.sum("reported").cast("decimal(38,4)").alias("reported_revenue"),
        F.sum("current").cast("decimal(38,4)").alias("current_revenue"),
        F.sum(F.col("current") - F.col("reported")).cast("decimal(38,4)").alias("restated"),
        F.count(F.when(F.col("current") != F.col("reported"), 1)).alias("changed_orders"),
    )


def monthly_revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each month's revenue as reported at its close and as known now."""
    t = Tables(spark, base)
    return restatement_report(t.shop_orders, t.order_lines, t.products, t.fx_rates)
