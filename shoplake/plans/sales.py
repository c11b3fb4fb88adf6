"""Sales reports over the sales fact.

Each report is a function of DataFrames (testable on hand-made rows) plus a
job ``name(spark, base)`` that reads a warehouse drop at ``base``.

Distinct counts are computed in two explicit steps -- first one row per
``(group, order)`` or ``(group, buyer)``, then plain counts -- so no single
reducer receives every distinct value of a large group, and orders-level
attributes are summed once per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import nfc, trim_ws
from shoplake.functions.timeparts import (
    iso_weekday,
    local_date,
    local_hour,
    month_start,
    quarter_start,
)
from shoplake.operators.ranking import (
    discrete_percentiles,
    global_rank,
    middle_median,
)
from shoplake.operators.sketches import hll_estimate, hll_merge, hll_sketch
from shoplake.plans.warehouse import Warehouse, area_of
from shoplake.session import materialize

REVENUE = "decimal(38,4)"


def _ratio(num, den):
    """num / den as a double; null when den is null or 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def _dec_ratio(num, den):
    """Ratio of decimal amounts as a double; null when den is null or 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


# --------------------------------------------------------------------------
# Flagship: monthly revenue by shipping area
# --------------------------------------------------------------------------


def sales_by_month_area_report(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Monthly revenue, units, orders, buyers and mean order value by area.

    ``area`` is the ship province's area, 'unknown' when the code is null or
    not a known province.  Orders and buyers are distinct counts; guests are
    not buyers.
    """
    lines = area_of(sales, provinces).withColumn("order_month", month_start("order_date"))
    per_order = lines.groupBy("order_month", "area", "order_id", "shopper_id").agg(
        F.sum("net_vnd").alias("revenue"), F.sum("qty").alias("units")
    )
    per_buyer = per_order.groupBy("order_month", "area", "shopper_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )
    out = per_buyer.groupBy("order_month", "area").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("shopper_id").cast("bigint").alias("buyers"),
    )
    return out.withColumn(
        "avg_order_value", _dec_ratio(F.col("revenue"), F.col("orders"))
    )


def sales_by_month_area(spark: SparkSession, base: str) -> DataFrame:
    """Flagship report: monthly revenue, units, orders, buyers by shipping area."""
    wh = Warehouse(spark, base)
    return sales_by_month_area_report(wh.fact_sales, wh.provinces)


# --------------------------------------------------------------------------
# Subtotals, cube and pivot
# --------------------------------------------------------------------------


def sales_rollup_geo_time_report(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Revenue and orders with subtotals over area > province > year.

    Rows are pre-aggregated to one per order (an order has one area, province
    and year), so distinct orders at every level are plain row counts.
    """
    lines = area_of(sales, provinces).select(
        "area",
        F.coalesce("ship_province_code", F.lit("unknown")).alias("province"),
        F.year("order_date").alias("year"),
        "order_id",
        "net_vnd",
    )
    per_order = lines.groupBy("area", "province", "year", "order_id").agg(
        F.sum("net_vnd").alias("revenue")
    )
    rolled = per_order.rollup("area", "province", "year").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "year")
        .when(F.col("gid") == 1, "province")
        .when(F.col("gid") == 3, "area")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "area",
        "province",
        F.col("year").cast("int").alias("year"),
        "revenue",
        "orders",
    )


def sales_rollup_geo_time(spark: SparkSession, base: str) -> DataFrame:
    """Revenue with subtotals over area, province and year."""
    wh = Warehouse(spark, base)
    return sales_rollup_geo_time_report(wh.fact_sales, wh.provinces)


def sales_cube_channel_category_report(sales_with_product: DataFrame) -> DataFrame:
    """Revenue, units and lines for every subset of (channel, category)."""
    lines = sales_with_product.select(
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        "category",
        "net_vnd",
        "qty",
    )
    cubed = lines.cube("channel", "category").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("net_vnd").cast(REVENUE).alias("revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return cubed.select("grouping_id", "channel", "category", "revenue", "units", "lines")


def sales_cube_channel_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue cube over sales channel and top-level category."""
    return sales_cube_channel_category_report(Warehouse(spark, base).sales_with_product)


PIVOT_CHANNELS = ["web", "app", "marketplace"]


def sales_pivot_channel_by_month_report(sales: DataFrame) -> DataFrame:
    """Monthly revenue with one column per known channel plus 'other'."""
    bucket = F.when(F.col("channel").isin(*PIVOT_CHANNELS), F.col("channel")).otherwise(
        F.lit("other")
    )
    lines = sales.select(
        month_start("order_date").alias("order_month"),
        bucket.alias("bucket"),
        "net_vnd",
    )
    cols = [*PIVOT_CHANNELS, "other"]
    pivoted = (
        lines.groupBy("order_month").pivot("bucket", cols).agg(F.sum("net_vnd"))
    )
    zero = F.lit(0).cast(REVENUE)
    filled = pivoted.select(
        "order_month",
        *[F.coalesce(F.col(c), zero).cast(REVENUE).alias(c) for c in cols],
    )
    return filled.withColumn(
        "total",
        (F.col("web") + F.col("app") + F.col("marketplace") + F.col("other")).cast(
            REVENUE
        ),
    )


def sales_pivot_channel_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Cross-tab of monthly revenue with one column per sales channel."""
    return sales_pivot_channel_by_month_report(Warehouse(spark, base).fact_sales)


# --------------------------------------------------------------------------
# Trends
# --------------------------------------------------------------------------


def revenue_growth_report(sales_with_product: DataFrame) -> DataFrame:
    """Monthly revenue per category against one and twelve months earlier."""
    monthly = (
        sales_with_product.select(
            "category", month_start("order_date").alias("order_month"), "net_vnd"
        )
        .groupBy("category", "order_month")
        .agg(F.sum("net_vnd").cast(REVENUE).alias("revenue"))
    )
    prev_m = monthly.select(
        "category",
        F.add_months("order_month", 1).alias("order_month"),
        F.col("revenue").alias("prev_month"),
    )
    prev_y = monthly.select(
        "category",
        F.add_months("order_month", 12).alias("order_month"),
        F.col("revenue").alias("prev_year"),
    )
    out = monthly.join(prev_m, ["category", "order_month"], "left").join(
        prev_y, ["category", "order_month"], "left"
    )
    return out.select(
        "category",
        "order_month",
        "revenue",
        "prev_month",
        "prev_year",
        (_dec_ratio(F.col("revenue"), F.col("prev_month")) - 1).alias("mom_growth"),
        (_dec_ratio(F.col("revenue"), F.col("prev_year")) - 1).alias("yoy_growth"),
    )


def revenue_growth_mom_yoy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly category revenue vs. previous month and same month last year."""
    return revenue_growth_report(Warehouse(spark, base).sales_with_product)


def daily_revenue_trend_report(sales: DataFrame) -> DataFrame:
    """Daily revenue over a gap-free calendar, trailing 7-day mean, MTD, YTD.

    The calendar spans the least to the greatest order date; its size is
    bounded by the number of days, not by the facts, so the ordered windows
    over it are cheap even though they see the whole calendar.
    """
    daily = sales.groupBy("order_date").agg(F.sum("net_vnd").alias("revenue"))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = days.join(
        daily.withColumnRenamed("order_date", "date"), "date", "left"
    ).withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REVENUE))
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    wm = Window.partitionBy(F.trunc("date", "month")).orderBy("date")
    wy = Window.partitionBy(F.year("date")).orderBy("date")
    return filled.select(
        "date",
        "revenue",
        F.avg("revenue").over(w7).cast("double").alias("trailing_7d_mean"),
        F.sum("revenue").over(wm).cast(REVENUE).alias("mtd"),
        F.sum("revenue").over(wy).cast(REVENUE).alias("ytd"),
    )


def daily_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue with trailing mean and month/year-to-date totals."""
    return daily_revenue_trend_report(Warehouse(spark, base).fact_sales)


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------


def top_products_report(sales_with_product: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products per top-level category."""
    per_product = sales_with_product.groupBy("category", "product_id").agg(
        F.sum("net_vnd").cast(REVENUE).alias("revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.first("product_name").alias("product_name"),
    )
    w = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= n
    )
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        "revenue",
        "units",
    )


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    """The three highest-revenue products in each top-level category."""
    return top_products_report(Warehouse(spark, base).sales_with_product)


def abc_classes_report(sales: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """ABC classes from each product's place in cumulative revenue share.

    Products are ranked by revenue (descending, ties by id).  The share held
    by products ranked strictly earlier decides the class: A below
    ``a_percent``, B below ``b_percent``, else C.  The comparison is exact in
    decimals, so a share of exactly 0.80 is B.  The global ranking runs over
    range slices with offsets rather than in one task.
    """
    per_product = materialize(
        sales.groupBy("product_id")
        .agg(F.sum("net_vnd").cast(REVENUE).alias("revenue"))
        .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE))),
        "product-revenue",
    )
    total = per_product.agg(F.sum("revenue")).scalar()
    ranked = global_rank(
        per_product,
        [],
        [F.col("revenue").desc(), F.col("product_id").asc()],
        rank_col="rank",
        sum_col="revenue",
        running_col="before",
    )
    before = F.col("before")
    cls = (
        F.when(before * 100 < total * a_percent, "A")
        .when(before * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "rank",
        "revenue",
        _dec_ratio(before, total).alias("prior_share"),
        cls.alias("class"),
    )


def abc_product_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classify every sold product A, B or C by cumulative revenue share."""
    return abc_classes_report(Warehouse(spark, base).fact_sales)


def brand_share_report(sales_with_product: DataFrame) -> DataFrame:
    """Each brand's share of its category's monthly revenue, and its rank."""
    # Sum by the brand as written first: Python then normalizes few rows.
    as_written = sales_with_product.groupBy(
        "category", month_start("order_date").alias("order_month"), F.col("brand").alias("written")
    ).agg(F.sum("net_vnd").cast(REVENUE).alias("revenue"))
    brand = F.coalesce(nfc(F.lower(trim_ws("written"))), F.lit("unknown"))
    per_brand = (
        as_written.select("category", "order_month", brand.alias("brand"), "revenue")
        .groupBy("category", "order_month", "brand")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    wc = Window.partitionBy("category", "order_month")
    wr = wc.orderBy(F.col("revenue").desc_nulls_last(), F.col("brand").asc())
    return per_brand.select(
        "category",
        "order_month",
        "brand",
        "revenue",
        _dec_ratio(F.col("revenue"), F.sum("revenue").over(wc)).alias("share"),
        F.row_number().over(wr).cast("int").alias("rank"),
    )


def brand_share_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Brand share of category monthly revenue and rank within the category."""
    return brand_share_report(Warehouse(spark, base).sales_with_product)


def return_rates_report(sales_with_product: DataFrame) -> DataFrame:
    """Returned share of lines, units and revenue per category."""
    ret = F.col("is_returned")
    agg = sales_with_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("net_vnd").cast(REVENUE).alias("revenue"),
        F.count(F.when(ret, 1)).alias("returned_lines"),
        F.coalesce(F.sum(F.when(ret, F.col("qty"))), F.lit(0)).cast("bigint").alias(
            "returned_units"
        ),
        F.coalesce(
            F.sum(F.when(ret, F.col("net_vnd"))), F.lit(0).cast(REVENUE)
        ).cast(REVENUE).alias("returned_revenue"),
    )
    return agg.select(
        "category",
        "lines",
        "units",
        "revenue",
        "returned_lines",
        "returned_units",
        "returned_revenue",
        _ratio(F.col("returned_lines"), F.col("lines")).alias("line_rate"),
        _ratio(F.col("returned_units"), F.col("units")).alias("unit_rate"),
        _dec_ratio(F.col("returned_revenue"), F.col("revenue")).alias("revenue_rate"),
        (F.col("revenue") - F.col("returned_revenue")).cast(REVENUE).alias("net_revenue"),
    )


def return_rates_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Share of lines, units and revenue returned per top-level category."""
    return return_rates_report(Warehouse(spark, base).sales_with_product)


def discount_band_report(sale_lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and discount by discount depth and voucher use."""
    lines = sale_lines.filter(F.col("gross") > 0)
    depth = F.coalesce(F.col("discount_amount"), F.lit(0)) / F.col("gross")
    band = (
        F.when(depth == 0, "none")
        .when(depth <= F.lit(0.10), "light")
        .when(depth <= F.lit(0.25), "medium")
        .otherwise("deep")
    )
    voucher = F.coalesce(
        F.length(F.trim(F.col("voucher_code"))) > 0, F.lit(False)
    )
    return (
        lines.select(
            band.alias("band"),
            voucher.alias("voucher"),
            "qty",
            "net_vnd",
            ((F.col("gross") - F.col("net")) * F.col("rate")).alias("discount_vnd"),
        )
        .groupBy("band", "voucher")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").cast("bigint").alias("units"),
            F.sum("net_vnd").cast(REVENUE).alias("revenue"),
            F.sum("discount_vnd").cast(REVENUE).alias("discount_vnd"),
        )
    )


def discount_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units, revenue and discount by discount depth band and voucher use."""
    return discount_band_report(Warehouse(spark, base).sale_lines)


def gross_margin_report(sales_with_product: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per category and quarter."""
    costed = F.col("unit_cost").isNotNull()
    agg = (
        sales_with_product.withColumn("quarter_start", quarter_start("order_date"))
        .groupBy("category", "quarter_start")
        .agg(
            F.sum("net_vnd").cast(REVENUE).alias("revenue"),
            F.coalesce(
                F.sum(F.when(costed, F.col("net_vnd"))), F.lit(0).cast(REVENUE)
            ).cast(REVENUE).alias("costed_revenue"),
            F.coalesce(
                F.sum(F.when(costed, F.col("qty") * F.col("unit_cost"))),
                F.lit(0).cast("decimal(38,2)"),
            ).cast("decimal(38,2)").alias("cost"),
            F.count(F.when(~costed, 1)).alias("uncosted_lines"),
        )
    )
    margin = (F.col("costed_revenue") - F.col("cost")).cast(REVENUE)
    return agg.select(
        "category",
        "quarter_start",
        "revenue",
        "costed_revenue",
        "cost",
        margin.alias("margin"),
        _dec_ratio(margin, F.col("costed_revenue")).alias("margin_rate"),
        "uncosted_lines",
    )


def gross_margin_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, cost and gross margin per top-level category and quarter."""
    return gross_margin_report(Warehouse(spark, base).sales_with_product)


# --------------------------------------------------------------------------
# Order-level reports
# --------------------------------------------------------------------------


def _orders_with_sales(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.filter(F.col("lines") > 0)


def order_value_percentiles_report(fact_orders: DataFrame) -> DataFrame:
    """Mean and exact discrete p50/p90/p99 of order value per channel and year."""
    orders = materialize(
        _orders_with_sales(fact_orders).select(
            F.coalesce("channel", F.lit("unknown")).alias("channel"),
            F.year("order_date").cast("int").alias("year"),
            "net_vnd",
        ),
        "order-values",
    )
    stats = orders.groupBy("channel", "year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("net_vnd").cast("double").alias("mean_value"),
    )
    pct = discrete_percentiles(
        orders, ["channel", "year"], "net_vnd", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    ).drop("__n")
    return stats.join(pct, ["channel", "year"], "left").select(
        "channel",
        "year",
        "orders",
        "mean_value",
        F.col("p50").cast(REVENUE).alias("p50"),
        F.col("p90").cast(REVENUE).alias("p90"),
        F.col("p99").cast(REVENUE).alias("p99"),
    )


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean and exact discrete percentiles of order value per channel and year."""
    return order_value_percentiles_report(Warehouse(spark, base).fact_orders)


# KLL sketch size: normalized rank error about 1.65 / k**0.94 in the worst
# case, so k = 1024 keeps every quantile well inside a 1% rank error.
KLL_K = 1024


def order_value_percentiles_approx_report(fact_orders: DataFrame) -> DataFrame:
    """Approximate order value quantiles per province and month from KLL sketches.

    Sketches are built with partial aggregation and merged per group, so a
    large group never sends its values to one task.
    """
    orders = _orders_with_sales(fact_orders).select(
        F.coalesce("ship_province_code", F.lit("unknown")).alias("province"),
        month_start("order_date").alias("order_month"),
        F.col("net_vnd").cast("double").alias("v"),
    )
    sk = orders.groupBy("province", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_double("v", F.lit(KLL_K)).alias("sk"),
    )
    return sk.select(
        "province",
        "order_month",
        "orders",
        *[
            F.kll_sketch_get_quantile_double("sk", F.lit(p)).alias(name)
            for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
        ],
    )


def order_value_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate order value quantiles per province and month."""
    return order_value_percentiles_approx_report(Warehouse(spark, base).fact_orders)


def order_hour_heatmap_report(fact_orders: DataFrame) -> DataFrame:
    """Orders and revenue for each of the 168 local weekday-hour slots."""
    orders = _orders_with_sales(fact_orders).select(
        iso_weekday(local_date("order_ts")).alias("iso_weekday"),
        local_hour("order_ts").alias("hour"),
        "net_vnd",
    )
    agg = orders.groupBy("iso_weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_vnd").alias("revenue")
    )
    spark = fact_orders.sparkSession
    # The 7 x 24 grid is fixed, so empty slots appear with zeros.
    grid = spark.range(168).select(
        (F.col("id") / 24 + 1).cast("int").alias("iso_weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    filled = grid.join(F.broadcast(agg), ["iso_weekday", "hour"], "left").select(
        "iso_weekday",
        "hour",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )
    total = F.sum("orders").over(Window.partitionBy())
    return filled.withColumn("share", _ratio(F.col("orders"), total))


def order_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue by local weekday and hour of day."""
    return order_hour_heatmap_report(Warehouse(spark, base).fact_orders)


def voucher_usage_report(fact_orders: DataFrame) -> DataFrame:
    """Orders, buyers, revenue and mean order value per voucher code."""
    code = F.upper(F.trim("voucher_code"))
    voucher = F.when(code.isNull() | (code == ""), "NONE").otherwise(code)
    orders = _orders_with_sales(fact_orders).select(
        voucher.alias("voucher"), "shopper_id", "net_vnd", "order_date"
    )
    per_buyer = orders.groupBy("voucher", "shopper_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_vnd").alias("revenue"),
        F.min("order_date").alias("first_used"),
        F.max("order_date").alias("last_used"),
    )
    out = per_buyer.groupBy("voucher").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("shopper_id").cast("bigint").alias("buyers"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
    )
    return out.select(
        "voucher",
        "orders",
        "buyers",
        "revenue",
        _dec_ratio(F.col("revenue"), F.col("orders")).alias("mean_order_value"),
        "first_used",
        "last_used",
    )


def voucher_usage(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers, revenue and mean order value per voucher code."""
    return voucher_usage_report(Warehouse(spark, base).fact_orders)


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def shipping_lead_time_report(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Hours from order to shipment and to delivery per carrier and month.

    Negative gaps are impossible; they are counted in ``bad_gaps`` and left out
    of the means and the median.
    """
    s = (
        shipments.filter(F.col("shipped_ts").isNotNull())
        .join(orders.select("order_id", "order_ts"), "order_id", "inner")
        .select(
            "carrier",
            month_start(local_date("shipped_ts")).alias("ship_month"),
            _hours_between(F.col("shipped_ts"), F.col("order_ts")).alias("ship_hours"),
            _hours_between(F.col("delivered_ts"), F.col("shipped_ts")).alias("deliver_hours"),
        )
    )
    bad = (F.col("ship_hours") < 0) | F.coalesce(F.col("deliver_hours") < 0, F.lit(False))
    s = s.withColumn("bad", bad)
    good = F.col("bad") == F.lit(False)
    agg = s.groupBy("carrier", "ship_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("deliver_hours").alias("delivered"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_gaps"),
        F.avg(F.when(good, F.col("ship_hours"))).alias("mean_ship_hours"),
        F.avg(F.when(good, F.col("deliver_hours"))).alias("mean_deliver_hours"),
    )
    med = middle_median(
        s.filter(good).select("carrier", "ship_month", "deliver_hours"),
        ["carrier", "ship_month"],
        "deliver_hours",
    ).withColumnRenamed("median", "median_deliver_hours")
    return agg.join(med, ["carrier", "ship_month"], "left")


def shipping_lead_time_by_carrier(spark: SparkSession, base: str) -> DataFrame:
    """Days from order to shipment and to delivery per carrier and month."""
    wh = Warehouse(spark, base)
    return shipping_lead_time_report(wh.raw.shipments, wh.current_orders)


# --------------------------------------------------------------------------
# Geography
# --------------------------------------------------------------------------


def province_penetration_report(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Buyers per thousand inhabitants and revenue per buyer, by province and year."""
    p = provinces.select(
        F.col("province_code").alias("ship_province_code"),
        "province_name",
        "area",
        "population_k",
    )
    lines = sales.join(p, "ship_province_code", "inner").select(
        F.col("ship_province_code").alias("province_code"),
        F.year("order_date").cast("int").alias("year"),
        "shopper_id",
        "net_vnd",
    )
    per_buyer = lines.groupBy("province_code", "year", "shopper_id").agg(
        F.sum("net_vnd").alias("revenue")
    )
    agg = per_buyer.groupBy("province_code", "year").agg(
        F.count("shopper_id").cast("bigint").alias("buyers"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    out = agg.join(
        p.withColumnRenamed("ship_province_code", "province_code"), "province_code"
    )
    return out.select(
        "province_code",
        "province_name",
        "area",
        "year",
        "buyers",
        "revenue",
        _ratio(F.col("buyers"), F.col("population_k")).alias("buyers_per_1000"),
        _dec_ratio(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer"),
    )


def province_penetration(spark: SparkSession, base: str) -> DataFrame:
    """Buyers per thousand inhabitants and revenue per buyer by province and year."""
    wh = Warehouse(spark, base)
    return province_penetration_report(wh.fact_sales, wh.provinces)


def buyer_sketches(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Month-level HLL sketches of distinct buyers per (area, province, month).

    This is the table to store: coarser grains merge these sketches instead
    of recounting buyers.
    """
    lines = area_of(sales, provinces).filter(F.col("shopper_id").isNotNull())
    return lines.groupBy(
        "area",
        F.coalesce("ship_province_code", F.lit("unknown")).alias("province"),
        month_start("order_date").alias("order_month"),
    ).agg(hll_sketch("shopper_id").alias("sketch"))


def distinct_buyers_report(month_sketches: DataFrame) -> DataFrame:
    """Estimated buyers per month and province, and per area and year merged."""
    months = month_sketches.select(
        F.lit("month").alias("level"),
        "area",
        "province",
        "order_month",
        F.lit(None).cast("int").alias("year"),
        hll_estimate("sketch").alias("buyers_est"),
    )
    years = (
        month_sketches.groupBy("area", F.year("order_month").cast("int").alias("year"))
        .agg(hll_merge("sketch").alias("sketch"))
        .select(
            F.lit("year").alias("level"),
            "area",
            F.lit(None).cast("string").alias("province"),
            F.lit(None).cast("date").alias("order_month"),
            "year",
            hll_estimate("sketch").alias("buyers_est"),
        )
    )
    return months.unionByName(years)


def distinct_buyers_sketch(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buyers per province and month, rolled up to area and year."""
    wh = Warehouse(spark, base)
    return distinct_buyers_report(buyer_sketches(wh.fact_sales, wh.provinces))
