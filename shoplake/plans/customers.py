"""Customer and basket analytics over the sales fact.

A buyer is a non-null ``shopper_id`` on a sale line; guests are never buyers.
``as_of`` is the day after the latest order date of any sale line, so results
depend only on the data, never on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparts import local_date, month_start
from shoplake.operators.ranking import discrete_percentiles
from shoplake.operators.sessions import previous_in_key
from shoplake.plans.warehouse import Warehouse
from shoplake.session import materialize

REVENUE = "decimal(38,4)"


def as_of_date(sales: DataFrame) -> Column:
    """Scalar: the day after the greatest order date of all sale lines."""
    return F.date_add(sales.agg(F.max("order_date")).scalar(), 1)


def _buyers(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("shopper_id").isNotNull())


def customer_value_report(sales: DataFrame) -> DataFrame:
    """Per buyer: first and last order date, recency, orders, units, revenue."""
    as_of = as_of_date(sales)
    per_order = _buyers(sales).groupBy("shopper_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        F.sum("qty").alias("units"),
        F.sum("net_vnd").alias("revenue"),
    )
    agg = per_order.groupBy("shopper_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    return agg.select(
        "shopper_id",
        "first_order",
        "last_order",
        F.datediff(as_of, F.col("last_order")).cast("int").alias("recency_days"),
        "orders",
        "units",
        "revenue",
        F.when(F.col("orders") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("revenue").cast("double") / F.col("orders").cast("double"))
        .alias("avg_order_value"),
    )


def customer_value(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer: first/last order date, days since last order, orders, units, revenue."""
    return customer_value_report(Warehouse(spark, base).fact_sales)


RFM_CUTS = {"c20": 0.2, "c40": 0.4, "c60": 0.6, "c80": 0.8}


def rfm_report(value: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from quintile cuts.

    Cuts are the discrete 20/40/60/80th percentiles over all buyers; a score
    counts the cuts a value strictly exceeds, so equal values always get equal
    scores.  The cut table has exactly one row and is broadcast.
    """
    # The value table feeds three percentile jobs and the scoring: write its
    # narrow projection once instead of recomputing the sales fact four times.
    value = materialize(value.select("shopper_id", "recency_days", "orders", "revenue"), "rfm-input")
    cuts = None
    for measure in ("recency_days", "orders", "revenue"):
        c = discrete_percentiles(
            value.withColumn("__all", F.lit(1)), ["__all"], measure, RFM_CUTS
        ).select(
            "__all", *[F.col(k).alias(f"{measure}_{k}") for k in RFM_CUTS]
        )
        cuts = c if cuts is None else cuts.join(c, "__all")
    scored = value.withColumn("__all", F.lit(1)).join(F.broadcast(cuts), "__all", "left")

    def exceeded(measure: str) -> Column:
        return sum(
            (F.col(measure) > F.col(f"{measure}_{k}")).cast("int") for k in RFM_CUTS
        )

    out = scored.select(
        "shopper_id",
        (5 - exceeded("recency_days")).cast("int").alias("r_score"),
        (1 + exceeded("orders")).cast("int").alias("f_score"),
        (1 + exceeded("revenue")).cast("int").alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champion")
        .when((r >= 3) & (f >= 3), "loyal")
        .when(r >= 3, "occasional")
        .when(f >= 3, "at_risk")
        .otherwise("dormant")
    )
    return out.withColumn("segment", segment)


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """RFM scores from 1 to 5 per buyer and a named segment."""
    return rfm_report(customer_value_report(Warehouse(spark, base).fact_sales))


def _buyer_months(sales: DataFrame) -> DataFrame:
    """Distinct (shopper_id, month) with the buyer's cohort month."""
    months = (
        _buyers(sales)
        .select("shopper_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    return months.join(cohorts, "shopper_id")


def cohort_retention_report(sales: DataFrame) -> DataFrame:
    """Buyers by first-purchase month and months since, with retention share."""
    bm = _buyer_months(sales).withColumn(
        "months_since",
        F.months_between("month", "cohort_month").cast("int"),
    )
    cells = bm.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    sizes = (
        bm.filter(F.col("months_since") == 0)
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Buyers by first-purchase month and months since, with cohort share."""
    return cohort_retention_report(Warehouse(spark, base).fact_sales)


def new_vs_returning_report(sales: DataFrame) -> DataFrame:
    """Monthly buyers and revenue split into new, returning and guest."""
    lines = sales.select(
        "shopper_id", month_start("order_date").alias("month"), "net_vnd"
    )
    per_buyer = lines.groupBy("month", "shopper_id").agg(
        F.sum("net_vnd").alias("revenue")
    )
    first = (
        per_buyer.filter(F.col("shopper_id").isNotNull())
        .groupBy("shopper_id")
        .agg(F.min("month").alias("first_month"))
    )
    tagged = per_buyer.join(first, "shopper_id", "left")
    is_new = F.col("month") == F.col("first_month")
    guest = F.col("shopper_id").isNull()
    zero = F.lit(0).cast(REVENUE)
    agg = tagged.groupBy("month").agg(
        F.count(F.when(~guest & is_new, 1)).alias("new_buyers"),
        F.count(F.when(~guest & ~is_new, 1)).alias("returning_buyers"),
        F.sum(F.when(~guest & is_new, F.col("revenue"))).alias("new_revenue"),
        F.sum(F.when(~guest & ~is_new, F.col("revenue"))).alias("returning_revenue"),
        F.sum(F.when(guest, F.col("revenue"))).alias("guest_revenue"),
    )
    return agg.select(
        "month",
        "new_buyers",
        "returning_buyers",
        *[
            F.coalesce(F.col(c), zero).cast(REVENUE).alias(c)
            for c in ("new_revenue", "returning_revenue", "guest_revenue")
        ],
    )


def new_vs_returning_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly buyers and revenue split into new and returning."""
    return new_vs_returning_report(Warehouse(spark, base).fact_sales)


def lapsed_report(shoppers: DataFrame, sales: DataFrame, days: int = 180) -> DataFrame:
    """Registered shoppers without a purchase in the last ``days`` days."""
    as_of = as_of_date(sales)
    last = _buyers(sales).groupBy("shopper_id").agg(
        F.max("order_date").alias("last_order")
    )
    s = shoppers.select("shopper_id", "signup_ts").join(last, "shopper_id", "left")
    cutoff = F.date_sub(as_of, days)
    lapsed = s.filter(F.col("last_order").isNull() | (F.col("last_order") < cutoff))
    return lapsed.select(
        "shopper_id",
        F.when(F.col("last_order").isNull(), "never_bought")
        .otherwise("lapsed")
        .alias("label"),
        "last_order",
        F.datediff(as_of, F.col("last_order")).cast("int").alias("days_since"),
        "signup_ts",
    )


def lapsed_shoppers(spark: SparkSession, base: str) -> DataFrame:
    """Registered shoppers with no purchase in the 180 days up to as_of."""
    wh = Warehouse(spark, base)
    return lapsed_report(wh.raw.shoppers, wh.fact_sales)


def repeat_interval_report(sales_with_product: DataFrame) -> DataFrame:
    """Days between a buyer's consecutive orders per category of the later order.

    The later order's category is that of its sale line with the highest
    ``net_vnd`` (ties by lowest line number).
    """
    top_line = _buyers(sales_with_product).groupBy("order_id").agg(
        F.first("shopper_id").alias("shopper_id"),
        F.min("order_ts").alias("order_ts"),
        F.max_by(
            F.col("category"),
            F.struct(
                F.coalesce(F.col("net_vnd").isNotNull(), F.lit(False)),
                F.col("net_vnd"),
                -F.col("line_no"),
            ),
        ).alias("category"),
    )
    # One reseller account places a few percent of all orders; splitting each
    # buyer's timeline into monthly buckets keeps that account off one task.
    gaps = previous_in_key(
        top_line, "shopper_id", "order_ts", "order_id", "order_ts", "prev_ts",
        bucket_minutes=30 * 24 * 60,
    ).filter(F.col("prev_ts").isNotNull()).select(
        "category",
        F.datediff(local_date("order_ts"), local_date("prev_ts")).alias("gap_days"),
    )
    gaps = materialize(gaps, "repeat-gaps")
    stats = gaps.groupBy("category").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap_days").alias("mean_gap_days"),
        F.count(F.when(F.col("gap_days") == 0, 1)).alias("same_day"),
    )
    med = discrete_percentiles(gaps, ["category"], "gap_days", {"median_gap_days": 0.5})
    return stats.join(med.drop("__n"), "category", "left").select(
        "category",
        "gaps",
        "mean_gap_days",
        F.col("median_gap_days").cast("int").alias("median_gap_days"),
        "same_day",
    )


def repeat_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of days between consecutive orders, per category."""
    return repeat_interval_report(Warehouse(spark, base).sales_with_product)


# --------------------------------------------------------------------------
# Baskets
# --------------------------------------------------------------------------


def baskets(sales: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs: each product once per order."""
    return sales.select("order_id", "product_id").distinct()


def basket_pairs_report(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift.

    Only products bought in at least ``min_orders`` baskets can be in such a
    pair, so the rest are dropped before the self-join on the order.  The
    self-join emits pairs per order, whose size is bounded by the lines of one
    order, and is keyed by ``order_id`` so no basket crosses tasks.
    """
    b = baskets(sales)
    n_baskets = b.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = b.join(
        counts.filter(F.col("orders") >= min_orders).select("product_id"),
        "product_id",
        "left_semi",
    )
    left = frequent.select("order_id", F.col("product_id").alias("product_a"))
    right = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        left.join(right, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
    )
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    n = n_baskets.cast("double")
    support = F.col("pair_orders") / n
    return out.select(
        "product_a",
        "product_b",
        F.col("pair_orders").cast("bigint").alias("pair_orders"),
        F.col("orders_a").cast("bigint").alias("orders_a"),
        F.col("orders_b").cast("bigint").alias("orders_b"),
        support.alias("support"),
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("pair_orders") / F.col("orders_b")).alias("confidence_ba"),
        (support / ((F.col("orders_a") / n) * (F.col("orders_b") / n))).alias("lift"),
    )


def basket_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought in the same order, with support, confidence and lift."""
    return basket_pairs_report(Warehouse(spark, base).fact_sales)


MIN_SUPPORT = 0.0005


def frequent_itemsets_report(sales: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All product sets in at least ``max(2, min_support * N)`` baskets.

    Mined with Spark ML's parallel FP-growth.  The miner's fractional support
    is set just under the exact count threshold and the result is filtered on
    the exact count, so float rounding never adds or drops a set.
    """
    import math

    from pyspark.ml.fpm import FPGrowth

    items = baskets(sales).groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("items")
    )
    n = items.count()
    if n == 0:
        return sales.sparkSession.createDataFrame(
            [], "items array<bigint>, size int, baskets bigint, support double"
        )
    threshold = max(2, math.ceil(min_support * n - 1e-9))
    model = FPGrowth(
        itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0
    ).fit(items)
    sets = model.freqItemsets.filter(F.col("freq") >= threshold)
    return sets.select(
        F.array_sort(F.col("items")).alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """All product sets bought together in at least a minimum share of baskets."""
    return frequent_itemsets_report(Warehouse(spark, base).fact_sales)
