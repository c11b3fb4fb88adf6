"""Load health: orphans, reconciliations, validation and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import normalize_code, trim_ws
from shoplake.functions.timeparts import local_date, month_start
from shoplake.operators.asof import attach_rate, daily_rates
from shoplake.operators.ranking import global_rank
from shoplake.operators.rules import apply_rules
from shoplake.plans.clickstream import EVENT_TYPES
from shoplake.plans.warehouse import Warehouse, current_lines
from shoplake.sources.raw import Tables

ORDER_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled", "returned"]


# --------------------------------------------------------------------------
# Orphans
# --------------------------------------------------------------------------


def _dangling(check: str, src: DataFrame, ref: str, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``src`` whose non-null ``ref`` is missing from ``dim.key``.

    Source rows are counted per reference first, so the anti-join meets one
    row per distinct id however often an id repeats.
    """
    counts = (
        src.filter(F.col(ref).isNotNull())
        .groupBy(F.col(ref).alias("ref_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = dim.select(F.col(key).alias("ref_id")).distinct()
    return counts.join(keys, "ref_id", "left_anti").select(
        F.lit(check).alias("check"), F.col("ref_id").cast("bigint"), "rows"
    )


def find_orphans_report(t: Tables) -> DataFrame:
    """References that point nowhere, with the number of source rows each."""
    checks = [
        _dangling("line_order", t.order_lines, "order_id", t.shop_orders, "order_id"),
        _dangling("order_shopper", t.shop_orders, "shopper_id", t.shoppers, "shopper_id"),
        _dangling("line_product", t.order_lines, "product_id", t.products, "product_id"),
        _dangling("event_product", t.web_events, "product_id", t.products, "product_id"),
        _dangling("event_order", t.web_events, "order_id", t.shop_orders, "order_id"),
        _dangling("payment_order", t.payments, "order_id", t.shop_orders, "order_id"),
        _dangling("shipment_order", t.shipments, "order_id", t.shop_orders, "order_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def find_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Dangling references across lines, orders, events, payments and shipments."""
    return find_orphans_report(Tables(spark, base))


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------


def reconcile_order_totals_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header total vs. ship fee plus non-cancelled current lines, labeled."""
    line_net = F.col("qty") * F.col("unit_price") - F.coalesce(
        F.col("discount_amount"), F.lit(0)
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("line_status") != "cancelled", line_net)).alias("lines_net"),
    )
    o = orders.select("order_id", "currency", "order_total", "ship_fee").join(
        per_order, "order_id", "left"
    )
    computed = (
        F.coalesce(F.col("ship_fee"), F.lit(0))
        + F.coalesce(F.col("lines_net"), F.lit(0))
    ).cast("decimal(38,2)")
    o = o.withColumn("computed", computed).withColumn(
        "diff", (F.col("order_total") - F.col("computed")).cast("decimal(38,2)")
    )
    label = (
        F.when(F.col("order_total").isNull(), "no_total")
        .when(F.col("n_lines").isNull(), "no_lines")
        .when(F.abs(F.col("diff")) <= F.lit(0.01).cast("decimal(3,2)"), "match")
        .otherwise("mismatch")
    )
    return o.select(
        "order_id", "currency", "order_total", "computed", "diff", label.alias("label")
    )


def reconcile_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each current order's header total against its lines plus shipping fee."""
    wh = Warehouse(spark, base)
    return reconcile_order_totals_report(wh.current_orders, wh.current_lines)


def reconcile_payments_report(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Captured minus refunded payments against each current order's total."""
    amt = F.col("amount")
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "declined", 1)).alias("declined"),
        F.sum(F.when(F.col("outcome") == "captured", amt)).alias("cap"),
        F.sum(F.when(F.col("outcome") == "refunded", amt)).alias("ref"),
    )
    zero = F.lit(0)
    o = orders.select("order_id", "status", "order_total").join(
        per_order, "order_id", "left"
    )
    paid = (F.coalesce(F.col("cap"), zero) - F.coalesce(F.col("ref"), zero)).cast(
        "decimal(24,2)"
    )
    o = o.withColumn("paid", paid)
    state = (
        F.when((F.col("status") == "cancelled") & (F.col("paid") == 0), "cancelled_unpaid")
        .when(F.col("paid") == 0, "unpaid")
        .when(F.col("order_total").isNull(), "unknown_total")
        .when(F.abs(F.col("paid") - F.col("order_total")) <= F.lit(0.01), "paid")
        .when(F.col("paid") < F.col("order_total"), "underpaid")
        .otherwise("overpaid")
    )
    return o.select(
        "order_id",
        "status",
        "order_total",
        "paid",
        F.coalesce("attempts", zero).cast("bigint").alias("attempts"),
        F.coalesce("declined", zero).cast("bigint").alias("declined"),
        state.alias("state"),
    )


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment state of each current order from captures and refunds."""
    wh = Warehouse(spark, base)
    return reconcile_payments_report(wh.current_orders, wh.raw.payments)


def payment_method_outcomes_report(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Attempts, declines, captures and cancelled orders per method and month."""
    method = F.coalesce(normalize_code("method"), F.lit("unknown"))
    p = payments.select(
        method.alias("method"),
        month_start(local_date("attempt_ts")).alias("month"),
        "order_id",
        "outcome",
    )
    per_order = p.groupBy("method", "month", "order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "declined", 1)).alias("declined"),
        F.count(F.when(F.col("outcome") == "captured", 1)).alias("captured"),
    )
    cancelled = orders.select(
        "order_id", (F.col("status") == "cancelled").alias("is_cancelled")
    )
    tagged = per_order.join(cancelled, "order_id", "left")
    agg = tagged.groupBy("method", "month").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("declined").cast("bigint").alias("declined"),
        F.sum("captured").cast("bigint").alias("captured"),
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("is_cancelled"), 1)).alias("cancelled_orders"),
    )
    return agg.select(
        "method",
        "month",
        "attempts",
        "declined",
        "captured",
        (F.col("declined") / F.col("attempts")).alias("decline_rate"),
        "orders",
        "cancelled_orders",
    )


def payment_method_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Payment attempts, decline, capture and cancellation per method and month."""
    wh = Warehouse(spark, base)
    return payment_method_outcomes_report(wh.raw.payments, wh.current_orders)


def orders_in_vnd_report(orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each current order's total and fee in VND at the rate of its local date."""
    o = orders.select(
        "order_id",
        "currency",
        local_date("order_ts").alias("order_date"),
        "order_total",
        "ship_fee",
    )
    rated = attach_rate(o, daily_rates(fx_rates), F.col("currency"), F.col("order_date"))
    return rated.select(
        "order_id",
        "currency",
        "order_date",
        "rate_date",
        "rate",
        (F.col("order_total") * F.col("rate")).alias("total_vnd"),
        (F.col("ship_fee") * F.col("rate")).alias("fee_vnd"),
    )


def orders_in_vnd(spark: SparkSession, base: str) -> DataFrame:
    """Current order totals and fees converted to VND."""
    wh = Warehouse(spark, base)
    return orders_in_vnd_report(wh.current_orders, wh.raw.fx_rates)


# --------------------------------------------------------------------------
# Validation of order lines
# --------------------------------------------------------------------------

LINE_COLUMNS = [
    "order_id",
    "line_no",
    "product_id",
    "qty",
    "unit_price",
    "discount_amount",
    "tax_rate",
    "line_status",
    "updated_at",
]


def validate_order_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Current lines with every failed rule named; accepted iff none failed."""
    known_p = products.select("product_id").distinct().withColumn("__p", F.lit(True))
    known_o = orders.select("order_id").distinct().withColumn("__o", F.lit(True))
    l = lines.select(*LINE_COLUMNS).join(known_p, "product_id", "left").join(
        known_o, "order_id", "left"
    )
    gross = F.col("qty") * F.col("unit_price")
    rules: list[tuple[str, Column]] = [
        ("qty_positive", F.col("qty") > 0),
        ("product_known", F.col("__p").isNotNull()),
        ("order_known", F.col("__o").isNotNull()),
        ("price_valid", F.col("unit_price") >= 0),
        (
            "discount_valid",
            F.col("discount_amount").isNull()
            | ((F.col("discount_amount") >= 0) & (F.col("discount_amount") <= gross)),
        ),
    ]
    return apply_rules(l, rules).select(*LINE_COLUMNS, "accepted", "failed_rules")


def load_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each order line with accepted flag and failed rules."""
    t = Tables(spark, base)
    return validate_order_lines(current_lines(t.order_lines), t.products, t.shop_orders)


def write_validated_lines(validated: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted lines as a table and rejected lines to quarantine."""
    validated.filter(F.col("accepted")).drop("failed_rules").write.mode("overwrite").parquet(
        accepted_path
    )
    validated.filter(~F.col("accepted")).write.mode("overwrite").parquet(quarantine_path)


# --------------------------------------------------------------------------
# Daily load health
# --------------------------------------------------------------------------


def _bad_email(c: str = "email") -> Column:
    e = trim_ws(c)
    at_signs = F.length(e) - F.length(F.regexp_replace(e, "@", ""))
    return e.isNull() | (at_signs != 1)


def code_checks() -> dict[str, list[tuple[str, Column]]]:
    """Per raw table: (check name, predicate of an offending row)."""
    return {
        "web_events": [
            (
                "bad_event_type",
                ~F.coalesce(normalize_code("event_type").isin(*EVENT_TYPES), F.lit(False)),
            )
        ],
        "shop_orders": [
            (
                "bad_status",
                ~F.coalesce(normalize_code("status").isin(*ORDER_STATUSES), F.lit(False)),
            )
        ],
        "order_lines": [("bad_qty", F.coalesce(F.col("qty") <= 0, F.lit(True)))],
        "shoppers": [("bad_email", _bad_email())],
        "shipments": [
            (
                "delivered_before_shipped",
                F.coalesce(F.col("delivered_ts") < F.col("shipped_ts"), F.lit(False)),
            )
        ],
    }


QUALITY_TABLES = [
    "web_events",
    "shop_orders",
    "order_lines",
    "shoppers",
    "profile_updates",
    "products",
    "price_changes",
    "payments",
    "shipments",
]


def table_health(name: str, df: DataFrame) -> DataFrame:
    """Long-format checks of one table from a single aggregation.

    Rows are grouped once by a 128-bit hash of all their values, with what the
    checks say of them; every figure is then a sum over the groups.  So one narrow
    shuffle per table does for all, however long its texts are.
    """
    cols = df.columns
    checks = [("required_nulls", F.col(cols[0]).isNull() | F.col(cols[1]).isNull()), *code_checks().get(name, [])]
    # Hashes skip nulls, so which values are null is hashed as well.
    values = [*cols, *[F.col(c).isNull() for c in cols]]
    hashes = [F.xxhash64(*values).alias("__a"), F.xxhash64(F.lit(1), *values).alias("__b")]
    judged = df.select(*hashes, *[pred.alias(check) for check, pred in checks])
    grouped = judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    aggs = [F.sum(n).alias("rows"), F.sum(n - 1).alias("exact_repeats")]
    aggs += [F.sum(F.when(F.col(check), n).otherwise(0)).alias(check) for check, _ in checks]
    names = ["rows", "exact_repeats", *[c for c, _ in checks]]
    summary = grouped.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("check"),
                    F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failed"),
                )
                for c in names
            ]
        )
    )
    return summary.select(stacked.alias("s")).select(
        F.lit(name).alias("table_name"), "s.check", "s.failed"
    )


def data_quality_summary_report(t: Tables) -> DataFrame:
    out = None
    for name in QUALITY_TABLES:
        h = table_health(name, t.read(name))
        out = h if out is None else out.unionByName(h)
    return out


def data_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, exact repeats, required nulls and invalid codes per raw table."""
    return data_quality_summary_report(Tables(spark, base))


def append_health(summary: DataFrame, path: str, load_date: str) -> None:
    """Append a dated summary to the load-health table (partitioned by date)."""
    (
        summary.withColumn("load_date", F.lit(load_date).cast("date"))
        .write.mode("append")
        .partitionBy("load_date")
        .parquet(path)
    )


# --------------------------------------------------------------------------
# Audit sample
# --------------------------------------------------------------------------

SAMPLE_RATE = 0.01


def stratified_sample_report(orders: DataFrame, rate: float = SAMPLE_RATE, seed: int = 7) -> DataFrame:
    """About ``rate`` of current orders per (channel, month) stratum.

    Orders are ranked within their stratum by a seeded hash of the order id
    and the first ``max(1, round(rate * n))`` are kept, so each stratum gets
    an exact, reproducible share.  Ranking uses range slices, not one task per
    stratum.
    """
    o = orders.select(
        "order_id",
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        month_start(local_date("order_ts")).alias("month"),
        F.xxhash64(F.col("order_id"), F.lit(seed)).alias("__h"),
    )
    sizes = o.groupBy("channel", "month").agg(F.count(F.lit(1)).alias("__n"))
    ranked = global_rank(
        o, ["channel", "month"], [F.col("__h").asc(), F.col("order_id").asc()], rank_col="__r"
    )
    k = F.greatest(F.lit(1), F.round(F.col("__n") * F.lit(rate))).cast("bigint")
    picked = ranked.join(sizes, ["channel", "month"]).filter(F.col("__r") <= k)
    return picked.select(
        "order_id",
        "channel",
        "month",
        (F.col("__n") / k).cast("double").alias("weight"),
    )


def stratified_order_sample(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible ~1% sample of current orders stratified by channel and month."""
    return stratified_sample_report(Warehouse(spark, base).current_orders)
