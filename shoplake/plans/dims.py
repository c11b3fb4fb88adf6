"""Dimensions: calendar, shopper profile (type 1 and type 2), product prices.

Type-2 histories are built from change lists: consecutive changes with equal
state (nulls equal) collapse into one version, and each version is valid from
its first change until the next version starts.  Previous/next lookups split
each entity's timeline into time buckets, so one very active shopper or
product never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import collapse_spaces, nfc, normalize_email, normalize_term
from shoplake.functions.timeparts import local_date
from shoplake.operators.asof import lookup_version
from shoplake.operators.conform import write_table
from shoplake.operators.graph import connected_components, star_edges
from shoplake.operators.ranking import global_rank
from shoplake.operators.sessions import previous_in_key
from shoplake.plans.warehouse import Warehouse, current_orders
from shoplake.session import materialize
from shoplake.sources.raw import Tables

PROFILE_COLUMNS = ["email", "province_code", "tier", "marketing_opt_in"]
SHOPPER_COLUMNS = [
    "shopper_id",
    "email",
    "full_name",
    "phone",
    "birth_date",
    "gender",
    "province_code",
    "signup_ts",
    "signup_channel",
    "tier",
    "marketing_opt_in",
]
PERSONAL_COLUMNS = ["email", "full_name", "phone", "birth_date"]
HISTORY_BUCKET_MINUTES = 90 * 24 * 60


# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------


def dim_date(dates: DataFrame) -> DataFrame:
    """Gap-free calendar from the least to the greatest value of ``date``."""
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    d = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return d.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date"))
        .cast("int")
        .alias("date_key"),
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.trunc("date", "month").alias("month_start"),
        F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
        F.weekofyear("date").cast("int").alias("iso_week"),
        dow.alias("iso_weekday"),
        (dow >= 6).alias("is_weekend"),
    )


def build_dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Calendar covering every local order and event date."""
    t = Tables(spark, base)
    dates = t.shop_orders.select(local_date("order_ts").alias("date")).unionByName(
        t.web_events.select(local_date("event_ts").alias("date"))
    )
    return dim_date(dates)


# --------------------------------------------------------------------------
# Shopper profile: type 1
# --------------------------------------------------------------------------


def _updates(profile_updates: DataFrame, before: Column | None = None) -> DataFrame:
    u = profile_updates
    if before is not None:
        u = u.filter(F.col("changed_at") < before)
    # Rows equal in update_id are copies: keep one.
    return u.dropDuplicates(["update_id"])


def profile_snapshot(
    shoppers: DataFrame, profile_updates: DataFrame, before: Column | None = None
) -> DataFrame:
    """Shoppers with every profile update applied in ``changed_at`` order.

    An upsert replaces the four profile columns (nulls included); a delete
    removes the shopper, and a later upsert re-inserts it with only the
    profile columns set.  With ``before`` set, only updates changed and
    shoppers signed up strictly before that instant count.
    """
    s = shoppers
    if before is not None:
        s = s.filter(F.col("signup_ts") < before)
    u = _updates(profile_updates, before)
    order = F.struct("changed_at", "update_id")
    last = u.groupBy("shopper_id").agg(
        F.max_by(
            F.struct("op", *PROFILE_COLUMNS, "changed_at"), order
        ).alias("last"),
        F.max(F.col("op") == "delete").alias("any_delete"),
    )
    j = s.select(*SHOPPER_COLUMNS, F.lit(True).alias("__has_row")).join(
        last, "shopper_id", "full_outer"
    )
    j = j.filter(F.col("last").isNull() | (F.col("last.op") != "delete"))
    updated = F.col("last").isNotNull()
    keep_other = F.col("__has_row").isNotNull() & ~F.coalesce(F.col("any_delete"), F.lit(False))
    cols = []
    for c in SHOPPER_COLUMNS:
        if c == "shopper_id":
            cols.append(F.col(c))
        elif c in PROFILE_COLUMNS:
            cols.append(F.when(updated, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(keep_other, F.col(c)).alias(c))
    cols.append(F.col("last.changed_at").alias("last_changed_at"))
    return j.select(*cols)


def current_shopper_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shopper snapshot with every later profile update applied."""
    t = Tables(spark, base)
    return profile_snapshot(t.shoppers, t.profile_updates)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys inserted, deleted or changed between two profile snapshots."""
    o = old.select("shopper_id", F.struct(*PROFILE_COLUMNS).alias("o"))
    n = new.select("shopper_id", F.struct(*PROFILE_COLUMNS).alias("n"))
    j = o.join(n, "shopper_id", "full_outer")
    differs = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
                for c in PROFILE_COLUMNS
            ]
        )
    )
    empty = F.array().cast("array<string>")
    change = (
        F.when(F.col("o").isNull(), "inserted")
        .when(F.col("n").isNull(), "deleted")
        .when(F.size(differs) > 0, "changed")
    )
    out = j.select(
        "shopper_id",
        change.alias("change"),
        F.when(F.col("o").isNull() | F.col("n").isNull(), empty)
        .otherwise(differs)
        .alias("changed_columns"),
    )
    return out.filter(F.col("change").isNotNull())


# Snapshot instants: 2025-01-01T00:00Z and 2026-01-01T00:00Z.
YEAR_END_2024_MICROS = 1735689600 * 1_000_000
YEAR_END_2025_MICROS = 1767225600 * 1_000_000


def snapshot_diff_shoppers(spark: SparkSession, base: str) -> DataFrame:
    """Shopper profile changes between the 2024 and 2025 year-end snapshots."""
    t = Tables(spark, base)
    old_t = F.timestamp_micros(F.lit(YEAR_END_2024_MICROS))
    new_t = F.timestamp_micros(F.lit(YEAR_END_2025_MICROS))
    old = profile_snapshot(t.shoppers, t.profile_updates, old_t)
    new = profile_snapshot(t.shoppers, t.profile_updates, new_t)
    return snapshot_diff(old, new)


# --------------------------------------------------------------------------
# Type-2 history
# --------------------------------------------------------------------------


def versions_from_changes(
    changes: DataFrame,
    key: str,
    ts: str,
    seq: str,
    state_cols: list[str],
    first_version: int = 1,
) -> DataFrame:
    """Collapse an ordered change list into non-overlapping versions.

    ``changes`` has one row per change: ``key``, change time ``ts``, a
    tie-breaking sequence ``seq`` and the state columns after the change.
    Returns ``key``, ``version`` (from ``first_version``), the state columns,
    ``valid_from`` and ``valid_to`` (null for the open last version).
    """
    c = changes.select(key, ts, seq, F.struct(*state_cols).alias("__state"))
    with_prev = previous_in_key(
        c, key, ts, seq, "__state", "__prev_state", HISTORY_BUCKET_MINUTES
    )
    starts = with_prev.filter(
        F.col("__prev_state").isNull() | ~F.col("__prev_state").eqNullSafe(F.col("__state"))
    ).drop("__prev_state")
    # The next version's start, found as the previous row in reversed time.
    rev = starts.select(
        key,
        F.timestamp_micros(-F.unix_micros(ts)).alias("__rts"),
        (-F.col(seq)).alias("__rseq"),
        ts,
        seq,
        "__state",
    )
    with_next = previous_in_key(
        rev, key, "__rts", "__rseq", ts, "valid_to", HISTORY_BUCKET_MINUTES
    )
    numbered = global_rank(
        with_next,
        [key],
        [F.col(ts).asc(), F.col(seq).asc()],
        rank_col="__v",
    )
    return numbered.select(
        key,
        (F.col("__v") - 1 + first_version).cast("int").alias("version"),
        *[F.col(f"__state.{c}").alias(c) for c in state_cols],
        F.col(ts).alias("valid_from"),
        "valid_to",
    )


def shopper_changes(shoppers: DataFrame, profile_updates: DataFrame) -> DataFrame:
    """Change list per shopper: the signup row, then profile updates."""
    signup = shoppers.select(
        "shopper_id",
        F.col("signup_ts").alias("ts"),
        F.lit(-1).cast("bigint").alias("seq"),
        "tier",
        "province_code",
        "marketing_opt_in",
        F.lit(False).alias("deleted"),
    )
    u = _updates(profile_updates)
    is_del = F.col("op") == "delete"
    updates = u.select(
        "shopper_id",
        F.col("changed_at").alias("ts"),
        F.col("update_id").alias("seq"),
        F.when(~is_del, F.col("tier")).alias("tier"),
        F.when(~is_del, F.col("province_code")).alias("province_code"),
        F.when(~is_del, F.col("marketing_opt_in")).alias("marketing_opt_in"),
        is_del.alias("deleted"),
    )
    return signup.unionByName(updates)


def shopper_history(shoppers: DataFrame, profile_updates: DataFrame) -> DataFrame:
    """Type-2 shopper versions over tier, province, opt-in and deletion."""
    v = versions_from_changes(
        shopper_changes(shoppers, profile_updates),
        "shopper_id",
        "ts",
        "seq",
        ["tier", "province_code", "marketing_opt_in", "deleted"],
    )
    return v.withColumn("is_current", F.col("valid_to").isNull())


SHOPPERS_PER_BLOCK = 100_000


class ShopperHistoryTable:
    """The type-2 shopper history at ``path``, in blocks of neighbouring ids.

    New profile changes, late ones included, rebuild the blocks of the shoppers
    that they name from all changes, so a repeated batch gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def apply(self, shoppers: DataFrame, all_updates: DataFrame, new_updates: DataFrame) -> None:
        """``all_updates`` holds every profile change received so far,
        ``new_updates`` included."""
        block = F.floor(F.col("shopper_id") / SHOPPERS_PER_BLOCK).cast("int")
        blocks = [row[0] for row in new_updates.select(block).distinct().collect()]
        rebuilt = shopper_history(shoppers.filter(block.isin(blocks)), all_updates.filter(block.isin(blocks)))
        write_table(rebuilt.withColumn("block", block), self.path, ["block"])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("block")


def build_dim_shopper_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 shopper history with validity intervals."""
    t = Tables(spark, base)
    return shopper_history(t.shoppers, t.profile_updates)


def tier_at_order_report(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each current order with the shopper version valid at order time."""
    o = orders.filter(F.col("shopper_id").isNotNull()).select(
        "order_id", "shopper_id", "order_ts"
    )
    h = history.select("shopper_id", "tier", "province_code", "deleted", "valid_from", "valid_to")
    j = lookup_version(o, h, "shopper_id", "order_ts")
    matched = F.coalesce(~F.col("deleted"), F.lit(False))
    return j.select(
        "order_id",
        "shopper_id",
        "order_ts",
        F.when(matched, F.col("tier")).alias("tier"),
        F.when(matched, F.col("province_code")).alias("province_code"),
        matched.alias("matched"),
    )


def orders_with_tier_at_order_time(spark: SparkSession, base: str) -> DataFrame:
    """Point-in-time join of current orders to the shopper history."""
    t = Tables(spark, base)
    return tier_at_order_report(
        current_orders(t.shop_orders), shopper_history(t.shoppers, t.profile_updates)
    )


# --------------------------------------------------------------------------
# Deletions, duplicates, identities
# --------------------------------------------------------------------------


def deleted_shoppers(profile_updates: DataFrame) -> DataFrame:
    """Shoppers whose last profile change is a delete, with its time."""
    u = _updates(profile_updates)
    last = u.groupBy("shopper_id").agg(
        F.max_by(F.struct("op", "changed_at"), F.struct("changed_at", "update_id")).alias("l")
    )
    return last.filter(F.col("l.op") == "delete").select(
        "shopper_id", F.col("l.changed_at").alias("deleted_at")
    )


def erase_report(deleted: DataFrame, web_events: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per deleted shopper: events to scrub and orders kept."""
    ev = web_events.filter(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("events_scrubbed")
    )
    orders = (
        shop_orders.filter(F.col("shopper_id").isNotNull())
        .select("shopper_id", "order_id")
        .distinct()
        .groupBy("shopper_id")
        .agg(F.count(F.lit(1)).alias("orders_kept"))
    )
    out = deleted.join(ev, "shopper_id", "left").join(orders, "shopper_id", "left")
    return out.select(
        "shopper_id",
        "deleted_at",
        F.coalesce("events_scrubbed", F.lit(0)).cast("bigint").alias("events_scrubbed"),
        F.coalesce("orders_kept", F.lit(0)).cast("bigint").alias("orders_kept"),
    )


def strip_personal_data(shoppers: DataFrame, deleted: DataFrame) -> DataFrame:
    """The shopper dimension with personal columns of deleted shoppers nulled."""
    d = deleted.select("shopper_id", F.lit(True).alias("__erase"))
    j = shoppers.join(d, "shopper_id", "left")
    erase = F.coalesce(F.col("__erase"), F.lit(False))
    return j.select(
        *[
            F.when(erase, F.lit(None).cast(shoppers.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in PERSONAL_COLUMNS
            else F.col(c)
            for c in shoppers.columns
        ]
    )


def scrub_events(events: DataFrame, deleted: DataFrame) -> DataFrame:
    """The event table with ``shopper_id`` nulled on deleted shoppers' rows."""
    d = deleted.select(F.col("shopper_id").alias("__sid"), F.lit(True).alias("__erase"))
    j = events.join(d, events["shopper_id"] == F.col("__sid"), "left")
    return j.withColumn(
        "shopper_id",
        F.when(F.coalesce(F.col("__erase"), F.lit(False)), F.lit(None).cast("bigint")).otherwise(
            F.col("shopper_id")
        ),
    ).drop("__sid", "__erase")


def erase_deleted_shoppers(spark: SparkSession, base: str) -> DataFrame:
    """Report each deleted shopper with the events scrubbed and orders kept."""
    t = Tables(spark, base)
    return erase_report(deleted_shoppers(t.profile_updates), t.web_events, t.shop_orders)


def email_duplicates_report(shoppers: DataFrame) -> DataFrame:
    """Accounts sharing one normalized email, with the oldest as survivor."""
    s = shoppers.select(
        "shopper_id", "signup_ts", normalize_email("email").alias("email_norm")
    ).filter(F.col("email_norm").isNotNull())
    groups = s.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by(
            F.col("shopper_id"),
            F.struct(F.col("signup_ts").isNull(), F.col("signup_ts"), F.col("shopper_id")),
        ).alias("survivor_id"),
    ).filter(F.col("group_size") >= 2)
    return s.join(groups, "email_norm").select(
        "shopper_id", "email_norm", "survivor_id", F.col("group_size").cast("bigint")
    )


def shopper_email_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Shopper accounts sharing one normalized email."""
    return email_duplicates_report(Tables(spark, base).shoppers)


def identity_links(
    shoppers: DataFrame, web_events: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Edges between shoppers sharing an email, a visitor or a payment device.

    Each shared attribute links its shoppers as a star to the group's
    smallest id, so a group of k shoppers adds k - 1 edges, never all pairs.
    """
    known = shoppers.select("shopper_id")
    by_email = shoppers.select(
        "shopper_id", normalize_email("email").alias("g")
    ).filter(F.col("g").isNotNull())
    by_visitor = web_events.filter(
        F.col("visitor_id").isNotNull() & F.col("shopper_id").isNotNull()
    ).select("shopper_id", F.col("visitor_id").alias("g"))
    by_device = (
        payments.select("order_id", "device_fp")
        .join(orders.select("order_id", "shopper_id"), "order_id")
        .filter(F.col("shopper_id").isNotNull() & F.col("device_fp").isNotNull())
        .select("shopper_id", F.col("device_fp").alias("g"))
    )
    edges = None
    for kind, members in (("email", by_email), ("visitor", by_visitor), ("device", by_device)):
        m = members.join(known, "shopper_id", "left_semi").select(
            F.lit(kind).alias("kind"), "g", "shopper_id"
        )
        e = star_edges(m, ["kind", "g"], "shopper_id")
        edges = e if edges is None else edges.unionByName(e)
    return edges


def identity_clusters_report(
    shoppers: DataFrame, web_events: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Shoppers in components of two or more, with cluster id and size."""
    edges = identity_links(shoppers, web_events, payments, orders)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .filter(F.col("cluster_size") >= 2)
        .select(
            F.col("node").alias("shopper_id"),
            F.col("component").alias("cluster_id"),
            F.col("cluster_size").cast("bigint"),
        )
    )


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Group shopper accounts that belong to one person."""
    t = Tables(spark, base)
    return identity_clusters_report(
        t.shoppers, t.web_events, t.payments, current_orders(t.shop_orders)
    )


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------

PRICE_HISTORY_START_MICROS = 1704067200 * 1_000_000  # 2024-01-01T00:00Z


def price_history(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Type-2 price versions per product, from 2024-01-01 to an open end."""
    start = F.timestamp_micros(F.lit(PRICE_HISTORY_START_MICROS))
    initial = products.select(
        "product_id",
        start.alias("ts"),
        F.lit(-1).cast("bigint").alias("seq"),
        "list_price",
        F.lit(None).cast("decimal(12,2)").alias("sale_price"),
    )
    changes = (
        price_changes.dropDuplicates(["change_id"])
        .join(products.select("product_id"), "product_id", "left_semi")
        .select(
            "product_id",
            F.col("effective_ts").alias("ts"),
            F.col("change_id").alias("seq"),
            "list_price",
            "sale_price",
        )
    )
    v = versions_from_changes(
        initial.unionByName(changes),
        "product_id",
        "ts",
        "seq",
        ["list_price", "sale_price"],
        first_version=0,
    )
    return v.select(
        "product_id",
        "version",
        "list_price",
        "sale_price",
        F.coalesce("sale_price", "list_price").alias("effective_price"),
        "valid_from",
        "valid_to",
    )


def build_product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 product price history for point-in-time lookups."""
    t = Tables(spark, base)
    return price_history(t.products, t.price_changes)


def price_check_report(sale_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Charged unit price vs. catalog price at order time for VND sale lines."""
    lines = sale_lines.filter(F.col("currency") == "VND").select(
        "order_id", "line_no", "product_id", "order_ts", "unit_price"
    )
    h = history.select("product_id", "effective_price", "valid_from", "valid_to")
    j = lookup_version(lines, h, "product_id", "order_ts")
    ratio = F.when(
        F.col("effective_price").isNull() | (F.col("effective_price") == 0),
        F.lit(None).cast("double"),
    ).otherwise(F.col("unit_price").cast("double") / F.col("effective_price").cast("double"))
    exact = F.try_divide(F.col("unit_price"), F.col("effective_price"))
    flag = (
        F.when(F.col("effective_price").isNull(), "no_price")
        .when(exact < F.lit(0.9), "below")
        .when(exact > F.lit(1.1), "above")
        .otherwise("ok")
    )
    return j.select(
        "order_id",
        "line_no",
        "product_id",
        "order_ts",
        "unit_price",
        F.col("effective_price").alias("catalog_price"),
        ratio.alias("ratio"),
        flag.alias("flag"),
    )


def price_at_order_check(spark: SparkSession, base: str) -> DataFrame:
    """Flag sale lines charged away from the catalog price at order time."""
    wh = Warehouse(spark, base)
    return price_check_report(
        wh.sale_lines, price_history(wh.raw.products, wh.raw.price_changes)
    )


def _listing_norm(c: str) -> Column:
    """NFC, trimmed, inner white space collapsed, lower-cased."""
    return nfc(F.lower(collapse_spaces(c)))


def duplicate_listings_report(products: DataFrame) -> DataFrame:
    """Listings of one product under equal normalized name, brand and category."""
    p = products.select(
        "product_id",
        _listing_norm("product_name").alias("name_norm"),
        F.coalesce(_listing_norm("brand"), F.lit("")).alias("brand_norm"),
        "category_path",
        "is_active",
    )
    groups = p.groupBy("name_norm", "brand_norm", "category_path").agg(
        F.min("product_id").alias("canonical_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_in_group"),
    ).filter(F.col("group_size") >= 2)
    return p.join(groups, ["name_norm", "brand_norm", "category_path"]).select(
        "product_id",
        "canonical_id",
        "name_norm",
        "brand_norm",
        F.col("group_size").cast("bigint"),
        F.col("active_in_group").cast("bigint"),
    )


def duplicate_product_listings(spark: SparkSession, base: str) -> DataFrame:
    """Catalog listings that are the same product."""
    return duplicate_listings_report(Tables(spark, base).products)


def _member(json: str, name: str, kind: str) -> Column:
    """Member ``name`` of a JSON object if its value is of this variant type."""
    value = F.try_variant_get(F.try_parse_json(json), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == kind, value.cast(kind))


def product_dimension(products: DataFrame, history: DataFrame) -> DataFrame:
    """One clean row per product, with the price of its last price version."""
    prices = history.filter("valid_to is null").select("product_id", F.col("effective_price").alias("current_price"))
    levels = F.transform(F.split("category_path", " > "), F.trim)
    return products.join(prices, "product_id", "left").select(
        "product_id",
        "sku",
        nfc(collapse_spaces("product_name")).alias("product_name"),
        normalize_term("brand").alias("brand"),
        levels.alias("category_levels"),
        "current_price",
        "unit_cost",
        _member("attributes", "color", "STRING").alias("color"),
        _member("attributes", "size", "STRING").alias("size"),
        _member("attributes", "weight_g", "BIGINT").alias("weight_g"),
        "launched_on",
        "is_active",
    )


def build_dim_product(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension, as written to a new table."""
    t = Tables(spark, base)
    return materialize(product_dimension(t.products, price_history(t.products, t.price_changes)), "dim-product")


def province_dimension(provinces: DataFrame, *codes: DataFrame) -> DataFrame:
    """One row per province code in ``provinces`` or in any of ``codes``, frames
    of one column each, so that every reference finds a row.  Null is 'unknown'."""
    unknown = F.lit("unknown")
    used = provinces.select("province_code")
    for frame in codes:
        used = used.union(frame.distinct())
    used = used.select(F.coalesce("province_code", unknown).alias("province_code")).distinct()
    known = F.broadcast(provinces.withColumn("is_known", F.lit(True)))  # a fixed table of 63 rows
    return used.join(known, "province_code", "left").select(
        "province_code",
        F.coalesce("province_name", unknown).alias("province_name"),
        F.coalesce("area", unknown).alias("area"),
        "is_city",
        "population_k",
        F.coalesce("is_known", F.lit(False)).alias("is_known"),
    )


def build_dim_province(spark: SparkSession, base: str) -> DataFrame:
    """The province dimension, as written to a new table."""
    t = Tables(spark, base)
    found = province_dimension(
        t.provinces, t.shop_orders.select("ship_province_code"), t.shipments.select("ship_province_code"),
        t.shoppers.select("province_code"), t.profile_updates.select("province_code"))
    return materialize(found, "dim-province")
