"""Clickstream: event ingest, sessions and web analytics.

``Clicks(spark, base)`` builds, lazily and once per handle:

* ``validated`` -- every raw event with its failed rule names;
* ``events``    -- accepted events, one per ``event_id`` (first arrival),
  typed and normalized;
* ``session_events`` -- ``events`` plus the ``session_start`` of each event;
* ``sessions``  -- one summary row per session.

Reports below take these DataFrames and are jobs of ``(spark, base)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import normalize_code, normalize_term
from shoplake.functions.timeparts import local_date, month_start
from shoplake.operators.dedup import earliest_per_key
from shoplake.operators.ranking import discrete_percentiles
from shoplake.operators.rules import apply_rules
from shoplake.operators.sessions import (
    MICROS_PER_MINUTE,
    assign_sessions,
    last_match_before,
    previous_in_key,
)
from shoplake.operators.sketches import hll_estimate, hll_merge, hll_sketch
from shoplake.session import materialize
from shoplake.sources.raw import Tables

# The seven event types the shop's tracker emits.
EVENT_TYPES = [
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "remove_from_cart",
    "begin_checkout",
    "purchase",
]

CLEAN_EVENT_COLUMNS = [
    "event_id",
    "visitor_id",
    "shopper_id",
    "event_ts",
    "received_ts",
    "event_type",
    "page_url",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "product_id",
    "order_id",
    "search_query",
    "device",
    "props",
    "props_ok",
    "event_date",
]

SESSION_COLUMNS = [
    "visitor_id",
    "session_start",
    "session_end",
    "events",
    "product_views",
    "purchases",
    "shopper_id",
    "landing_url",
    "utm_source",
    "device",
]

SESSION_GAP_MINUTES = 30
TASKS_PER_DAY = 4
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def event_rules() -> list[tuple[str, object]]:
    """Rules a raw event must pass, in the order failed names are listed."""
    return [
        ("event_id_present", F.col("event_id").isNotNull()),
        ("visitor_id_present", F.col("visitor_id").isNotNull()),
        ("event_ts_present", F.col("event_ts").isNotNull()),
        ("event_type_known", normalize_code("event_type").isin(*EVENT_TYPES)),
    ]


def validate_events(raw: DataFrame) -> DataFrame:
    """Raw events with ``failed_rules`` and ``accepted``; nothing dropped."""
    return apply_rules(raw, event_rules())


def props_ok(c: str = "props"):
    """True when the text is a JSON object, false when malformed, null if null."""
    return F.when(F.col(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.json_object_keys(F.col(c)).isNotNull()
    )


def clean_events(validated: DataFrame) -> DataFrame:
    """Accepted events, one row per ``event_id``: the earliest arrival.

    Repeated deliveries are identical apart from ``received_ts``, so the
    first copy stands for all of them.
    """
    accepted = validated.filter(F.col("accepted")).withColumn("event_date", local_date("event_ts"))
    return _typed_events(earliest_per_key(accepted, ["event_id"], ["received_ts"]))


def clean_events_by_day(validated: DataFrame) -> DataFrame:
    """The rows of ``clean_events``, dealt to tasks by date, so that they can be
    written in partitions of it without a second shuffle.

    Copies of an event have its date too.  A day is shared by ``TASKS_PER_DAY`` tasks.
    """
    accepted = validated.filter(F.col("accepted")).withColumn("event_date", local_date("event_ts"))
    shared = accepted.withColumn("__share", F.pmod(F.hash("event_id"), F.lit(TASKS_PER_DAY)))
    dealt = shared.repartition("event_date", "__share")
    return _typed_events(earliest_per_key(dealt, ["event_date", "__share", "event_id"], ["received_ts"]))


def _typed_events(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id",
        "visitor_id",
        "shopper_id",
        "event_ts",
        "received_ts",
        normalize_code("event_type").alias("event_type"),
        "page_url",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "product_id",
        "order_id",
        normalize_term("search_query").alias("search_query"),
        "device",
        "props",
        props_ok().alias("props_ok"),
        "event_date",
    )


def quarantine_events(validated: DataFrame) -> DataFrame:
    """Rejected raw events with the names of the rules they failed."""
    return validated.filter(~F.col("accepted")).drop("accepted")


def _pos():
    """Event order within a visitor: (event_ts, event_id)."""
    return F.struct("event_ts", "event_id")


def summarize_sessions(session_events: DataFrame) -> DataFrame:
    """One row per (visitor_id, session_start) with the session summary."""
    pos = _pos()
    return session_events.groupBy("visitor_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "product_view", 1)).alias("product_views"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        F.min_by(
            F.col("shopper_id"), F.when(F.col("shopper_id").isNotNull(), pos)
        ).alias("shopper_id"),
        F.min_by(F.struct("page_url", "utm_source", "device"), pos).alias("__first"),
    ).select(
        "visitor_id",
        "session_start",
        "session_end",
        "events",
        "product_views",
        "purchases",
        "shopper_id",
        F.col("__first.page_url").alias("landing_url"),
        F.col("__first.utm_source").alias("utm_source"),
        F.col("__first.device").alias("device"),
    )


class Clicks:
    """Clickstream tables over one drop of raw feeds, as lazy plans.

    Reports that scan the sessionized events in several branches write a
    narrow projection of them once (``materialize``) instead of repeating
    deduplication and sessionization per branch.  With ``materialize=True``
    the whole sessionized event table is written once per handle, which
    pays off when one handle feeds many reports.
    """

    def __init__(self, spark: SparkSession, base: str, materialize: bool = False):
        self.spark = spark
        self.base = base
        self.raw = Tables(spark, base)
        self.materialize = materialize

    def _keep(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize(df, purpose) if self.materialize else df

    @cached_property
    def validated(self) -> DataFrame:
        return validate_events(self.raw.web_events)

    @cached_property
    def events(self) -> DataFrame:
        return clean_events(self.validated)

    @cached_property
    def session_events(self) -> DataFrame:
        return self._keep(
            assign_sessions(self.events, gap_minutes=SESSION_GAP_MINUTES), "session-events"
        )

    @cached_property
    def sessions(self) -> DataFrame:
        return summarize_sessions(self.session_events)


# --------------------------------------------------------------------------
# Ingest and sessions
# --------------------------------------------------------------------------


def ingest_web_events(spark: SparkSession, base: str) -> DataFrame:
    """Clean, typed, deduplicated events (the accepted side of the ingest)."""
    return Clicks(spark, base).events


def write_events(events: DataFrame, quarantine: DataFrame, path: str, quarantine_path: str) -> None:
    """Write the event table partitioned by local event date, and the quarantine.

    Dynamic partition overwrite replaces only the dates present, so a rerun
    over the same files leaves the table unchanged.
    """
    (
        events.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def sessionize_web_events(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per visitor session (gap over 30 minutes splits)."""
    return Clicks(spark, base).sessions


# --------------------------------------------------------------------------
# Funnels and attribution
# --------------------------------------------------------------------------

FUNNEL_STEPS = ["product_view", "add_to_cart", "begin_checkout", "purchase"]


def conversion_funnel_report(session_events: DataFrame) -> DataFrame:
    """Sessions reaching view, cart, checkout and purchase in order.

    Each step matches its earliest event strictly after the event matched for
    the previous step.  A narrow table of each session's opening event and
    its step events is written once; the steps are then found one after
    another with per-session aggregations (partially aggregated, so a
    crawler session with a huge number of events never sits whole in one
    task) joined to the events of the next step type.
    """
    keys = ["visitor_id", "session_start"]
    narrow = materialize(
        session_events.filter(
            F.col("is_session_start") | F.col("event_type").isin(*FUNNEL_STEPS)
        ).select(*keys, "event_type", "device", "is_session_start", _pos().alias("pos")),
        "funnel-events",
    )
    e = narrow.filter(F.col("event_type").isin(*FUNNEL_STEPS))
    reached = e.filter(F.col("event_type") == FUNNEL_STEPS[0]).groupBy(*keys).agg(
        F.min("pos").alias("t1")
    )
    steps = reached
    for i, step in enumerate(FUNNEL_STEPS[1:], start=2):
        nxt = (
            e.filter(F.col("event_type") == step)
            .join(reached, keys)
            .filter(F.col("pos") > F.col(f"t{i - 1}"))
            .groupBy(*keys)
            .agg(F.min("pos").alias(f"t{i}"))
        )
        steps = steps.join(nxt, keys, "left")
        reached = nxt
    s = narrow.filter(F.col("is_session_start")).select(
        *keys,
        local_date("session_start").alias("session_date"),
        F.coalesce("device", F.lit("unknown")).alias("device"),
    ).join(steps, keys, "left")
    names = ["reached_view", "reached_cart", "reached_checkout", "reached_purchase"]
    return s.groupBy("session_date", "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(f"t{i}").alias(n) for i, n in enumerate(names, start=1)],
    )


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions reaching view, cart, checkout, purchase per local day and device."""
    return conversion_funnel_report(Clicks(spark, base).session_events)


LOOKBACK_MICROS = 7 * MICROS_PER_DAY


def last_touch_report(events: DataFrame) -> DataFrame:
    """Credit each purchase to the visitor's latest earlier touch within 7 days."""
    touch = F.struct(
        F.col("event_ts").alias("ts"),
        F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"),
        F.col("utm_campaign").alias("campaign"),
    )
    e = events.select(
        "event_id", "visitor_id", "event_ts", "event_type", "order_id", "utm_source",
        touch.alias("touch"),
    )
    found = last_match_before(
        e,
        "visitor_id",
        "event_ts",
        "event_id",
        "touch",
        F.col("utm_source").isNotNull(),
        "last_touch",
    ).filter(F.col("event_type") == "purchase")
    within = F.col("last_touch").isNotNull() & (
        F.unix_micros("event_ts") - F.unix_micros("last_touch.ts") <= F.lit(LOOKBACK_MICROS)
    )
    return found.select(
        "event_id",
        "order_id",
        "visitor_id",
        F.col("event_ts").alias("purchase_ts"),
        F.when(within, F.col("last_touch.source")).otherwise(F.lit("direct")).alias("source"),
        F.when(within, F.col("last_touch.medium")).alias("medium"),
        F.when(within, F.col("last_touch.campaign")).alias("campaign"),
        F.when(within, F.col("last_touch.ts")).alias("touch_ts"),
    )


def last_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase credited to the latest marketing touch within seven days."""
    return last_touch_report(Clicks(spark, base).events)


def _utc_day(c):
    return F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY))


def linear_touch_report(events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Split each purchased order's revenue equally over its touches.

    Purchases join touches of the same visitor on calendar-day buckets (the
    seven-day lookback spans at most eight UTC days) plus exact time filters,
    so the join is an equi-join and never pairs events far apart.
    """
    orders = fact_orders.filter(F.col("lines") > 0).select("order_id", "net_vnd")
    purchases = events.filter(
        (F.col("event_type") == "purchase") & F.col("order_id").isNotNull()
    ).select("event_id", "visitor_id", "event_ts", "order_id")
    purchases = earliest_per_key(purchases, ["order_id"], ["event_ts", "event_id"])
    purchases = purchases.join(orders, "order_id", "inner")
    p = purchases.select(
        F.col("event_id").alias("p_id"),
        "visitor_id",
        F.col("event_ts").alias("p_ts"),
        "net_vnd",
        F.explode(
            F.sequence(
                _utc_day(F.col("event_ts") - F.expr("INTERVAL 7 DAYS")),
                _utc_day(F.col("event_ts")),
            )
        ).alias("day"),
    )
    t = events.filter(F.col("utm_source").isNotNull()).select(
        F.col("event_id").alias("t_id"),
        "visitor_id",
        F.col("event_ts").alias("t_ts"),
        F.col("utm_source").alias("source"),
        F.col("utm_campaign").alias("campaign"),
        _utc_day(F.col("event_ts")).alias("day"),
    )
    before = (F.col("t_ts") < F.col("p_ts")) | (
        (F.col("t_ts") == F.col("p_ts")) & (F.col("t_id") < F.col("p_id"))
    )
    window_ok = F.unix_micros("p_ts") - F.unix_micros("t_ts") <= F.lit(LOOKBACK_MICROS)
    pairs = p.join(t, ["visitor_id", "day"], "inner").filter(before & window_ok)
    n = pairs.groupBy("p_id").agg(F.count(F.lit(1)).alias("n"))
    credited = pairs.join(n, "p_id").select(
        "source",
        "campaign",
        (F.lit(1.0) / F.col("n")).alias("order_share"),
        (F.col("net_vnd").cast("double") / F.col("n")).alias("revenue_share"),
    )
    direct = purchases.join(
        n.withColumnRenamed("p_id", "event_id"), "event_id", "left_anti"
    ).select(
        F.lit("direct").alias("source"),
        F.lit(None).cast("string").alias("campaign"),
        F.lit(1.0).alias("order_share"),
        F.col("net_vnd").cast("double").alias("revenue_share"),
    )
    touches = credited.withColumn("is_touch", F.lit(1)).unionByName(
        direct.withColumn("is_touch", F.lit(0))
    )
    return touches.groupBy("source", "campaign").agg(
        F.sum("is_touch").cast("bigint").alias("touches"),
        F.sum("order_share").alias("credited_orders"),
        F.sum("revenue_share").alias("credited_revenue"),
    )


def linear_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Order revenue split equally over the visitor's touches in the prior 7 days."""
    from shoplake.plans.warehouse import Warehouse

    return linear_touch_report(Clicks(spark, base).events, Warehouse(spark, base).fact_orders)


# --------------------------------------------------------------------------
# Search, carts, landing pages, paths
# --------------------------------------------------------------------------


def top_search_terms_report(session_events: DataFrame, n: int = 20) -> DataFrame:
    """Top normalized search terms per month with visitors and conversions."""
    pos = _pos()
    session_events = materialize(
        session_events.filter(F.col("event_type").isin("purchase", "search")).select(
            "visitor_id", "session_start", "event_type", "event_ts", "event_id",
            "search_query", "event_date",
        ),
        "search-events",
    )
    last_purchase = (
        session_events.filter(F.col("event_type") == "purchase")
        .groupBy("visitor_id", "session_start")
        .agg(F.max(pos).alias("last_purchase"))
    )
    searches = session_events.filter(
        (F.col("event_type") == "search") & F.col("search_query").isNotNull()
    ).select(
        "visitor_id",
        "session_start",
        month_start("event_date").alias("month"),
        F.col("search_query").alias("term"),
        pos.alias("pos"),
    )
    s = searches.join(last_purchase, ["visitor_id", "session_start"], "left").withColumn(
        "converting", F.coalesce(F.col("pos") < F.col("last_purchase"), F.lit(False))
    )
    per_visitor = s.groupBy("month", "term", "visitor_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("converting"), 1)).alias("converting"),
    )
    per_term = per_visitor.groupBy("month", "term").agg(
        F.sum("searches").cast("bigint").alias("searches"),
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
        F.sum("converting").cast("bigint").alias("converting"),
    )
    w = Window.partitionBy("month").orderBy(F.col("searches").desc(), F.col("term").asc())
    return (
        per_term.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("month", "rank", "term", "searches", "visitors", "converting")
    )


def top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent normalized search terms per month."""
    return top_search_terms_report(Clicks(spark, base).session_events)


def cart_abandonment_report(session_events: DataFrame, products: DataFrame) -> DataFrame:
    """Daily share of cart sessions without a purchase, and their cart value."""
    is_cart = F.col("event_type") == "add_to_cart"
    items = session_events.groupBy(
        "visitor_id", "session_start", F.when(is_cart, F.col("product_id")).alias("product_id")
    ).agg(
        F.max(is_cart).alias("has_cart"),
        F.max(F.col("event_type") == "purchase").alias("has_purchase"),
        F.count(F.when(is_cart, 1)).alias("n"),
    )
    # Rows without a cart product match no price; their keys spread them over all tasks.
    items = items.withColumn("has_product", F.col("product_id").isNotNull()).withColumn(
        "product_id", F.coalesce("product_id", F.xxhash64("visitor_id", "session_start"))
    )
    prices = products.select("product_id", F.lit(True).alias("has_product"), "list_price")
    e = items.join(prices, ["product_id", "has_product"], "left").withColumn(
        "value", F.col("list_price") * F.col("n")
    )
    per_session = e.groupBy("visitor_id", "session_start").agg(
        F.max("has_cart").alias("has_cart"),
        F.max("has_purchase").alias("has_purchase"),
        F.sum("value").alias("cart_value"),
    )
    abandoned = F.col("has_cart") & ~F.col("has_purchase")
    agg = per_session.groupBy(local_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("has_cart"), 1)).alias("cart_sessions"),
        F.count(F.when(abandoned, 1)).alias("abandoned"),
        F.coalesce(
            F.sum(F.when(abandoned, F.col("cart_value"))), F.lit(0)
        ).cast("decimal(38,2)").alias("abandoned_value"),
    )
    return agg.select(
        "session_date",
        "sessions",
        "cart_sessions",
        "abandoned",
        F.when(F.col("cart_sessions") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("abandoned") / F.col("cart_sessions"))
        .alias("rate"),
        "abandoned_value",
    )


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    """Daily cart abandonment rate and abandoned cart value at list price."""
    c = Clicks(spark, base)
    return cart_abandonment_report(c.session_events, c.raw.products)


def url_path(url: str = "landing_url"):
    """Path of a URL: no scheme or host, nothing from '?' or '#', lower-cased."""
    no_host = F.regexp_replace(F.col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    path = F.lower(F.regexp_extract(no_host, r"^([^?#]*)", 1))
    # A missing URL has an empty path, like a bare host.
    return F.when(F.coalesce(path, F.lit("")) == "", F.lit("/")).otherwise(path)


def landing_page_bounce_report(sessions: DataFrame) -> DataFrame:
    """Sessions, bounces and purchase sessions per landing path and source."""
    s = sessions.select(
        url_path("landing_url").alias("path"),
        F.coalesce("utm_source", F.lit("direct")).alias("source"),
        "events",
        "purchases",
    )
    agg = s.groupBy("path", "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("events") == 1, 1)).alias("bounces"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("purchase_sessions"),
    )
    return agg.select(
        "path",
        "source",
        "sessions",
        "bounces",
        (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
        "purchase_sessions",
    )


def landing_page_bounce(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and bounce rate per landing page path and marketing source."""
    return landing_page_bounce_report(Clicks(spark, base).sessions)


def page_transitions_report(session_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Moves between event types within sessions, with entries and exits."""
    e = materialize(
        session_events.select(
            "visitor_id",
            "event_ts",
            "event_id",
            "event_type",
            "session_start",
            F.struct("event_type", "session_start").alias("state"),
        ),
        "transition-events",
    )
    with_prev = previous_in_key(
        e, "visitor_id", "event_ts", "event_id", "state", "prev"
    )
    same = F.coalesce(F.col("prev.session_start") == F.col("session_start"), F.lit(False))
    moves = with_prev.select(
        F.when(same, F.col("prev.event_type")).otherwise(F.lit("entry")).alias("from_type"),
        F.col("event_type").alias("to_type"),
    )
    last_type = e.groupBy("visitor_id", "session_start").agg(
        F.max_by("event_type", _pos()).alias("from_type")
    )
    exits = last_type.select("from_type", F.lit("exit").alias("to_type"))
    counted = moves.unionByName(exits).groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("moves")
    )
    w = Window.partitionBy("from_type")
    return counted.withColumn(
        "share", F.col("moves") / F.sum("moves").over(w)
    )


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of moves between event types within sessions."""
    c = Clicks(spark, base)
    return page_transitions_report(c.session_events, c.sessions)


# --------------------------------------------------------------------------
# Visitors
# --------------------------------------------------------------------------

BOT_RATE_PER_MINUTE = 30


def bot_visitors_report(events: DataFrame) -> DataFrame:
    """Visitors with more than 30 events in a clock minute or a bot user agent."""
    # Only properties that parse as a JSON object declare an agent.
    ua = F.when(
        F.json_object_keys(F.col("props")).isNotNull(),
        F.get_json_object(F.col("props"), "$.ua"),
    )
    minute = F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_MINUTE))
    per_minute = events.groupBy("visitor_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(F.lower(ua).contains("bot"), F.lit(False))).alias("bot"),
    )
    per_visitor = per_minute.groupBy("visitor_id").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.max("n").cast("bigint").alias("peak_per_minute"),
        F.max("bot").alias("declared"),
    )
    rate = F.col("peak_per_minute") > BOT_RATE_PER_MINUTE
    reason = (
        F.when(rate & F.col("declared"), "both")
        .when(rate, "rate")
        .otherwise("agent")
    )
    return per_visitor.filter(rate | F.col("declared")).withColumn("reason", reason)


def bot_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Visitors whose traffic looks automated, by rate or declared agent."""
    return bot_visitors_report(Clicks(spark, base).events)


def visitor_shopper_links_report(events: DataFrame) -> DataFrame:
    """Each visitor cookie mapped to the shopper it most often logged in as."""
    per_pair = events.groupBy("visitor_id", "shopper_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_ts").alias("first_ts"),
    )
    logged = F.col("shopper_id").isNotNull()
    per_visitor = per_pair.groupBy("visitor_id").agg(
        F.max_by(
            F.col("shopper_id"),
            F.when(logged, F.struct(F.col("n"), -F.col("shopper_id"))),
        ).alias("shopper_id"),
        F.count(F.when(logged, 1)).alias("shoppers"),
        F.coalesce(F.sum(F.when(~logged, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "anonymous_events"
        ),
        F.min(F.when(logged, F.col("first_ts"))).alias("first_login"),
    )
    return per_visitor.filter(F.col("shoppers") > 0)


def visitor_shopper_links(spark: SparkSession, base: str) -> DataFrame:
    """Map each visitor cookie to its most frequent shopper account."""
    return visitor_shopper_links_report(Clicks(spark, base).events)


def event_arrival_lag_report(raw_events: DataFrame) -> DataFrame:
    """Per local event day: arrival lag percentiles and late arrivals."""
    # These columns tell events and their resends apart; the wide ones stay out of the shuffle.
    rows = raw_events.filter(
        F.col("event_ts").isNotNull() & F.col("received_ts").isNotNull()
    ).select("event_id", "visitor_id", "event_ts", "received_ts").distinct()
    lag = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    lags = materialize(
        rows.select(local_date("event_ts").alias("event_date"), lag.alias("lag_s")), "arrival-lags"
    )
    stats = lags.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_s") > 3600, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag_s") < 0, 1)).alias("negative"),
    )
    pct = discrete_percentiles(
        lags, ["event_date"], "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99}
    ).drop("__n")
    return stats.join(pct, "event_date", "left").select(
        "event_date", "rows", "p50_lag_s", "p99_lag_s", "late_rows", "negative"
    )


def event_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How late events arrive per local event day."""
    return event_arrival_lag_report(Tables(spark, base).web_events)


def daily_traffic_report(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily visitors, sessions, events, purchases and shoppers."""
    per_visitor = events.groupBy("event_date", "visitor_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )
    by_day = per_visitor.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )
    shoppers = (
        events.filter(F.col("shopper_id").isNotNull())
        .select("event_date", "shopper_id")
        .distinct()
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("shoppers"))
    )
    sess = sessions.groupBy(local_date("session_start").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    out = by_day.join(sess, "event_date", "left").join(shoppers, "event_date", "left")
    return out.select(
        "event_date",
        "visitors",
        "events",
        "purchases",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("shoppers", F.lit(0)).cast("bigint").alias("shoppers"),
    )


def daily_traffic_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily visitors, sessions, events and purchases."""
    c = Clicks(spark, base)
    return daily_traffic_report(c.events, c.sessions)


def visitor_day_sketches(events: DataFrame) -> DataFrame:
    """Day-level HLL sketches of distinct visitors per (event_date, device)."""
    return events.groupBy(
        "event_date", F.coalesce("device", F.lit("unknown")).alias("device")
    ).agg(hll_sketch("visitor_id").alias("sketch"))


def distinct_visitors_report(day_sketches: DataFrame) -> DataFrame:
    """Estimated visitors per day, ISO week and month, merged from day sketches."""
    day = day_sketches.select(
        F.lit("day").alias("level"),
        F.col("event_date").alias("period_start"),
        "device",
        hll_estimate("sketch").alias("visitors_est"),
    )
    week_start = F.date_sub(F.col("event_date"), F.weekday("event_date"))
    merged = []
    for level, start in (("week", week_start), ("month", month_start("event_date"))):
        merged.append(
            day_sketches.groupBy(start.alias("period_start"), "device")
            .agg(hll_merge("sketch").alias("sketch"))
            .select(
                F.lit(level).alias("level"),
                "period_start",
                "device",
                hll_estimate("sketch").alias("visitors_est"),
            )
        )
    return day.unionByName(merged[0]).unionByName(merged[1])


def distinct_visitors_daily_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct visitors per local day and device, merged to weeks and months."""
    return distinct_visitors_report(visitor_day_sketches(Clicks(spark, base).events))


#: Products that a sketch of views tracks.  A count is too high by at most 3.5 in
#: 16,384 views (the sketch's table size for this number), and never too low.
TRACKED_PRODUCTS = 10_000


def view_day_sketches(events: DataFrame) -> DataFrame:
    """Frequent-items sketches of the products viewed on each day."""
    views = events.filter((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    return views.groupBy("event_date").agg(
        F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias("sketch")
    )


def heavy_hitters_report(day_sketches: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` most viewed products per month, merged from day sketches.

    Memory is bounded by the size of a sketch, however many products there are."""
    months = day_sketches.groupBy(month_start("event_date").alias("month")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})").alias("sketch")
    )
    tracked = F.expr(f"approx_top_k_estimate(sketch, {TRACKED_PRODUCTS})")
    ordered = F.array_sort(
        F.transform(tracked, lambda x: F.struct((-x["count"]).alias("below"), x["item"].alias("product_id")))
    )
    top = months.select("month", F.posexplode(F.slice(ordered, 1, n)).alias("place", "found"))
    return top.select(
        "month",
        (F.col("place") + 1).cast("int").alias("rank"),
        "found.product_id",
        (-F.col("found.below")).alias("views_est"),
    )


def heavy_hitter_products_approx(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 most viewed products per month with bounded count error."""
    return heavy_hitters_report(view_day_sketches(Clicks(spark, base).events))


# --------------------------------------------------------------------------
# Stored tables
# --------------------------------------------------------------------------


def write_sessions(sessions: DataFrame, path: str) -> None:
    """Write the session table partitioned by local session date."""
    (
        sessions.withColumn("session_date", local_date("session_start"))
        .hint("rebalance", "session_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("session_date")
        .parquet(path)
    )


def write_day_sketches(day_sketches: DataFrame, path: str) -> None:
    """Store the day-level visitor sketches for later merging."""
    (
        day_sketches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
