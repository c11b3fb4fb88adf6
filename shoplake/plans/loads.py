"""Warehouse loads: current orders, facts, and incremental fact maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.functions.timeparts import month_start
from shoplake.operators.conform import write_table
from shoplake.plans import warehouse as wh_mod
from shoplake.plans.warehouse import (
    FACT_ORDERS_COLUMNS,
    UPSERT_ORDER_COLUMNS,
    Warehouse,
)
from shoplake.session import materialize
from shoplake.streaming.sinks import EpochTable

# --------------------------------------------------------------------------
# Current-state orders
# --------------------------------------------------------------------------


def upsert_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current-state order table from the whole order change feed."""
    return wh_mod.upsert_orders(Warehouse(spark, base).raw.shop_orders)


def merge_order_changes(
    table: DataFrame | None, seen: DataFrame | None, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of order change rows into the current-state table.

    ``table`` is the current-state table (columns of ``upsert_orders``) and
    ``seen`` the ``(order_id, source_lsn, updated_at)`` of every change merged
    so far; both are None before the first batch.  Returns the new table and
    the new ``seen``.  Merging is idempotent and order-independent: a
    replayed batch adds no new change and cannot replace a newer image.
    Only orders named in the batch are recomputed.
    """
    changes = batch.select("order_id", "source_lsn", "updated_at").distinct()
    new_seen = changes if seen is None else seen.unionByName(changes).distinct()
    touched = batch.select("order_id").distinct()
    candidates = batch.select(*UPSERT_ORDER_COLUMNS)
    if table is not None:
        prior = table.join(touched, "order_id", "left_semi").select(*UPSERT_ORDER_COLUMNS)
        candidates = candidates.unionByName(prior)
    image = F.struct(*[F.col(c) for c in UPSERT_ORDER_COLUMNS])
    latest = candidates.groupBy("order_id").agg(
        F.max_by(image, F.struct("updated_at", "source_lsn")).alias("img")
    )
    stats = new_seen.join(touched, "order_id", "left_semi").groupBy("order_id").agg(
        F.min("updated_at").alias("first_seen_at"),
        F.count_distinct("source_lsn").alias("versions"),
    )
    merged = latest.join(stats, "order_id").select(
        *[
            F.col(f"img.{c}").alias(c) if c != "order_id" else F.col("order_id")
            for c in UPSERT_ORDER_COLUMNS
        ],
        "first_seen_at",
        "versions",
    ).withColumn("status", F.lower(F.trim(F.col("status"))))
    if table is None:
        return merged, new_seen
    untouched = table.join(touched, "order_id", "left_anti")
    return untouched.unionByName(merged), new_seen


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------


def load_fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact: one row per valid current order line."""
    return Warehouse(spark, base).fact_sales


def load_fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order fact: one row per current order with totals, payments, shipments."""
    return Warehouse(spark, base).fact_orders.select(*FACT_ORDERS_COLUMNS)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write a fact with an ``order_date`` in partitions of its month."""
    write_table(fact.withColumn("order_month", month_start("order_date")), path, ["order_month"])


def unmatched_lines(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines whose order or product is unknown, for the load report."""
    lines = wh_mod.current_lines(order_lines)
    no_order = lines.join(shop_orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "line_no", F.lit("unknown_order").alias("problem")
    )
    no_product = (
        lines.filter(F.col("product_id").isNotNull())
        .join(products.select("product_id"), "product_id", "left_anti")
        .select("order_id", "line_no", F.lit("unknown_product").alias("problem"))
    )
    return no_order.unionByName(no_product)


# --------------------------------------------------------------------------
# Incremental sales fact
# --------------------------------------------------------------------------

LOG_SCHEMA = "number int, batch string, months array<date>, filled array<date>"
FACT_SALES_SCHEMA = """order_id bigint, line_no int, shopper_id bigint, product_id bigint, order_ts timestamp, order_date date,
    channel string, currency string, ship_province_code string, qty int, gross decimal(23,2), net decimal(24,2),
    tax decimal(29,4), rate decimal(14,2), net_vnd decimal(38,4), is_returned boolean"""

class IncrementalSalesFact:
    """The sales fact kept current by applying batches of order and line changes.

    Only the orders that a batch names are recomputed, from all their changes so
    far.  The months that hold them, before or after, are written anew under the
    number of the batch, with the rows of their other orders as they were; so an
    order may move to another month or go, and a month may become empty.

    The log has a row for each applied batch, with these months.  It says which
    writing of a month counts, so a batch that was stopped before it was logged has
    changed nothing, and a restart goes on after the last one.
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, fx_rates: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.months = EpochTable(spark, f"{self.root}/fact", ["order_month"])
        # Reference tables are fixed during a run: write the bounded daily rate
        # table and the product keys once for all batches.
        self.rates = materialize(wh_mod.daily_rates(fx_rates), "rates")
        self.last_rate_day = self.rates.agg(F.max("last_day")).first()[0]
        self.product_keys = materialize(products.select("product_id").distinct(), "product-keys")

    def _log(self) -> list[Row]:
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/applied").collect(), key=lambda row: row.number)
        except AnalysisException:  # no batch yet
            return []

    def applied(self) -> list[str]:
        return sorted(row.batch for row in self._log())

    def apply(
        self, batch: str, orders: DataFrame, lines: DataFrame, seen_orders: DataFrame, seen_lines: DataFrame
    ) -> bool:
        """Apply one batch; returns False if it is already in the table.

        ``orders`` and ``lines`` are its change rows; ``seen_orders`` and
        ``seen_lines`` all change rows received so far, the batch included.
        """
        log = self._log()
        if batch in [row.batch for row in log]:
            return False
        number = len(log)
        # Written first, so that Spark knows how few they are and need not shuffle all changes.
        touched = materialize(orders.select("order_id").unionByName(lines.select("order_id")).distinct(), "touched-orders")
        sales = wh_mod.sale_lines(
            wh_mod.current_orders(seen_orders.join(touched, "order_id", "left_semi")),
            wh_mod.current_lines(seen_lines.join(touched, "order_id", "left_semi")),
            self.product_keys,
            None,
            rates=self.rates,
            last_rate_day=self.last_rate_day,
        )
        new = materialize(wh_mod.fact_sales_columns(sales), "touched-sales")
        kept = self._current(log)
        month = F.coalesce(month_start("order_date"), F.lit("1970-01-01").cast("date"))  # sales without a date stand together
        named = kept.join(touched, "order_id", "left_semi").select(month).unionByName(new.select(month))
        months = [row[0] for row in named.distinct().collect()]
        others = kept.filter(month.isin(months)).join(touched, "order_id", "left_anti")
        self.months.write(others.unionByName(new).withColumn("order_month", month), number)
        written = self.months.read_only(number)
        filled = [] if written is None else [row[0] for row in written.select("order_month").distinct().collect()]
        entry = self.spark.createDataFrame([(number, batch, months, filled)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/applied")
        return True

    def _current(self, log: list[Row]) -> DataFrame:
        """The fact after the batches in ``log``."""
        latest = {month: row.number if month in row.filled else None for row in log for month in row.months}
        paths = [f"{self.root}/fact/order_month={month}/batch_id={number}" for month, number in latest.items() if number is not None]
        if not paths:
            return self.spark.createDataFrame([], FACT_SALES_SCHEMA)
        return self.spark.read.schema(FACT_SALES_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        return self._current(self._log())
