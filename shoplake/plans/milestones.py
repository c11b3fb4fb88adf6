"""Order process fact: when each order first reached every step.

The fact accumulates: a change can only move a milestone to an earlier time or
add one, and the latest version of the order decides its status.  Minimum and
latest-version aggregates merge, so changes may come in any order and more than
once, and only blocks of orders that they name are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import normalize_code
from shoplake.operators.conform import replace_partitions
from shoplake.session import run_folder
from shoplake.sources.raw import Tables

#: Status of a change, and the column that tells when an order first had it.
MILESTONES = {s: f"{s}_at" for s in ("paid", "shipped", "delivered", "cancelled", "returned")}
#: Order ids grow with time, so a block holds orders of about the same age.
ORDERS_PER_BLOCK = 250_000


def milestones(shop_orders: DataFrame) -> DataFrame:
    """Milestones of each order in a set of changes.  ``latest`` is its newest
    version among them."""
    status = normalize_code("status")
    return shop_orders.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "source_lsn", "order_ts", status.alias("status"))).alias("latest"),
        *(F.min(F.when(status == s, F.col("updated_at"))).alias(c) for s, c in MILESTONES.items()),
    )


def merged(*parts: DataFrame) -> DataFrame:
    """Milestones over all changes of which ``parts`` tell."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("order_id").agg(F.max("latest").alias("latest"), *(F.min(c).alias(c) for c in MILESTONES.values()))


class MilestoneTable:
    """The fact at ``path``, in blocks of neighbouring order ids."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.schema = None

    def apply(self, changes: DataFrame) -> None:
        """Add a batch of order changes.  A repeated batch changes nothing."""
        new = milestones(changes)
        block = F.floor(F.col("order_id") / ORDERS_PER_BLOCK).cast("int")
        blocks = [row[0] for row in new.select(block).distinct().collect()]
        if self.schema is not None:
            new = merged(self._rows().filter(F.col("block").isin(blocks)).drop("block"), new)
        new = new.withColumn("block", block)
        replace_partitions(new, self.path, "block", blocks)
        self.schema = new.schema

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """One row per order, with hours from the order to shipping and delivery."""
        hours = lambda c: (F.unix_micros(c) - F.unix_micros("latest.order_ts")) / 3.6e9
        return self._rows().select(
            "order_id",
            "latest.order_ts",
            F.col("latest.status").alias("current_status"),
            *MILESTONES.values(),
            hours("shipped_at").alias("hours_to_ship"),
            hours("delivered_at").alias("hours_to_deliver"),
        )


def load_fact_order_milestones(spark: SparkSession, base: str) -> DataFrame:
    """The order process fact after two loads: the changes up to the end of 2024,
    then all later ones."""
    changes = Tables(spark, base).shop_orders
    table = MilestoneTable(spark, run_folder(spark, "order-milestones"))
    early = F.col("updated_at") < F.lit("2025-01-01T00:00:00Z").cast("timestamp")
    table.apply(changes.filter(early))
    table.apply(changes.filter(~early))
    return table.read()
