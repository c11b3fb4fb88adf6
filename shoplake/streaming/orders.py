"""Streaming order upserts and live status counts.

The order change feed arrives as files in arrival order; a change may arrive
after a newer change of the same order.  Each micro-batch keeps its changes under
its own id and then rebuilds the blocks of neighbouring order ids that it touches,
mostly those of recent orders, from all their changes.  So a micro-batch that is
repeated after a failure gives the same table.  Status counts are kept for each
block and rebuilt with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.conform import write_table
from shoplake.plans.warehouse import UPSERT_ORDER_COLUMNS, upsert_orders
from shoplake.sources.schemas import SHOP_ORDERS
from shoplake.streaming.sinks import EpochTable

#: Order ids grow with time, so a block holds orders of about the same age.
ORDERS_PER_BLOCK = 250_000
STATE_COLUMNS = [*UPSERT_ORDER_COLUMNS, "first_seen_at", "versions"]


def read_order_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SHOP_ORDERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _block():
    return F.floor(F.col("order_id") / ORDERS_PER_BLOCK).cast("int")


class OrderUpserts:
    """``foreachBatch`` writer keeping the current-state order table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.changes = EpochTable(spark, f"{root}/changes", ["block"])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.changes.write(batch.withColumn("block", _block()), epoch_id)
        blocks = [row[0] for row in batch.select(_block()).distinct().collect()]
        if not blocks:
            return
        seen = self.changes.read_before(epoch_id + 1).filter(F.col("block").isin(blocks))
        write_table(upsert_orders(seen).withColumn("block", _block()), f"{self.root}/orders", ["block"])
        rebuilt = self._table("orders").filter(F.col("block").isin(blocks))
        counts = rebuilt.groupBy("block", "status").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("total"))
        write_table(counts, f"{self.root}/counts", ["block"])

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def read(self) -> DataFrame:
        return self._table("orders").select(*STATE_COLUMNS)

    def status_counts(self) -> DataFrame:
        """One row per current status: orders and summed order totals."""
        return self._table("counts").groupBy("status").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("order_total_sum"),
        )


def upsert_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str, files_per_batch: int = 1):
    """Start merging the order change stream; returns the ``StreamingQuery``."""
    writer = OrderUpserts(spark, table_root)
    return (
        read_order_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    ), writer
