"""Nightly warehouse refresh: every load, dimension, fact and report in order.

Steps run in dependency order; each writes one table under ``out_root`` and
then records itself in the refresh log (``<out_root>/_log``).  A rerun with
the same ``out_root`` skips logged steps, so a refresh that failed half-way
resumes at the first step that did not finish.  Later steps read the tables
written by earlier ones rather than recomputing them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.functions.timeparts import month_start
from shoplake.plans import clickstream, customers, dims, quality, sales
from shoplake.plans import warehouse as wh
from shoplake.operators.sessions import assign_sessions
from shoplake.session import run_folder
from shoplake.sources.raw import Tables


@dataclass
class Step:
    name: str
    build: Callable[["Refresh"], DataFrame]
    partition_by: tuple[str, ...] = ()
    dealt: bool = False  # the rows of a partition are in few tasks already


class Refresh:
    def __init__(self, spark: SparkSession, base: str, out_root: str):
        self.spark = spark
        self.raw = Tables(spark, base)
        self.out = out_root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/{name}")

    def _done(self) -> dict[str, dict]:
        try:
            rows = self.spark.read.text(f"{self.out}/_log").collect()
        except AnalysisException:
            return {}
        entries = [json.loads(r.value) for r in rows if r.value]
        return {e["step"]: e for e in entries}

    def run(self, steps: list[Step]) -> DataFrame:
        done = self._done()
        report = []
        for step in steps:
            if step.name in done:
                e = done[step.name]
                report.append((step.name, "skipped", e["rows"], e["seconds"]))
                continue
            t0 = time.time()
            df = step.build(self)
            if step.partition_by and not step.dealt:  # few files for each partition
                df = df.hint("rebalance", *step.partition_by)
            w = df.write.mode("overwrite")
            if step.partition_by:
                w = w.partitionBy(*step.partition_by)
            w.parquet(f"{self.out}/{step.name}")
            rows = self.table(step.name).count()
            secs = round(time.time() - t0, 3)
            entry = json.dumps({"step": step.name, "rows": rows, "seconds": secs})
            self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode(
                "append"
            ).text(f"{self.out}/_log")
            report.append((step.name, "built", rows, secs))
        return self.spark.createDataFrame(
            report, "step string, status string, rows bigint, seconds double"
        )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", month_start("order_date"))


def _fact_sales(r: Refresh) -> DataFrame:
    return _with_month(r.table("sale_lines").select(*wh.FACT_SALES_COLUMNS))


def _sales_with_product(r: Refresh) -> DataFrame:
    return r.table("sale_lines").join(
        wh.product_categories(r.raw.products), "product_id", "left"
    )


def default_steps() -> list[Step]:
    """The refresh plan: loads, dimensions, facts, then reports."""
    return [
        Step("current_orders", lambda r: wh.current_orders(r.raw.shop_orders)),
        Step("current_lines", lambda r: wh.current_lines(r.raw.order_lines)),
        Step(
            "order_lines_validated",
            lambda r: quality.validate_order_lines(
                r.table("current_lines"), r.raw.products, r.raw.shop_orders
            ),
        ),
        Step("events", lambda r: clickstream.clean_events_by_day(clickstream.validate_events(r.raw.web_events)), ("event_date",), dealt=True),
        Step(
            "events_quarantine",
            lambda r: clickstream.quarantine_events(clickstream.validate_events(r.raw.web_events)),
        ),
        Step("dim_date", lambda r: dims.build_dim_date(r.spark, r.raw.base)),
        Step("dim_shopper", lambda r: dims.profile_snapshot(r.raw.shoppers, r.raw.profile_updates)),
        Step("dim_shopper_history", lambda r: dims.shopper_history(r.raw.shoppers, r.raw.profile_updates)),
        Step("dim_product_price", lambda r: dims.price_history(r.raw.products, r.raw.price_changes)),
        Step(
            "sale_lines",
            lambda r: wh.sale_lines(
                r.table("current_orders"), r.table("current_lines"), r.raw.products, r.raw.fx_rates
            ),
        ),
        Step("fact_sales", _fact_sales, ("order_month",)),
        Step(
            "fact_orders",
            lambda r: _with_month(
                wh.fact_orders(
                    r.table("current_orders"), r.table("sale_lines"), r.raw.payments, r.raw.shipments
                )
            ),
            ("order_month",),
        ),
        Step(
            "sessions",
            lambda r: clickstream.summarize_sessions(
                assign_sessions(r.table("events"))
            ),
        ),
        Step(
            "sales_by_month_area",
            lambda r: sales.sales_by_month_area_report(
                r.table("fact_sales"), F.broadcast(r.raw.provinces)
            ),
            ("order_month",),
        ),
        Step("customer_value", lambda r: customers.customer_value_report(r.table("fact_sales"))),
        Step("rfm_segments", lambda r: customers.rfm_report(r.table("customer_value"))),
        Step("cohort_retention", lambda r: customers.cohort_retention_report(r.table("fact_sales"))),
        Step("return_rates", lambda r: sales.return_rates_report(_sales_with_product(r))),
        Step("find_orphans", lambda r: quality.find_orphans_report(r.raw)),
        Step("data_quality", lambda r: quality.data_quality_summary_report(r.raw)),
    ]


def nightly_warehouse_refresh_into(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Run (or resume) the refresh into ``out_root``; one status row per step."""
    return Refresh(spark, base, out_root).run(default_steps())


def nightly_warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh into a new folder of the shared checkpoint area."""
    return nightly_warehouse_refresh_into(spark, base, run_folder(spark, "nightly-refresh"))
