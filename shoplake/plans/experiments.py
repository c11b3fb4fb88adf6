"""Results of the site's A/B experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.clickstream import Clicks

CONTROL = "A"


def ab_test_report(events: DataFrame) -> DataFrame:
    """Purchase conversion per variant, with lift and z-score against ``CONTROL``.

    A visitor belongs to the variant it saw first and buys with any purchase
    from then on.  One aggregation per visitor tells both, so a crawler with a
    tenth of all events is reduced before the shuffle."""
    value = F.try_variant_get(F.try_parse_json("props"), "$.ab", "variant")
    variant = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    e = events.select("visitor_id", F.struct("event_ts", "event_id").alias("at"), "event_type", variant.alias("variant"))
    seen = F.col("variant").isNotNull()
    visitors = e.groupBy("visitor_id").agg(
        F.min(F.when(seen, F.struct("at", "variant"))).alias("first"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("at"))).alias("last_purchase"),
        (F.min("variant") != F.max("variant")).alias("switched"),
    ).filter("first is not null")
    per_variant = visitors.groupBy(F.col("first.variant").alias("variant")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("last_purchase") >= F.col("first.at"), 1)).alias("buyers"),
        F.count(F.when(F.col("switched"), 1)).alias("switched"),
    ).withColumn("conversion", F.col("buyers") / F.col("visitors"))

    every = Window.partitionBy(F.lit(0))  # a handful of variants
    control = lambda c: F.max(F.when(F.col("variant") == CONTROL, F.col(c))).over(every)
    found = per_variant.select("*", *(control(c).alias(f"{c}_0") for c in ("visitors", "buyers", "conversion")))
    q = (F.col("buyers") + F.col("buyers_0")) / (F.col("visitors") + F.col("visitors_0"))
    spread = F.sqrt(q * (1 - q) * (1 / F.col("visitors") + 1 / F.col("visitors_0")))
    other = F.col("variant") != CONTROL
    return found.select(
        "variant",
        "visitors",
        "buyers",
        "conversion",
        F.when(other, F.try_divide("conversion", "conversion_0") - 1).alias("lift"),
        F.when(other, F.try_divide(F.col("conversion") - F.col("conversion_0"), spread)).alias("z"),
        "switched",
    )


def ab_test_results(spark: SparkSession, base: str) -> DataFrame:
    """Purchase conversion of each variant of the site experiment."""
    return ab_test_report(Clicks(spark, base).events)
