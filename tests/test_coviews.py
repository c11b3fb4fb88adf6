"""How sessions are dealt to the tasks that count pairs of products."""

from pyspark.sql import functions as F

from shoplake.plans import coviews


def test_a_task_gets_a_bounded_number_of_pairs(spark):
    sessions = spark.range(400).select(
        F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.col("id") * 20 + i).alias("products"), F.col("id").alias("n"))
    dealt = coviews.in_blocks(sessions, views_per_task=8_000)  # 160,000 pairs in all
    tasks = dealt.groupBy("block", "slice").agg(F.sum(F.size("own") * F.size("products")).alias("pairs")).collect()
    assert sum(t.pairs for t in tasks) == 400 * 20 * 20
    assert max(t.pairs for t in tasks) <= 16_000
