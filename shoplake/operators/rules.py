"""Row validation that names every failed rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_rules(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    failed_col: str = "failed_rules",
    accepted_col: str = "accepted",
) -> DataFrame:
    """Add ``failed_col`` (names of failed rules, in rule order) and ``accepted``.

    A rule fails when its predicate is false or null.  Nothing is dropped:
    accepted plus rejected rows always equal the input.
    """
    names = F.array(
        *[
            F.when(F.coalesce(pred, F.lit(False)), F.lit(None).cast("string")).otherwise(
                F.lit(name)
            )
            for name, pred in rules
        ]
    )
    with_failed = df.withColumn(failed_col, F.array_compact(names))
    return with_failed.withColumn(accepted_col, F.size(F.col(failed_col)) == 0)
