"""Readers for the raw feeds stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema.

    The scan stays lazy, so filters and column pruning of the calling job are
    pushed into the Parquet reader.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy handle on the raw feeds of one warehouse drop.

    ``Tables(spark, base).shop_orders`` returns the ``shop_orders`` feed as a
    DataFrame.  Nothing is read until a job runs an action.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.base, name)

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)
