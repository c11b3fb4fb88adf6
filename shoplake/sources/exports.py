"""Readers for order exports delivered as CSV or JSON Lines files.

Files are read with the declared ``shop_orders`` schema, never an inferred
one.  Malformed lines (wrong field count, broken JSON) are kept: their raw
text lands in ``corrupt_record`` and every other column is null, so nothing
is silently dropped and the quarantine can be written from the same read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.session import materialize
from shoplake.sources.schemas import SHOP_ORDERS

CORRUPT = "corrupt_record"
# Export timestamps are ISO-8601 in UTC with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_schema(schema: StructType = SHOP_ORDERS) -> StructType:
    return StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])


def csv_options() -> dict[str, str]:
    """CSV dialect of the exports: header, comma, double-quote quoting."""
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "encoding": "UTF-8",
        # Keep surrounding spaces of values (raw statuses carry them).
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def json_options() -> dict[str, str]:
    return {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC", "encoding": "UTF-8"}


def read_export(spark: SparkSession, path: str, fmt: str, schema: StructType = SHOP_ORDERS) -> DataFrame:
    """Parsed rows of export files, malformed lines kept in ``corrupt_record``."""
    opts = csv_options() if fmt == "csv" else json_options()
    df = (
        spark.read.format(fmt)
        .schema(export_schema(schema))
        .options(**opts)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .load(path)
    )
    bad = F.col(CORRUPT).isNotNull()
    return df.select(
        F.lit(fmt).alias("source_format"),
        *[
            F.when(bad, F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
            for f in schema.fields
        ],
        F.col(CORRUPT),
    )


def read_order_exports(spark: SparkSession, csv_path: str, json_path: str) -> DataFrame:
    """Both export formats read and united, with the format of each row."""
    return read_export(spark, csv_path, "csv").unionByName(read_export(spark, json_path, "json"))


def split_exports(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined raw lines) of an export read.

    The rows are written once first: Spark can't select the malformed lines of
    text files alone, and each part would parse the files again."""
    rows = materialize(rows, "export")
    bad = F.col(CORRUPT).isNotNull()
    return rows.filter(~bad).drop(CORRUPT), rows.filter(bad).select("source_format", CORRUPT)


def write_exports(rows: DataFrame, csv_path: str, json_path: str) -> None:
    """Write rows in the export dialects (used to produce export files)."""
    rows.write.options(**csv_options()).csv(csv_path)
    rows.write.options(**json_options()).json(json_path)
