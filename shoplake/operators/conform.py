"""Conforming raw columns and writing tables by partition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from shoplake.functions.text import trim_ws
from shoplake.session import many_writers, materialize


def conform(df: DataFrame, spec: Mapping[str, tuple[str, str | DataType]]) -> DataFrame:
    """Rename, trim and cast columns; list the columns whose cast failed.

    ``spec`` maps each output column to ``(source column, target type)``.
    Strings are trimmed and blank strings become null.  A value that cannot
    be cast becomes null, and its output column name is added to
    ``cast_errors`` (empty when every cast succeeded), so bad values are
    visible rather than silently lost.
    """
    outs: list[Column] = []
    errors: list[Column] = []
    for name, (source, dtype) in spec.items():
        src = F.col(source)
        if isinstance(df.schema[source].dataType, StringType):
            src = F.nullif(trim_ws(src), F.lit(""))
        cast = src.try_cast(dtype)
        outs.append(cast.alias(name))
        errors.append(F.when(src.isNotNull() & cast.isNull(), F.lit(name)))
    return df.select(*outs, F.array_compact(F.array(*errors)).alias("cast_errors"))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing only the partitions present in ``df``.

    Without partition columns the table at ``path`` is replaced.  A partition
    that ``df`` no longer holds is left as it is; see ``replace_partitions``.
    """
    if partition_by:  # few files for each partition
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with many_writers(df.sparkSession):
        w.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, touched: Iterable) -> None:
    """Replace the partitions ``touched`` of the table at ``path`` by ``df``.

    ``df`` holds all rows that these partitions have from now on, and no other.
    Those for which it has none are overwritten with nothing.  Repeating the
    call gives the same table, so a load that failed half-way is run again.
    """
    df = materialize(df, "partitions")
    write_table(df, path, [column])
    held = {row[0] for row in df.select(column).distinct().collect()}
    for value in set(touched) - held:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def typed_json(c: str, schema: StructType | str) -> Column:
    """Parse JSON text into a struct; malformed text gives null, row kept."""
    return F.from_json(F.col(c), schema, {"mode": "PERMISSIVE"})
