"""Helpers that run numpy code over Arrow batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text that one call of a batch function gets, unless a single row
#: has more.
BATCH_BYTES = 1 << 20


def parts(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of ``column``, texts or lists,
    each, so that memory does not depend on how long they are."""
    values = batch.column(column)
    of_lists = pa.types.is_list(values.type)
    lengths = (pc.list_value_length if of_lists else pc.binary_length)(values).fill_null(0)
    lengths = lengths.to_numpy(zero_copy_only=False) * (4 if of_lists else 1)
    start = 0
    filled = np.cumsum(lengths, dtype=np.int64)
    while start < len(lengths):
        before = filled[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(filled, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """``df`` with new columns computed from its column ``text``.

    ``make`` runs once in each task and returns the function that turns an
    array of texts into one array for each of ``fields``.
    """
    names = {f.name.lower() for f in fields}
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in names])
    schema = StructType(kept.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in parts(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *compute(part.column(text))], names=schema.names
                )

    return kept.mapInArrow(run, schema)
