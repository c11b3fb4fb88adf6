"""Text normalization for names, brands, emails and search terms.

Trimming, white-space collapsing and lower-casing run as built-in JVM
expressions.  Unicode NFC composition has no built-in Spark function, so it
runs in an Arrow-batched pandas UDF over whole column batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return values.map(
        lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def collapse_spaces(c: Column | str) -> Column:
    """Trim white space and turn inner runs of white space into one space."""
    return trim_ws(F.regexp_replace(_col(c), r"\s+", " "))


def normalize_term(c: Column | str) -> Column:
    """Trimmed, collapsed, NFC, lower-cased text; empty becomes null.

    Used for search terms, product names and brands, so case, spacing and
    Unicode form never split one value into several.
    """
    cleaned = nfc(F.lower(collapse_spaces(c)))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def normalize_email(c: Column | str) -> Column:
    """Trimmed, NFC, lower-cased email; empty becomes null."""
    cleaned = nfc(F.lower(trim_ws(c)))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def normalize_code(c: Column | str) -> Column:
    """Trimmed, lower-cased code such as an order status or event type."""
    return F.lower(trim_ws(c))


def top_category(category_path: Column | str) -> Column:
    """Top level of a "Top > Sub > Leaf" category path, trimmed."""
    return F.trim(F.substring_index(_col(category_path), " > ", 1))
