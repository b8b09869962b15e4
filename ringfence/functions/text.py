"""Normalized keys for free-text categories.

Category text arrives with varying case, padding (including no-break spaces)
and composed or decomposed accents.  The key strips surrounding white space,
brings the text to Unicode NFC and lower-cases it.  Spark has no Unicode
normalization function, so this one step is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Leading or trailing Unicode white space, no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """The text without surrounding white space (Unicode, so no-break spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _key(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def _category_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_key, na_action="ignore")


def category_key(col: Column | str) -> Column:
    """Trimmed, NFC-normalized, lower-cased text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return _category_key_udf(c)
