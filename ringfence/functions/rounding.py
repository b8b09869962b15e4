"""Decimal rounding that matches NumPy and pandas: scale, then round half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """``rint(x * 10^d) / 10^d``: ties go to the even neighbour, as NumPy does.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal value;
    both differ from the scaled binary value NumPy rounds.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
