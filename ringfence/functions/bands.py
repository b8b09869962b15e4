"""Age bands used by the income z-score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed age bands (low, high]: band i covers low < age <= high.
AGE_BANDS = [(17, 25), (25, 35), (35, 45), (45, 55), (55, 71)]


def age_bucket(age: Column | str) -> Column:
    """0 for (17,25], 1 for (25,35], 2 for (35,45], 3 for (45,55], 4 for (55,71]; else null."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit(None))
    for i, (low, high) in enumerate(AGE_BANDS):
        expr = expr.when((a > low) & (a <= high), F.lit(i))
    return expr.cast("int")
