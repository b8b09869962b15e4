"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it compiles into whole-stage code; the only Python helper is the
Unicode normalization of free-text category keys (``text.category_key``).
"""

from ringfence.functions.calendar import night_flag, utc_date, weekend_flag
from ringfence.functions.rounding import round_half_even

__all__ = [
    "night_flag", "round_half_even",
    "utc_date", "weekend_flag",
]
