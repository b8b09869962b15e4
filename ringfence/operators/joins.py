"""Joins of a large table with a small derived table (statistics, vocabularies,
key maps).

A derived table is broadcast only after its row count has been checked against
a bound; past the bound the join stays a shuffle join, where adaptive execution
splits skewed partitions.  The small table is persisted first so that checking
its size does not compute it twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived table broadcast to every task: well below the executor memory
# even with a few hundred bytes per row.
MAX_BROADCAST_ROWS = 1_000_000


def sized(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """The table, persisted, and whether it has at most ``max_rows`` rows."""
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    fits = small.limit(max_rows + 1).count() <= max_rows
    return small, fits


def lookup_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with the derived table ``small``, broadcasting it when its size allows."""
    small, fits = sized(small, max_rows)
    return big.join(F.broadcast(small) if fits else small, on=on, how=how)
