"""Running totals and dense ranks without one-task windows.

A window partitioned by nothing, or by a key that holds a large share of the
rows, runs in one task.  These helpers split the order into buckets that are
monotone in it (time buckets, hash prefixes, score quantiles): totals per
bucket are small, their prefix per key is computed on that small table, and
the row-level window runs within (key, bucket) only.  The result equals a
single global window exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rf_bucket"


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   bucket: Column, values: Mapping[str, Column], inclusive: bool = True,
                   descending_buckets: bool = False, small_bucket_table: bool = False) -> DataFrame:
    """Add, per key, the running sum of each value in ``order``.

    ``bucket`` must never decrease along ``order`` (never increase when
    ``descending_buckets``).  With ``inclusive`` the row's own value is in its
    total, otherwise only rows before it are.  Keys must be non-null.  Set
    ``small_bucket_table`` when there are no keys: the per-bucket offsets are
    then a table of at most one row per bucket and are broadcast.
    """
    keys = list(keys)
    staged = df.withColumn(_BUCKET, bucket)
    for name, value in values.items():
        staged = staged.withColumn(f"_rf_v_{name}", value)
    totals = staged.groupBy(*keys, _BUCKET).agg(
        *[F.sum(f"_rf_v_{n}").alias(f"_rf_t_{n}") for n in values])
    bucket_order = F.col(_BUCKET).desc() if descending_buckets else F.col(_BUCKET).asc()
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _BUCKET,
        *[F.coalesce(F.sum(f"_rf_t_{n}").over(before), F.lit(0)).alias(f"_rf_o_{n}")
          for n in values])
    if small_bucket_table:
        offsets = F.broadcast(offsets)
    joined = staged.join(offsets, on=[*keys, _BUCKET], how="inner")
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    out_cols = [c for c in df.columns]
    return joined.select(
        *out_cols,
        *[(F.col(f"_rf_o_{n}") + F.coalesce(F.sum(f"_rf_v_{n}").over(within), F.lit(0)))
          .alias(n) for n in values])


def hash_bucket(hash_hex: Column, digits: int = 3) -> Column:
    """Bucket of a hex hash by its leading digits: 16^digits equal-mass buckets."""
    return F.conv(F.substring(hash_hex, 1, digits), 16, 10).cast("int")


def quantile_bucketizer(df: DataFrame, column: str, buckets: int = 1000,
                        relative_error: float = 1e-4) -> Bucketizer:
    """A bucketizer whose splits are approximate quantiles of ``column``.

    Only ``buckets`` boundary values reach the driver, whatever the row count.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(column, probs, relative_error) if buckets > 1 else []
    # Without rows there are no bounds; any one keeps the bucketizer valid.
    splits = [float("-inf")] + (sorted({b for b in bounds if b == b}) or [0.0]) + [float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=_BUCKET, handleInvalid="keep")


def dense_index(df: DataFrame, order: Sequence[Column], hash_hex: Column,
                keys: Sequence[str] = (), name: str = "row_index", digits: int = 3) -> DataFrame:
    """0-based position of each row in ``order`` (per key), via hash-prefix buckets.

    ``order`` must start with ``hash_hex`` so that the prefix bucket is monotone.
    """
    ranked = running_totals(df, keys, order, hash_bucket(hash_hex, digits),
                            {name: F.lit(1)}, inclusive=False,
                            small_bucket_table=not keys)
    return ranked.withColumn(name, F.col(name).cast("long"))
