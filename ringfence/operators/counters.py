"""Point-in-time counters over an event log: velocity, reuse, sharing and history.

Every counter is computed so that no task ever holds all events of one key:

* Trailing-window counts (``trailing_counts``) first collapse events to one
  row per (key, instant), then run the range window inside (key, day bucket)
  partitions, each carrying a copy of the previous bucket as a halo.  A
  24-hour look-back never reaches further than the previous bucket, so the
  counts are exact while a key that holds a third of the log is still spread
  over one task per day.
* Running counts in (ts, id) order (``running_count``, ``distinct_so_far``)
  take one window per key, as most keys have few rows.  Keys that may have many,
  and all those of ``known_before``, use the bucketed prefix sums of ``ordering``:
  a key has at most one total per minute, the prefix is taken on those totals,
  and the row-level window runs within (key, minute).

Rows with a null key get null counters and are never matched to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringfence.operators.ordering import running_totals

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
#: Keys are dealt into so many groups; those of a group with more rows than this may be large.
KEY_GROUPS = 1 << 16
LARGE_GROUP_ROWS = 200_000


def _minute_bucket(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_MINUTE)).cast("long")


def trailing_counts(df: DataFrame, key: str, ts: str,
                    spans: Mapping[str, int]) -> DataFrame:
    """Add, per row, how many rows of the same ``key`` have a ts in ``[ts - span, ts)``.

    ``spans`` maps output column to a look-back in microseconds, at most one
    day.  Rows at the same instant do not count each other.  A null key gives
    null counts.
    """
    if max(spans.values()) > MICROS_PER_DAY:
        raise ValueError("look-back spans longer than the day bucket are not supported")
    at = "_rf_at"
    keyed = df.where(F.col(key).isNotNull())
    per_instant = keyed.groupBy(key, F.unix_micros(F.col(ts)).alias(at)).agg(
        F.count(F.lit(1)).alias("_rf_n"))
    bucket = F.floor(F.col(at) / F.lit(MICROS_PER_DAY)).cast("long")
    own = per_instant.select(key, at, "_rf_n", bucket.alias("_rf_b"), F.lit(True).alias("_rf_own"))
    halo = per_instant.select(key, at, "_rf_n", (bucket + 1).alias("_rf_b"),
                              F.lit(False).alias("_rf_own"))
    both = own.unionByName(halo)
    base = Window.partitionBy(key, "_rf_b").orderBy(at)
    counts = both.select(
        key, at, "_rf_own",
        *[F.coalesce(F.sum("_rf_n").over(base.rangeBetween(-span, -1)), F.lit(0))
          .cast("long").alias(name) for name, span in spans.items()])
    counts = counts.where("_rf_own").drop("_rf_own")
    staged = df.withColumn(at, F.unix_micros(F.col(ts)))
    return staged.join(counts, on=[key, at], how="left").drop(at)


def _by_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of keys that surely have few rows, and those of all other keys.

    Rows are counted by groups of keys, so that only a few counts are shuffled.
    """
    group = F.pmod(F.hash(key), F.lit(KEY_GROUPS))
    large = F.broadcast(df.groupBy(group.alias("_rf_large")).count().where(F.col("count") > LARGE_GROUP_ROWS).select("_rf_large"))
    return tuple(df.join(large, group == F.col("_rf_large"), how) for how in ("left_anti", "left_semi"))


def _window_totals(df: DataFrame, key: str, ts: str, tiebreak: str, values: Mapping[str, Column],
                   inclusive: bool = True) -> DataFrame:
    """As ``running_totals``, by one window for each key; rows without a ts count, but are left out."""
    window = Window.partitionBy(key).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return df.select("*", *[F.coalesce(F.sum(value).over(window), F.lit(0)).alias(name)
                            for name, value in values.items()]).where(F.col(ts).isNotNull())


def _with_unkeyed(df: DataFrame, key: str, parts: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """The rows of all parts with their counts, and those of ``df`` that have no key."""
    out = df.where(F.col(key).isNull()).select(*df.columns, *[F.lit(None).cast("long").alias(n) for n in names])
    for part in parts:
        out = out.unionByName(part.select(*df.columns, *[F.col(n).cast("long").alias(n) for n in names]))
    return out


def running_count(df: DataFrame, key: str, ts: str, tiebreak: str, name: str,
                  inclusive: bool = True, values: Mapping[str, Column] | None = None) -> DataFrame:
    """Add running sums per non-null ``key`` in (ts, tiebreak) order.

    ``values`` maps output columns to the per-row value summed (default: one
    column ``name`` counting rows).  Null keys give nulls.
    """
    values = dict(values or {name: F.lit(1)})
    small, large = _by_size(df.where(F.col(key).isNotNull()), key)
    return _with_unkeyed(df, key, [
        _window_totals(small, key, ts, tiebreak, values, inclusive),
        running_totals(large, [key], [F.col(ts), F.col(tiebreak)], _minute_bucket(ts), values, inclusive=inclusive)], list(values))


def distinct_so_far(df: DataFrame, key: str, member: str, ts: str, tiebreak: str,
                    name: str) -> DataFrame:
    """Add the number of distinct ``member`` values, other than the row's own, among rows
    of the same ``key`` at or before it in (ts, tiebreak) order.

    Each (key, member) pair's first row is flagged, and the flags are summed as a
    running total per key.  Among the rows of small keys, which are together
    already, a window finds it; for large keys a grouped minimum does (a partial
    aggregate, so a hot pair costs one row per task).
    """
    small, large = _by_size(df.where(F.col(key).isNotNull()), key)
    sighting = F.row_number().over(Window.partitionBy(key, member).orderBy(ts, tiebreak))
    is_first = (sighting == 1) & F.col(member).isNotNull() & F.col(ts).isNotNull() & F.col(tiebreak).isNotNull()
    small = small.repartition(key).withColumn("_rf_new", is_first.cast("long"))

    first = (large.where(F.col(member).isNotNull())
                  .groupBy(key, member)
                  .agg(F.min(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i")))
                       .alias("_rf_first")))
    is_first = (F.col("_rf_first.t") == F.col(ts)) & (F.col("_rf_first.i") == F.col(tiebreak))
    large = large.join(first, on=[key, member], how="left").withColumn("_rf_new", F.coalesce(is_first, F.lit(False)).cast("long"))
    values = {name: F.col("_rf_new")}
    out = _with_unkeyed(df, key, [
        _window_totals(small, key, ts, tiebreak, values),
        running_totals(large, [key], [F.col(ts), F.col(tiebreak)], _minute_bucket(ts), values)], [name])
    seen_self = F.when(F.col(member).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    # greatest() skips nulls, so a null key's null count is kept explicitly.
    others = F.when(F.col(name).isNotNull(), F.greatest(F.col(name) - seen_self, F.lit(0)))
    return out.withColumn(name, others.cast("long"))


def known_before(df: DataFrame, row_id: str, at: str, known_at: str, label: str,
                 keys: Mapping[str, str]) -> DataFrame:
    """Per row, how many other rows with the same key were known before it came in.

    A row comes in at ``at`` and is known from ``known_at``; only rows known
    strictly earlier count.  ``keys`` maps a name to a key column; each gives
    ``<name>_known`` and, for the rows with ``label`` 1, ``<name>_known_fraud``.
    A null key has no others.  All keys share one running total over the moments
    at which rows come in or become known.
    """
    own = (F.col(known_at) < F.col(at)).cast("long")
    fraud = (F.col(label) == 1).cast("long")
    keyed = df.select(row_id, at, known_at, own.alias("own"), fraud.alias("fraud"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(c).alias("key")) for name, c in keys.items()])).alias("k")).select(
        "*", "k.name", F.col("k.key").alias("key"))
    asked = keyed.select(row_id, "name", "key", F.col(at).alias("moment"), "own", "fraud", F.lit(0).alias("known"))
    known = keyed.select(row_id, "name", "key", F.col(known_at).alias("moment"), "own", "fraud", F.lit(1).alias("known"))
    # At the same instant, rows that come in are placed before those that become known.
    totals = running_totals(
        asked.unionByName(known).where("key is not null"), ["name", "key"], [F.col("moment"), F.col("known")],
        _minute_bucket("moment"), {"rows": F.col("known"), "frauds": F.col("known") * F.col("fraud")}).where("known = 0")

    def others(name: str, total: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("name") == name, total)), F.lit(0)).cast("long")

    counts = totals.groupBy(row_id).agg(*[c for name in keys for c in (
        others(name, F.col("rows") - F.col("own")).alias(f"{name}_known"),
        others(name, F.col("frauds") - F.col("own") * F.col("fraud")).alias(f"{name}_known_fraud"))])
    return df.select(row_id).join(counts, row_id, "left").na.fill(0)
