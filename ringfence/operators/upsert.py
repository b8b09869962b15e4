"""Merging daily loads into a keyed table, idempotently and resumably.

The table lives under one folder as numbered snapshots plus a commit log:

* ``snapshots/v=N``: the whole table after commit N (Parquet);
* ``_commits/v=N``: a one-line JSON record ``{"version": N, "last_load": "YYYY-MM-DD"}``.

A run reads the latest committed snapshot, merges the pending loads (in date
order, any number of them), writes snapshot N+1 and only then its commit
record.  A run that stops before committing leaves a snapshot folder nobody
reads; the next run writes the same version again.  Merging keeps, per key,
the row with the latest ``loaded_at``, so the result does not depend on how
many loads go into one run, and merging a load twice changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.calendar import utc_date


def last_commit(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """(version, last applied load date) of the latest commit; (0, None) for a new table."""
    try:
        commits = spark.read.schema("version long, last_load string").json(f"{table}/_commits")
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return 0, None
    return (int(row[0]["version"]), row[0]["last_load"]) if row else (0, None)


def current(spark: SparkSession, table: str) -> DataFrame | None:
    version, _ = last_commit(spark, table)
    return spark.read.parquet(f"{table}/snapshots/v={version}") if version else None


def merge_latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (ties are identical copies)."""
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_rf_row"))
    return latest.select(key, *[F.col(f"_rf_row.{c}").alias(c) for c in cols])


def merge_pending_loads(source: DataFrame, table: str, key: str = "application_id",
                        loaded: str = "loaded_at", max_loads: int | None = None) -> int:
    """Merge up to ``max_loads`` pending daily loads of ``source`` into ``table``.

    Returns the number of loads merged (0 when the table is up to date).
    """
    spark = source.sparkSession
    version, _ = last_commit(spark, table)
    staged = source.withColumn("load_date", utc_date(loaded))
    previous = current(spark, table)
    # A row is pending unless the table holds its key as new or newer; so parts of a
    # load day that arrive after it was committed are merged too.
    pending = staged if previous is None else staged.join(
        previous.select(key, F.col(loaded).alias("_rf_merged")), key, "left").where(
        F.col("_rf_merged").isNull() | (F.col(loaded) > F.col("_rf_merged"))).drop("_rf_merged")
    dates = sorted(r["load_date"] for r in pending.select("load_date").distinct().collect())
    if not dates:
        return 0
    chosen = dates[:max_loads] if max_loads else dates
    incoming = pending.where(F.col("load_date") <= F.lit(chosen[-1]))
    rows = incoming if previous is None else previous.unionByName(incoming)
    merged = merge_latest(rows, key, loaded)
    merged.write.mode("overwrite").parquet(f"{table}/snapshots/v={version + 1}")
    spark.createDataFrame([(version + 1, chosen[-1].isoformat())],
                          "version long, last_load string").coalesce(1) \
        .write.mode("overwrite").json(f"{table}/_commits/v={version + 1}")
    return len(chosen)
