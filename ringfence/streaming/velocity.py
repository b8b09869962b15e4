"""Trailing 1-hour and 24-hour applicant counts maintained while the intake log
streams in, late deliveries included.

A late event changes the counts of the same applicant's events in the 24
hours after it, so counts already emitted may rise.  Each micro-batch

1. appends its new events to an event store (``store/batch_id=N/day=D``);
2. finds the (applicant, day) cells its events can change: their own day and
   the next one;
3. recomputes the trailing counts of the events in those cells from the
   store, reading the previous day as look-back context (partition pruning
   keeps the read to the affected days); and
4. appends the recomputed rows to an update log (``updates/batch_id=N``).

The result table keeps, per application, the row of its latest batch.  Every
step overwrites only the folders of its own batch, so replaying a batch after a
failure writes the same files again; the streaming checkpoint records which
batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.operators import counters
from ringfence.operators.joins import lookup_join

APPLICANT = "national_id"
KEY = "application_id"
SPANS = {"multiple_applications_last_1h": counters.MICROS_PER_HOUR,
         "multiple_applications_last_24h": counters.MICROS_PER_DAY}


def _day(ts: str = "ts"):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(counters.MICROS_PER_DAY)).cast("long")


def _process(store: str, updates: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(KEY, "ts", APPLICANT).withColumn("day", _day())
        new = new.persist()
        new.write.mode("overwrite").partitionBy("day").parquet(f"{store}/batch_id={batch_id}")
        cells = new.select(APPLICANT, F.explode(F.array(F.col("day"), F.col("day") + 1))
                           .alias("day")).distinct()
        context_cells = cells.select(APPLICANT, F.explode(F.array(F.col("day"), F.col("day") - 1))
                                     .alias("day")).distinct()
        days = [r["day"] for r in context_cells.select("day").distinct().collect()]
        history = spark.read.parquet(store).where(F.col("day").isin(days)) \
            .select(KEY, "ts", APPLICANT, "day")
        context = lookup_join(history, context_cells, on=[APPLICANT, "day"], how="left_semi")
        counted = counters.trailing_counts(context, APPLICANT, "ts", SPANS)
        changed = lookup_join(counted, cells, on=[APPLICANT, "day"], how="left_semi")
        changed.select(KEY, *SPANS, F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        new.unpersist()
    return run


def maintain(stream: DataFrame, work: str, available_now: bool = True):
    """Start the stream that keeps the store and update log under ``work``."""
    distinct = stream.select(KEY, "ts", APPLICANT).dropDuplicates([KEY])
    writer = distinct.writeStream.foreachBatch(_process(f"{work}/store", f"{work}/updates")) \
        .option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, work: str) -> DataFrame:
    """Per application, the counts from its most recent update."""
    updates = spark.read.parquet(f"{work}/updates")
    latest = updates.groupBy(KEY).agg(
        F.max_by(F.struct(*SPANS), F.col("batch_id")).alias("_c"))
    return latest.select(KEY, *[F.col(f"_c.{c}").alias(c) for c in SPANS])
