"""Streaming jobs.  Each starts (or resumes, given the same ``work_dir``) its
stream, processes every file available now, and returns its result table.

``max_files_per_trigger`` bounds the files per micro-batch; a run with the same
``work_dir`` continues from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringfence.operators.monitoring import finish_totals
from ringfence.session import new_output_dir
from ringfence.sources.tables import read_table
from ringfence.streaming import ingest as ing
from ringfence.streaming import monitoring as mon
from ringfence.streaming import velocity
from ringfence.streaming.sources import stream_files

COUNTER_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in
     ("total_predictions", "fraud_predictions", "_score_sum", "_b0", "_b1", "_b2", "_b3")])


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or new_output_dir(spark, name)


def stream_inference_metrics(spark: SparkSession, folder: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals and score histogram of served predictions since the stream began."""
    work = _work(spark, "stream_inference_metrics", work_dir)
    mon.use_rocksdb_state(spark)
    stream = stream_files(spark, folder, "prediction_log", max_files_per_trigger)
    mon.run_to_end(mon.running_totals(stream, f"{work}/totals", f"{work}/checkpoint"))
    counters = mon.latest_totals(spark, f"{work}/totals", COUNTER_SCHEMA)
    if counters.isEmpty():
        counters = spark.createDataFrame([(0, 0, 0, 0, 0, 0, 0)], COUNTER_SCHEMA)
    return finish_totals(counters, [], with_distribution=True)


def stream_metrics_by_activation(spark: SparkSession, folder: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals that restart at every model activation."""
    work = _work(spark, "stream_metrics_by_activation", work_dir)
    mon.use_rocksdb_state(spark)
    activations = read_table(spark, folder, "model_activations")
    stream = stream_files(spark, folder, "prediction_log", max_files_per_trigger)
    mon.run_to_end(mon.per_activation_totals(stream, activations, f"{work}/totals",
                                             f"{work}/checkpoint"))
    schema = T.StructType([T.StructField("activation_id", T.LongType()), *COUNTER_SCHEMA.fields])
    counters = mon.latest_totals(spark, f"{work}/totals", schema)
    joined = activations.select("activation_id", "model_version").join(
        counters, "activation_id", "left").na.fill(0, subset=[f.name for f in COUNTER_SCHEMA])
    return finish_totals(joined, ["activation_id", "model_version"], with_distribution=False)


def stream_ingest_application_log(spark: SparkSession, folder: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each intake submission once to a table, across restarts."""
    work = _work(spark, "stream_ingest_application_log", work_dir)
    mon.use_rocksdb_state(spark)
    stream = stream_files(spark, folder, "application_log", max_files_per_trigger)
    mon.run_to_end(ing.ingest(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{work}/table").select(
        "application_id", "ts", "national_id", "device_id", "ip_address", "status", "channel",
        "ingested_at")


def stream_velocity_counters(spark: SparkSession, folder: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Trailing 1-hour and 24-hour applicant counts kept current as the log streams in."""
    work = _work(spark, "stream_velocity_counters", work_dir)
    mon.use_rocksdb_state(spark)
    stream = stream_files(spark, folder, "application_log", max_files_per_trigger)
    mon.run_to_end(velocity.maintain(stream, work))
    return velocity.current_counts(spark, work)
