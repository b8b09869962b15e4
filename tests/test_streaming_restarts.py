"""Streams give the batch result also when their input arrives in several files
and the stream is stopped and restarted between them."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ringfence.plans import streams
from ringfence.plans.oracles import reference_sql
from tests.compare import assert_same_rows, duckdb_views


def _staged_copy(source_folder: str, table: str, parts: int) -> tuple[str, list]:
    """The table's rows cut into ``parts`` files (in the original row order), and
    the list of part tables; the caller writes them into ``<folder>/<table>.parquet/``."""
    rows = pq.read_table(os.path.join(source_folder, f"{table}.parquet"))
    step = -(-rows.num_rows // parts)
    return rows, [rows.slice(i * step, step) for i in range(parts)]


def _run_in_installments(spark, odd, table, job, other_tables=()):
    staging = tempfile.mkdtemp(prefix="ringfence-stream-")
    target = os.path.join(staging, f"{table}.parquet")
    os.makedirs(target)
    for name in other_tables:
        pq.write_table(pq.read_table(os.path.join(odd, f"{name}.parquet")),
                       os.path.join(staging, f"{name}.parquet"))
    _, pieces = _staged_copy(odd, table, 4)
    work = os.path.join(staging, "work")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(target, f"part-{i}.parquet"))
    job(spark, staging, work_dir=work, max_files_per_trigger=1).collect()
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, os.path.join(target, f"part-{i}.parquet"))
    return job(spark, staging, work_dir=work, max_files_per_trigger=1)


def test_running_totals_survive_a_restart(spark, odd):
    result = _run_in_installments(spark, odd, "prediction_log", streams.stream_inference_metrics)
    assert_same_rows(result, duckdb_views(odd), reference_sql("stream_inference_metrics"),
                     map_columns=("score_distribution",))


def test_activation_totals_survive_a_restart(spark, odd):
    result = _run_in_installments(spark, odd, "prediction_log",
                                  streams.stream_metrics_by_activation, ["model_activations"])
    assert_same_rows(result, duckdb_views(odd), reference_sql("stream_metrics_by_activation"))


def test_ingestion_survives_a_restart(spark, odd):
    result = _run_in_installments(spark, odd, "application_log",
                                  streams.stream_ingest_application_log)
    assert_same_rows(result, duckdb_views(odd), reference_sql("stream_ingest_application_log"))


def test_velocity_counters_survive_a_restart(spark, odd):
    result = _run_in_installments(spark, odd, "application_log", streams.stream_velocity_counters)
    assert_same_rows(result, duckdb_views(odd), reference_sql("trailing_counts"))
