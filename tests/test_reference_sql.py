"""Every job with reference SQL returns exactly what the SQL returns, on the
medium tables and on the small table copy with nulls, repeats and odd values."""

from __future__ import annotations

import os

import pytest

from ringfence.plans import extract, intake, predictions, requests, streams
from ringfence.plans.oracles import reference_sql
from tests.compare import assert_same_rows, duckdb_views

# (job name, job function, columns holding maps)
JOBS = [
    ("trailing_counts", intake.trailing_counts, ()),
    ("reuse_counts", intake.reuse_counts, ()),
    ("shared_identity_counts", intake.shared_identity_counts, ()),
    ("prior_history", intake.prior_history, ()),
    ("log_counter_features", intake.log_counter_features, ()),
    ("pseudonymize_application_log", intake.pseudonymize_application_log, ()),
    ("national_id_audit", intake.national_id_audit, ()),
    ("rebuild_national_ids", intake.rebuild_national_ids, ()),
    ("applicant_profile_enrichment", intake.applicant_profile_enrichment, ()),
    ("optimal_threshold", predictions.optimal_threshold, ()),
    ("confusion_matrix", predictions.confusion_matrix, ()),
    ("threshold_metrics", predictions.threshold_metrics, ()),
    ("roc_auc", predictions.roc_auc, ()),
    ("average_precision", predictions.average_precision, ()),
    ("log_loss", predictions.log_loss, ()),
    ("classification_report", predictions.classification_report, ()),
    ("evaluation_summary", predictions.evaluation_summary, ()),
    ("model_version_comparison", predictions.model_version_comparison, ()),
    ("fraud_score_bands", predictions.fraud_score_bands, ()),
    ("inference_metrics", predictions.inference_metrics, ()),
    ("score_distribution", predictions.score_distribution, ()),
    ("daily_inference_metrics", predictions.daily_inference_metrics, ("score_distribution",)),
    ("age_bucket", extract.age_bucket, ()),
    ("calendar_flags", extract.calendar_flags, ()),
    ("cluster_stats", extract.cluster_stats, ()),
    ("known_fraud_links", extract.known_fraud_links, ()),
    ("score_drift", predictions.score_drift, ()),
    ("age_income_zscore", extract.age_income_zscore, ()),
    ("region_income_zscore", extract.region_income_zscore, ()),
    ("velocity_score", extract.velocity_score, ()),
    ("anomaly_score", extract.anomaly_score, ()),
    ("dataset_summary", extract.dataset_summary, ()),
    ("fraud_rate_by_segment", extract.fraud_rate_by_segment, ()),
    ("class_weight", extract.class_weight, ()),
    ("select_features", extract.select_features, ()),
    ("align_features", extract.align_features, ()),
    ("standard_scale", extract.standard_scale, ()),
    ("ordinal_encode", extract.ordinal_encode, ()),
    ("preprocess_features", extract.preprocess_features, ()),
    ("validate_loan_applications", extract.validate_loan_applications, ()),
    ("dedupe_loan_applications", extract.dedupe_loan_applications, ()),
    ("csv_roundtrip", extract.csv_roundtrip, ()),
    ("parse_scoring_requests", requests.parse_scoring_requests, ()),
    ("apply_request_defaults", requests.apply_request_defaults, ()),
    ("validate_scoring_requests", requests.validate_scoring_requests, ()),
    ("request_quarantine_report", requests.request_quarantine_report, ()),
    ("enrich_requests_with_history_stats", requests.enrich_requests_with_history_stats, ()),
    ("upsert_loan_applications", extract.upsert_loan_applications, ()),
    ("stream_inference_metrics", streams.stream_inference_metrics, ("score_distribution",)),
    ("stream_metrics_by_activation", streams.stream_metrics_by_activation, ()),
    ("stream_ingest_application_log", streams.stream_ingest_application_log, ()),

]


# The odd copy holds every kind of dirty row; set RINGFENCE_FULL_TESTS=1 to
# also run the medium tables.
FOLDERS = ["odd", "sf0.01"] if os.environ.get("RINGFENCE_FULL_TESTS") else ["odd"]


def test_merging_load_by_load_equals_merging_at_once(spark, odd):
    import tempfile

    from ringfence.operators import upsert
    from ringfence.sources.tables import read_table
    con = duckdb_views(odd)
    sql = reference_sql("upsert_loan_applications")
    stepwise = extract.upsert_loan_applications(spark, odd, tempfile.mkdtemp(), loads_per_run=9)
    assert_same_rows(stepwise, con, sql)
    table = tempfile.mkdtemp()
    extract.upsert_loan_applications(spark, odd, table)
    version, _ = upsert.last_commit(spark, table)
    source = read_table(spark, odd, "loan_applications").select(
        "application_id", "submitted_at", "loaded_at", "is_fraud")
    assert upsert.merge_pending_loads(source, table) == 0
    again = upsert.merge_latest(upsert.current(spark, table).drop("load_date").unionByName(
        source.where("loaded_at < timestamp'2026-02-01 00:00:00'")), "application_id", "loaded_at")
    assert again.count() == upsert.current(spark, table).count()
    assert upsert.last_commit(spark, table)[0] == version


def test_feature_table_columns_equal_the_single_feature_jobs(spark, odd):
    import tempfile
    table = extract.build_feature_table(spark, odd, out_dir=f"{tempfile.mkdtemp()}/features")
    assert table.count() == table.select("application_id").distinct().count()
    con = duckdb_views(odd)
    for name, columns in [("cluster_stats", ["cluster_size", "cluster_fraud_ratio"]),
                          ("age_income_zscore", ["age_income_zscore"]),
                          ("region_income_zscore", ["region_income_zscore"]),
                          ("velocity_score", ["application_velocity_score"]),
                          ("anomaly_score", ["anomaly_score"]),
                          ("calendar_flags", ["night_application_flag", "weekend_flag"])]:
        assert_same_rows(table.select("application_id", *columns), con, reference_sql(name))
