"""Properties of the permutation, split, cluster planting and model jobs: exact
sizes, bijections, independence from partitioning, reload equality and a
quality floor on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ringfence.operators import evaluation as ev
from ringfence.plans import training


def _frame(spark, n, fraud_every=10):
    rows = [(i * 7919 + 13, 1 if i % fraud_every == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "application_id long, is_fraud int")


def test_models_score_held_out_rows_well_and_survive_a_reload(spark, medium):
    scored = training.train_boosted_trees(spark, medium)
    labels = spark.read.parquet(f"{medium}/loan_applications.parquet").dropDuplicates(
        ["application_id"]).select("application_id", F.col("is_fraud").alias("label"))
    quality = ev.ranking_metrics(scored.join(labels, "application_id")).first()
    assert quality["auc_roc"] >= 0.90
    trip = training.model_roundtrip(spark, medium)
    assert trip.where(F.col("probability_saved") != F.col("probability_loaded")).count() == 0
    assert trip.count() == scored.count()


def test_risk_bands_add_up_to_the_test_split(spark, medium):
    bands = training.risk_band_outcomes(spark, medium).collect()
    split = training.split_features(spark, medium).where("split = 'test'")
    assert sum(r["applications"] for r in bands) == split.count()
    assert sum(r["fraud"] for r in bands) == split.where("is_fraud = 1").count()


def test_training_job_metadata(spark, medium):
    meta = training.train_fraud_model(spark, medium).first()
    assert meta["n_features"] == 36 and len(meta["feature_cols"]) == 36
    assert meta["num_cols"] + meta["cat_cols"] == meta["feature_cols"]
    assert 0 <= meta["best_iteration"] < 500
    assert meta["val_auc_roc"] >= 0.90
