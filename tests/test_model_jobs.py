"""Boosted trees, the neural scorer, saved model versions and their jobs."""

from __future__ import annotations

import datetime as dt
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from ringfence.operators import evaluation as ev
from ringfence.plans import training
from ringfence.plans.extract import applications
from ringfence.schema import LABEL


@pytest.fixture(scope="module")
def rows(spark):
    """Two features that decide the label together, one that does not matter; a third of the rows is held."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 3)).round(2)
    label = ((x[:, 0] * x[:, 1] > 0) ^ (draw.random(3000) < 0.05)).astype(int)
    data = [(x[i].tolist(), int(label[i]), i % 3 == 0) for i in range(3000)]
    return spark.createDataFrame(data, "features array<double>, label int, held boolean").coalesce(1).checkpoint()


def test_statistics_of_features_do_not_read_the_extract_again(spark, small, monkeypatch):
    """Copies are dropped once, before the statistics that each read all applications."""
    seen = []
    monkeypatch.setattr(training, "_TABLES", {})
    monkeypatch.setattr(training, "feature_table", lambda df: seen.append(df) or df)
    assert training.features(spark, small).count() == applications(spark, small).count()
    assert seen[0].inputFiles() == []


def test_both_feature_sets_are_fitted_side_by_side(spark, small, monkeypatch):
    fit, together = training.split_model, threading.Barrier(2, timeout=60)
    monkeypatch.setattr(training, "split_model", lambda *args: together.wait() >= 0 and fit(*args))
    assert [row["feature_set"] for row in training.leakage_ablation(spark, small).collect()] == ["full", "leak_free"]


def test_scores_need_no_labels_and_no_other_rows(spark, medium, tmp_path):
    whole = training.score_unlabelled_applications(spark, medium, f"{tmp_path}/whole")
    path = training._saved_model(spark, medium)
    later = applications(spark, medium).where("submitted_at >= timestamp '2026-03-02 00:00:00'")
    changed = later.where("application_id % 3 = 0").withColumn(LABEL, 1 - F.col(LABEL))
    part = training.score_table(changed, path, f"{tmp_path}/part")
    assert part.count() == part.intersect(whole).count() > 100 and whole.count() == later.count()
    labelled = whole.join(later.select("application_id", F.col(LABEL).alias("label")), "application_id")
    assert ev.roc_auc(labelled).first()["auc_roc"] >= 0.85


def test_the_neural_scorer_ranks_later_applications(spark, medium):
    scored = training.neural_scorer(spark, medium)
    labels = applications(spark, medium).select("application_id", F.col(LABEL).alias("label"))
    assert ev.roc_auc(scored.join(labels, "application_id")).first()["auc_roc"] >= 0.85
