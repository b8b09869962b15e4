"""Training, evaluation and batch-scoring jobs over the labelled extract.

Models that score later applications are fitted on the training window, together with
the statistics that derived features need, and are saved with them.  Models of the
stratified split share one feature table, derived over all applications.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.timeutil import utc_instant
from ringfence.operators import evaluation as ev
from ringfence.operators import sampling
from ringfence.operators.features import FeatureStatistics
from ringfence.operators.modeling import (BoostingParams, FraudModel, fit_boosted_trees,
                                          fit_neural, with_bands)
from ringfence.plans.extract import TABLE, applications, feature_table, training_applications, training_window
from ringfence.schema import FULL_SPEC, LABEL, LEAK_FREE_SPEC, TRAIN_CUTOFF, FeatureSpec
from ringfence.session import ensure_checkpoint_dir, new_output_dir
from ringfence.sources.tables import table_version

KEY = "application_id"
# Checkpointed tables of this session (feature table, split), by input folder and the
# state of its files: they are read back from the checkpoint folder, so reusing them never recomputes.
_TABLES: dict[tuple, DataFrame] = {}
# Trees of a model that is fitted on its whole window, with no rows held back to stop it.
TIME_SPLIT_TREES = 150


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated extract with every derived feature.

    The table is checkpointed into the session's checkpoint folder, once per
    session and folder: model fitting scans it many times, and the checkpoint
    cuts its lineage so that neither the plans nor a lost executor's
    recomputation grow with it.
    """
    key = (id(spark), "features", folder, table_version(spark, folder, TABLE))
    if key not in _TABLES:
        ensure_checkpoint_dir(spark)
        # Each statistic reads the applications again, so copies are dropped once, before.
        _TABLES[key] = feature_table(applications(spark, folder).checkpoint()).checkpoint(eager=True)
    return _TABLES[key]


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    df = applications(spark, folder).select(KEY)
    return sampling.shuffled_index(df, KEY, seed).select(KEY, "row_index")


def stratified_split(spark: SparkSession, folder: str,
                     seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    df = applications(spark, folder).select(KEY, LABEL)
    return sampling.stratified_split(df, KEY, LABEL, seed).select(KEY, "split")


def plant_clusters(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    df = applications(spark, folder).select(KEY, LABEL)
    return sampling.plant_clusters(df, KEY, LABEL, seed).select(KEY, "planted_cluster_id")


# Models fitted in this session, keyed by input folder, the state of its files and fit
# settings, so jobs that need the same fit (scoring, round trips, reports) share it.
_FITTED: dict[tuple, object] = {}


def shared_fit(spark: SparkSession, folder: str, key: tuple, fit):
    """What ``fit`` returns, fitted once per session for the same data and ``key``."""
    full = (id(spark), folder, table_version(spark, folder, TABLE), *key)
    if full not in _FITTED:
        _FITTED[full] = fit()
    return _FITTED[full]


def time_split_model(spark: SparkSession, folder: str) -> FraudModel:
    """The session's boosted-tree model of the applications before the cutoff, with the
    statistics that their features need."""
    def fit():
        window, statistics = _window(spark, folder)
        return replace(fit_boosted_trees(statistics.apply(window), params=BoostingParams(max_trees=TIME_SPLIT_TREES)),
                       statistics=statistics)
    return shared_fit(spark, folder, ("time",), fit)


def _window(spark: SparkSession, folder: str) -> tuple[DataFrame, FeatureStatistics]:
    ensure_checkpoint_dir(spark)
    window = training_applications(spark, folder).checkpoint()
    return window, FeatureStatistics.fit(window)


def split_model(spark: SparkSession, folder: str, spec: FeatureSpec = FULL_SPEC,
                params: BoostingParams = BoostingParams()) -> FraudModel:
    """The session's boosted-tree model fitted on the train part of the stratified
    split, stopped on its validation part."""
    def fit():
        df = split_features(spark, folder)
        return fit_boosted_trees(df.where("split = 'train'"), spec, params,
                                 validation=df.where("split = 'validation'"))
    return shared_fit(spark, folder, ("split", spec, params), fit)


def train_boosted_trees(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the training window, save the model, score the later applications."""
    model = time_split_model(spark, folder)
    model.save(out_dir or new_output_dir(spark, "boosted_trees"))
    return model.score_applications(_later(applications(spark, folder)), [KEY])


def _later(df: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Applications submitted at or after ``cutoff``: the rows a model is applied to."""
    return df.where(F.col("submitted_at") >= utc_instant(cutoff))


def _saved_model(spark: SparkSession, folder: str) -> str:
    """Where a new bundle of the session's model lies."""
    path = new_output_dir(spark, "model")
    time_split_model(spark, folder).save(path)
    return path


def score_table(df: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score the applications ``df`` with the bundle at ``model_path``, write the scored table
    and return it as written.  Outcomes are no input, known or not."""
    spark = df.sparkSession
    model = FraudModel.load(spark, model_path)
    scored = with_bands(model.score_applications(df.drop(LABEL), [KEY]))
    scored.select(KEY, "probability", "fraud_score", "risk_level").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def batch_score_applications(spark: SparkSession, folder: str, out_dir: str | None = None,
                             model_path: str | None = None) -> DataFrame:
    """Score every application with a saved model; one is trained and saved when no path is given."""
    return score_table(applications(spark, folder), model_path or _saved_model(spark, folder),
                       out_dir or new_output_dir(spark, "scored_applications"))


def score_unlabelled_applications(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  model_path: str | None = None) -> DataFrame:
    """Score the applications since the cutoff, whose outcomes are not known yet, with a saved model."""
    return score_table(_later(applications(spark, folder)), model_path or _saved_model(spark, folder),
                       out_dir or new_output_dir(spark, "scored_new_applications"))


def split_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with its stratified ``split`` column, checkpointed once per
    session and folder."""
    key = (id(spark), "split", folder, table_version(spark, folder, TABLE))
    if key not in _TABLES:
        _TABLES[key] = sampling.stratified_split(features(spark, folder), KEY, LABEL) \
            .checkpoint(eager=True)
    return _TABLES[key]


def risk_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out applications per predicted risk band, and how many are fraud."""
    df = split_features(spark, folder)
    model = split_model(spark, folder)
    scored = with_bands(model.score(df.where("split = 'test'"), [KEY, LABEL]), digits=None)
    return scored.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col(LABEL) == 1).alias("fraud"))


def leakage_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test quality with and without the cluster columns, on one shared split."""
    df = split_features(spark, folder)
    rows = []
    specs = (FULL_SPEC, LEAK_FREE_SPEC)
    # Both are fitted side by side, as trees grow in one task.
    with ThreadPoolExecutor(len(specs)) as pool:
        models = list(pool.map(lambda spec: split_model(spark, folder, spec), specs))
    for spec, model in zip(specs, models):
        test = _labelled(model.score(df.where("split = 'test'"), [KEY, LABEL]))
        m = ev.ranking_metrics(test).first()
        rows.append((spec.name, len(spec.features), m["auc_roc"], m["average_precision"]))
    return spark.createDataFrame(
        rows, "feature_set string, n_features int, test_auc_roc double, test_auc_pr double")


def neural_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward classifier over the grouped features, trained before the cutoff."""
    window, statistics = _window(spark, folder)
    model = replace(fit_neural(statistics.apply(window)), statistics=statistics)
    return model.score_applications(_later(applications(spark, folder)), [KEY])


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save a bundle, read it back by path, and score the later applications with both."""
    model, df = time_split_model(spark, folder), applications(spark, folder)
    later = _later(df)
    evaluation = ev.evaluation_record(*[_labelled(model.score_applications(part, [KEY, LABEL]))
                                        for part in (training_window(df), later)])
    threshold = evaluation.first()["threshold"]
    model = replace(model, metadata=dict(model.metadata, threshold=threshold))
    path = out_dir or new_output_dir(spark, "model_bundle")
    model.save(path, evaluation)
    loaded = FraudModel.load(spark, path)
    saved = model.score_applications(later, [KEY]).withColumnRenamed("probability", "probability_saved")
    again = loaded.score_applications(later, [KEY]).withColumnRenamed("probability", "probability_loaded")
    return saved.join(again, KEY).withColumn("threshold", F.lit(loaded.threshold))


def _labelled(scored: DataFrame) -> DataFrame:
    """Labels and probabilities, written once as each measure reads them again."""
    return scored.select(F.col(LABEL).alias("label"), "probability").checkpoint()


def train_fraud_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job on the stratified split.

    Boosting stops by average precision on the validation part; the threshold is tuned for F1 on
    validation; the test record uses that threshold.  The bundle (fitted
    preprocessor, model, metadata, test evaluation) is written under a new
    version folder.  Returns the metadata record.
    """
    df = split_features(spark, folder)
    model = split_model(spark, folder)
    validation = _labelled(model.score(df.where("split = 'validation'"), [KEY, LABEL]))
    test = _labelled(model.score(df.where("split = 'test'"), [KEY, LABEL]))
    threshold = ev.optimal_threshold(validation).first()["threshold"]
    val_ranks = ev.ranking_metrics(validation).first()
    evaluation = ev.evaluation_record(validation, test, threshold=threshold)
    meta = dict(model.metadata, threshold=threshold, best_iteration=len(model.model) - 1,
                val_auc_roc=val_ranks["auc_roc"], val_auc_pr=val_ranks["average_precision"])
    bundle = FraudModel(model.spec, model.preprocessor, model.model, meta)
    bundle.save(out_dir or new_output_dir(spark, "fraud_model"), evaluation)
    row = (list(meta["feature_cols"]), list(meta["num_cols"]), list(meta["cat_cols"]),
           int(meta["n_features"]), int(meta["best_iteration"]), float(threshold),
           float(meta["scale_pos_weight"]), meta["val_auc_roc"], meta["val_auc_pr"])
    return spark.createDataFrame([row], "feature_cols array<string>, num_cols array<string>, "
                                 "cat_cols array<string>, n_features int, best_iteration int, "
                                 "threshold double, scale_pos_weight double, val_auc_roc double, "
                                 "val_auc_pr double")


def early_stopping(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Average precision per boosting round on train and validation; stop 30 rounds
    after the best validation round; save the model cut at the best round."""
    model = split_model(spark, folder)
    model.save(out_dir or new_output_dir(spark, "early_stopped_model"))
    return spark.createDataFrame(model.curve, "round int, train_average_precision double, "
                                 "validation_average_precision double, is_best boolean")
