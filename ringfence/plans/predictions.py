"""Jobs over the served-prediction log: evaluation against confirmed outcomes,
score bands and monitoring reports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.calendar import utc_date
from ringfence.functions.scoring import fraud_score, risk_level
from ringfence.functions.timeutil import utc_instant
from ringfence.operators import evaluation as ev
from ringfence.operators import monitoring as mon
from ringfence.schema import TRAIN_CUTOFF
from ringfence.session import new_output_dir
from ringfence.sources.tables import read_distinct


def served_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct served predictions."""
    return read_distinct(spark, folder, "prediction_log")


def confirmed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct predictions whose outcome is known: ``label``, ``probability`` and context."""
    df = served_predictions(spark, folder)
    return (df.where(F.col("probability").isNotNull() & F.col("is_fraud").isNotNull())
              .select(F.col("is_fraud").cast("int").alias("label"), "probability",
                      "model_version", "scored_at"))


def scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct predictions with a probability, with their 0-100 fraud score."""
    df = served_predictions(spark, folder).where(F.col("probability").isNotNull())
    return df.withColumn("fraud_score", fraud_score("probability"))


def optimal_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return ev.optimal_threshold(confirmed_outcomes(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return ev.confusion_counts(confirmed_outcomes(spark, folder), threshold)


def threshold_metrics(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return ev.threshold_metrics(confirmed_outcomes(spark, folder), threshold)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(confirmed_outcomes(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return ev.average_precision(confirmed_outcomes(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return ev.log_loss(confirmed_outcomes(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(confirmed_outcomes(spark, folder))


def roc_auc_binned(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    return ev.roc_auc_binned(confirmed_outcomes(spark, folder), bins)


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality and calibration per served model version."""
    df = confirmed_outcomes(spark, folder).where(F.col("model_version").isNotNull())
    df = df.select("model_version", "label", "probability").persist()
    ranks = ev.ranking_metrics(df, ["model_version"])
    loss = ev.log_loss(df, ["model_version"])
    return ranks.join(loss, "model_version").select(
        "model_version", F.col("n_rows").alias("predictions"), F.col("n_pos").alias("positives"),
        "auc_roc", "average_precision", "log_loss")


def evaluation_summary(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF,
                       out_dir: str | None = None) -> DataFrame:
    """Threshold tuned on predictions before ``cutoff``, metrics on the later ones.

    The record is written as JSON into ``out_dir`` (a fresh work folder by default).
    """
    df = confirmed_outcomes(spark, folder).persist()
    early = F.col("scored_at") < utc_instant(cutoff)
    record = ev.evaluation_record(df.where(early), df.where(~early))
    out_dir = out_dir or new_output_dir(spark, "evaluation_summary")
    record.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/evaluation")
    return spark.read.schema(record.schema).json(f"{out_dir}/evaluation")


def fraud_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    df = served_predictions(spark, folder)
    score = fraud_score("probability")
    return df.select("prediction_id", score.alias("fraud_score"), risk_level(score).alias("risk_level"))


def inference_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mon.inference_totals(scored_predictions(spark, folder))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return mon.score_distribution(scored_predictions(spark, folder))


def daily_inference_metrics(spark: SparkSession, folder: str) -> DataFrame:
    scored = scored_predictions(spark, folder).withColumn("day", utc_date("scored_at"))
    return mon.inference_totals(scored, ["day"], with_distribution=True)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and day, how far the served scores have moved from those that the
    version gave its training window."""
    def scored(table: str) -> DataFrame:
        rows = read_distinct(spark, folder, table).where(
            F.col("model_version").isNotNull() & F.col("probability").isNotNull() & ~F.isnan("probability"))
        return rows.withColumn("fraud_score", fraud_score("probability"))

    served = scored("prediction_log").withColumn("day", utc_date("scored_at"))
    return mon.population_stability(served, scored("training_scores"), "model_version", "day")


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    df = served_predictions(spark, folder).where(
        F.col("probability").isNotNull() & F.col("model_version").isNotNull())
    return mon.probability_quantiles(df, ["model_version"])


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one small record as a one-line JSON dataset."""
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(path)
