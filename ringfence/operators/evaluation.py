"""Evaluation aggregates over (label, probability) tables.

Every function takes a DataFrame with an integer ``label`` (0/1) and a double
``probability`` and returns a small aggregate DataFrame.  Metrics that need
the global score order (ROC area, average precision) first collapse rows to
one row per distinct score, then take prefix sums with the bucketed helper of
``ordering``, so no step runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.operators.ordering import quantile_bucketizer, running_totals

# Threshold grid of the F1 search: 0.05 + i * step for i = 0..89, computed in
# doubles the way NumPy's arange builds 0.05, 0.06, ..., 0.94.
GRID_START = 0.05
GRID_STEP = 0.01
GRID_SIZE = 90
DEFAULT_THRESHOLD = 0.5
# Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
LOG_LOSS_EPS = 2.0 ** -52


def threshold_grid() -> list[float]:
    delta = (GRID_START + GRID_STEP) - GRID_START
    return [GRID_START + i * delta for i in range(GRID_SIZE)]


def _safe_div(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn at ``probability >= threshold``; zero counts when a class is absent."""
    pred = F.col("probability") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    aggs = [
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    ]
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    return grouped.agg(*aggs)


def metrics_from_counts(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    """Accuracy, precision, recall, specificity, F1 and MCC from a tp/fp/fn/tn row."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    values = {
        "accuracy": _safe_div(tp + tn, tp + fp + fn + tn),
        "precision": _safe_div(tp, tp + fp),
        "recall": _safe_div(tp, tp + fn),
        "specificity": _safe_div(tn, tn + fp),
        "f1_score": _safe_div(2 * tp, 2 * tp + fp + fn),
        "mcc": _safe_div(tp * tn - fp * fn, denom),
    }
    if digits is not None:
        values = {k: F.round(v, digits) for k, v in values.items()}
    keep = [c for c in counts.columns if c not in ("tp", "fp", "fn", "tn")]
    return counts.select(*keep, *[v.alias(k) for k, v in values.items()],
                         "tp", "fp", "fn", "tn")


def threshold_metrics(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    out = metrics_from_counts(confusion_counts(df, threshold))
    return out.select("accuracy", "precision", "recall", "specificity", "f1_score", "mcc")


def optimal_threshold(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The F1-best threshold of the grid (lowest on ties; 0.5 with F1 0 if every F1 is 0).

    One scan counts rows per (number of grid values passed, label); the 90
    candidates are then scored on that table of at most 182 rows per group.
    """
    spark = df.sparkSession
    grid = threshold_grid()
    splits = [float("-inf")] + grid + [float("inf")]
    from pyspark.ml.feature import Bucketizer
    passed = Bucketizer(splits=splits, inputCol="probability", outputCol="_passed",
                        handleInvalid="keep").transform(df)
    hist = passed.groupBy(*group_cols, "_passed").agg(
        F.count_if(F.col("label") == 1).alias("_pos"),
        F.count_if(F.col("label") != 1).alias("_neg"))
    cands = spark.createDataFrame([(i, t) for i, t in enumerate(grid)], "i int, t double")
    # Row with k grid values passed is predicted positive at candidate i iff k > i.
    scored = F.broadcast(cands).crossJoin(hist)
    at_t = scored.groupBy(*group_cols, "i", "t").agg(
        F.sum(F.when(F.col("_passed") > F.col("i"), F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_passed") > F.col("i"), F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_passed") <= F.col("i"), F.col("_pos")).otherwise(0)).alias("fn"))
    f1 = _safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    best = at_t.withColumn("f1", f1).groupBy(*group_cols).agg(
        F.min(F.struct((-F.col("f1")).alias("neg_f1"), F.col("t").alias("t"))).alias("_b"))
    found = F.col("_b.neg_f1") < 0
    return best.select(
        *group_cols,
        F.when(found, F.col("_b.t")).otherwise(F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.when(found, -F.col("_b.neg_f1")).otherwise(F.lit(0.0)).alias("f1"))


def _empty_guard(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """A one-row frame for ungrouped aggregates over possibly empty input."""
    return df.groupBy(*group_cols) if group_cols else df.groupBy()


def score_curve(df: DataFrame, group_cols: Sequence[str] = (), buckets: int = 1000) -> DataFrame:
    """One row per (group, distinct probability) with positive and negative counts and
    their running totals from the highest probability down (inclusive)."""
    per_score = df.groupBy(*group_cols, "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    per_score = per_score.persist()
    bucketizer = quantile_bucketizer(per_score, "probability", buckets)
    staged = bucketizer.setOutputCol("_qb").transform(per_score)
    return running_totals(
        staged, group_cols, [F.col("probability").desc()], F.col("_qb"),
        {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, inclusive=True,
        descending_buckets=True, small_bucket_table=not group_cols).drop("_qb")


def ranking_metrics(df: DataFrame, group_cols: Sequence[str] = (), buckets: int = 1000) -> DataFrame:
    """Exact ROC area (ties count half) and step-sum average precision per group.

    Columns: group columns, n_rows, n_pos, auc_roc, average_precision.
    """
    curve = score_curve(df, group_cols, buckets)
    totals = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_pos"))
    joined = (curve.join(F.broadcast(totals), on=list(group_cols)) if group_cols
              else curve.crossJoin(F.broadcast(totals)))
    n_neg = F.col("n_rows") - F.col("n_pos")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    auc_term = pos * (n_neg.cast("double") - F.col("cum_neg") + neg / F.lit(2.0))
    ap_term = pos * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    sums = joined.groupBy(*group_cols).agg(
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"))
    out = (totals.join(sums, on=list(group_cols), how="left") if group_cols
           else totals.crossJoin(sums))
    n_pos, n_neg_d = F.col("n_pos").cast("double"), (F.col("n_rows") - F.col("n_pos")).cast("double")
    return out.select(
        *group_cols, "n_rows", "n_pos",
        F.when((F.col("n_pos") > 0) & (F.col("n_rows") > F.col("n_pos")),
               F.col("_auc") / (n_pos * n_neg_d)).alias("auc_roc"),
        F.when(F.col("n_pos") > 0, F.col("_ap") / n_pos).alias("average_precision"))


def roc_auc(df: DataFrame) -> DataFrame:
    return ranking_metrics(df).select("n_rows", "n_pos", "auc_roc")


def average_precision(df: DataFrame) -> DataFrame:
    return ranking_metrics(df).select("average_precision")


def log_loss(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean negative log-likelihood, probabilities clipped to [2^-52, 1 - 2^-52]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    nll = F.when(F.col("label") == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    return _empty_guard(df, group_cols).agg(F.avg(nll).alias("log_loss"))


def roc_auc_binned(df: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` quantile bins of the probability.

    Rows in one bin count as tied, so the error is at most half the share of
    positive-negative pairs that fall in a common bin; quantile bins keep each
    bin near 1/bins of the rows.  Only the bin table (at most ``bins`` rows)
    is ordered, and it fits in one task by construction.
    """
    bucketizer = quantile_bucketizer(df, "probability", bins, relative_error=1.0 / (10 * bins))
    binned = bucketizer.setOutputCol("_bin").transform(df)
    per_bin = binned.groupBy("_bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    from pyspark.sql import Window
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    curve = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = curve.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0)))
        .alias("_s"))
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return totals.crossJoin(agg).select(
        "n_rows",
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
        .alias("auc_roc_approx"))


def classification_report(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    c = confusion_counts(df, threshold)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1, f1_1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn), _safe_div(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp), _safe_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_div(tp + tn, total)
    null = F.lit(None).cast("double")

    def row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1_score"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("legit", p0, r0, f1_0, s0),
        row("fraud", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, total),
            _safe_div(r0 * s0 + r1 * s1, total), _safe_div(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return c.select(F.inline(rows))


def evaluation_record(tune: DataFrame, evaluate: DataFrame, digits: int = 4,
                      threshold: float | None = None) -> DataFrame:
    """The evaluation record: threshold tuned on ``tune`` (unless given), metrics on ``evaluate``."""
    spark: SparkSession = evaluate.sparkSession
    if threshold is None:
        threshold = optimal_threshold(tune).first()["threshold"]
    counts = metrics_from_counts(confusion_counts(evaluate, threshold), digits=digits)
    ranks = ranking_metrics(evaluate)
    loss = log_loss(evaluate)
    rec = counts.crossJoin(ranks).crossJoin(loss)
    r = lambda c: F.round(F.col(c), digits)
    return rec.select(
        F.lit(float(threshold)).alias("threshold"),
        r("auc_roc").alias("auc_roc"), r("average_precision").alias("auc_pr"),
        r("log_loss").alias("log_loss"),
        "accuracy", "precision", "recall", "specificity", "f1_score", "mcc",
        F.struct("tp", "fp", "fn", "tn").alias("confusion_matrix"),
        F.col("n_rows").alias("total_samples"), F.col("n_pos").alias("fraud_samples"),
        (F.col("n_rows") - F.col("n_pos")).alias("legit_samples"))
