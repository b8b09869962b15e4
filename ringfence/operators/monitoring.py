"""Monitoring aggregates of served predictions.

Inputs carry a ``fraud_score`` (0-100 int) column; see
``ringfence.functions.scoring``.  All aggregates are count/sum combinations
that Spark computes with a partial aggregate per task, so the shuffle carries
one small row per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringfence.functions.scoring import SCORE_BUCKETS
from ringfence.operators.ordering import running_totals
from ringfence.session import ensure_checkpoint_dir


def _is_fraud_score():
    return F.col("fraud_score") > 50


def bucket_counts(score: str = "fraud_score"):
    """Four ``count_if`` aggregates, one per histogram bucket, so empty buckets stay 0."""
    s = F.col(score)
    return [F.count_if(s.between(lo, hi)).alias(f"_b{i}")
            for i, (_, lo, hi) in enumerate(SCORE_BUCKETS)]


def bucket_map():
    """The four bucket counts as a map with all four keys."""
    parts = []
    for i, (label, _, _) in enumerate(SCORE_BUCKETS):
        parts += [F.lit(label), F.col(f"_b{i}")]
    return F.create_map(*parts)


def inference_totals(scored: DataFrame, group_cols: Sequence[str] = (),
                     with_distribution: bool = False) -> DataFrame:
    """total, fraud (score above 50) and legit counts, fraud rate and mean score.

    Ungrouped input with no rows gives one row of zeros.
    """
    aggs = [F.count(F.lit(1)).alias("total_predictions"),
            F.count_if(_is_fraud_score()).alias("fraud_predictions"),
            F.coalesce(F.sum("fraud_score"), F.lit(0)).alias("_score_sum")]
    if with_distribution:
        aggs += bucket_counts()
    grouped = scored.groupBy(*group_cols) if group_cols else scored.groupBy()
    return finish_totals(grouped.agg(*aggs), group_cols, with_distribution)


def finish_totals(agg: DataFrame, group_cols: Sequence[str], with_distribution: bool) -> DataFrame:
    total = F.col("total_predictions")
    denom = F.greatest(total, F.lit(1)).cast("double")
    cols = [*group_cols, total.alias("total_predictions"),
            F.col("fraud_predictions"),
            (total - F.col("fraud_predictions")).alias("legit_predictions"),
            F.round(F.col("fraud_predictions") / denom, 4).alias("fraud_rate"),
            F.round(F.col("_score_sum") / denom, 2).alias("avg_fraud_score")]
    if with_distribution:
        cols.append(bucket_map().alias("score_distribution"))
    return agg.select(*cols)


def score_distribution(scored: DataFrame) -> DataFrame:
    """Exactly four rows, bucket and predictions, empty buckets included."""
    counts = scored.agg(*bucket_counts())
    stack = ", ".join(f"'{label}', _b{i}" for i, (label, _, _) in enumerate(SCORE_BUCKETS))
    return counts.selectExpr(f"stack({len(SCORE_BUCKETS)}, {stack}) as (bucket, predictions)")


def probability_quantiles(df: DataFrame, group_cols: Sequence[str],
                          quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each value is a row's probability whose rank is
    within ``n / accuracy`` of the exact rank."""
    q = F.percentile_approx("probability", list(quantiles), accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def population_stability(served: DataFrame, expected: DataFrame, key: str, period: str,
                         least_share: float = 0.0001) -> DataFrame:
    """How far the fraud scores of each ``key`` and ``period`` have moved from the expected ones.

    Both tables hold a ``fraud_score``.  ``psi`` sums, over the score buckets,
    the difference of the shares times the logarithm of their ratio; a share below
    ``least_share`` is raised to it.  It is null for a key without expected scores.
    """
    buckets = range(len(SCORE_BUCKETS))

    def counted(df: DataFrame, keys: list[str], total: str, prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(total), *[
            F.count_if(F.col("fraud_score").between(low, high)).alias(f"{prefix}{i}")
            for i, (_, low, high) in enumerate(SCORE_BUCKETS)])

    both = counted(served, [key, period], "predictions", "a").join(
        counted(expected, [key], "training_rows", "b"), key, "left")

    def share(count: str, total: str):
        return F.greatest(F.col(count) / F.col(total), F.lit(least_share))

    moved = [(share(f"a{i}", "predictions"), share(f"b{i}", "training_rows")) for i in buckets]
    psi = sum(((a - b) * F.log(a / b) for a, b in moved), F.lit(0.0))
    return both.select(key, period, "predictions", F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
                       F.when(F.col("training_rows") > 0, psi).alias("psi"))


def distribution_distances(before: DataFrame, after: DataFrame, numbers: Sequence[str], strings: Sequence[str]) -> DataFrame:
    """(feature, before_missing, after_missing, distance) for every column of ``numbers`` and ``strings``.

    ``distance`` compares the values that are there.  For numbers it is the greatest difference
    between the shares at or below any value, for strings half the sum of differences between
    the shares of each; null if a side has no value.  Null and NaN are missing.  Values are
    counted once for all features, so only distinct ones are put in order.
    """
    ensure_checkpoint_dir(before.sparkSession)
    empty = F.lit(None)
    entries = [(name, F.nanvl(F.col(name).cast("double"), empty.cast("double")), empty.cast("string")) for name in numbers]
    entries += [(name, empty.cast("double"), F.col(name).cast("string")) for name in strings]
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), number.alias("number"), text.alias("text"))
                                  for name, number, text in entries])).alias("entry")
    sides = before.select(stacked, F.lit(1).alias("a")).union(after.select(stacked, F.lit(0).alias("a")))
    counts = sides.groupBy("entry.feature", "entry.number", "entry.text").agg(
        F.sum("a").alias("a"), F.sum(1 - F.col("a")).alias("b"))
    # Ranges come from a sample, so they are written once and not drawn again.
    counts = counts.repartitionByRange("feature", "number").withColumn("range", F.spark_partition_id()).checkpoint()
    there = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(*[F.sum(F.when(kept, F.col(side)).otherwise(0)).alias(f"{side}_{name}")
                                             for side in "ab" for name, kept in (("there", there), ("gone", ~there))])
    ordered = running_totals(counts.where("number is not null"), ["feature"], [F.col("number")], F.col("range"),
                             {"a_below": F.col("a"), "b_below": F.col("b")})

    def apart(a: str, b: str) -> Column:
        return F.abs(F.try_divide(F.col(a), F.col("a_there")) - F.try_divide(F.col(b), F.col("b_there")))

    greatest = ordered.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(apart("a_below", "b_below")).alias("distance"))
    half = counts.where("text is not null").join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(apart("a", "b")) / 2).alias("distance"))
    return totals.join(greatest.union(half), "feature", "left").select("feature", *[
        F.try_divide(F.col(f"{side}_gone"), F.col(f"{side}_gone") + F.col(f"{side}_there")).alias(name)
        for side, name in (("a", "before_missing"), ("b", "after_missing"))], "distance")
