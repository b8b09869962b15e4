"""Statistical features of the labelled extract.

Every feature is a whole-table or per-group statistic joined back onto the
rows.  Statistics come from grouped aggregates (partial aggregation per task,
so a hot group costs one row per task in the shuffle) and are attached with a
size-checked broadcast join; global minima and maxima are a one-row aggregate.
No window is partitioned by a low-cardinality group, so a group holding most
of the rows never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.bands import age_bucket
from ringfence.functions.calendar import night_flag, weekend_flag
from ringfence.functions.rounding import round_half_even
from ringfence.functions.text import category_key
from ringfence.operators.joins import lookup_join

# Added to the deviation (z-scores) and the range (min-max scaling).
EPSILON = 1e-9


def with_category_key(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: the trimmed, NFC-normalized, lower-cased form of ``raw``.

    The Python normalization runs once per distinct raw value, not per row;
    the map from raw text to key is joined back.  A null stays null.
    """
    raw_values = df.select(raw).where(F.col(raw).isNotNull()).distinct()
    mapping = raw_values.select(raw, category_key(raw).alias(out))
    return lookup_join(df, mapping, on=raw, how="left")


def fit_cluster_stats(df: DataFrame, cluster: str = "cluster_id",
                      label: str = "is_fraud") -> DataFrame:
    """One row per cluster (id at least 0): its size and fraud share (3 decimals)."""
    return (df.where(_in_cluster(cluster)).groupBy(cluster)
              .agg(F.count(F.lit(1)).alias("cluster_size"),
                   round_half_even(F.avg(F.col(label).cast("double")), 3)
                   .alias("cluster_fraud_ratio")))


def _in_cluster(cluster: str) -> Column:
    return F.coalesce(F.col(cluster) >= 0, F.lit(False))


def apply_cluster_stats(df: DataFrame, stats: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Attach cluster size and ratio; rows outside any cluster get 1 and 0.0.

    Unclustered rows are most of the table, so they bypass the join instead of
    piling up in the join partition of a single key.
    """
    inside = _in_cluster(cluster)
    clustered = lookup_join(df.where(inside), stats, on=cluster, how="left")
    alone = df.where(~inside).select(
        *df.columns, F.lit(1).cast("long").alias("cluster_size"),
        F.lit(0.0).alias("cluster_fraud_ratio"))
    return clustered.select(*df.columns, "cluster_size", "cluster_fraud_ratio").unionByName(alone)


def cluster_stats(df: DataFrame, cluster: str = "cluster_id", label: str = "is_fraud") -> DataFrame:
    """Add ``cluster_size`` and ``cluster_fraud_ratio`` computed on ``df`` itself."""
    return apply_cluster_stats(df, fit_cluster_stats(df, cluster, label), cluster)


def fit_group_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per non-null group: count, mean and sample deviation of the non-null values."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
              .agg(F.count(value).alias(f"{group}__n"), F.avg(value).alias(f"{group}__mean"),
                   F.stddev_samp(value).alias(f"{group}__std")))


def apply_group_zscore(df: DataFrame, stats: DataFrame, value: str, group: str, out: str,
                       digits: int = 3) -> DataFrame:
    """Add ``out = (value - mean) / (sample std + 1e-9)`` rounded; null when the value
    or group is null or the group has fewer than two values."""
    joined = lookup_join(df, stats, on=group, how="left")
    z = (F.col(value) - F.col(f"{group}__mean")) / (F.col(f"{group}__std") + F.lit(EPSILON))
    z = F.when(F.col(f"{group}__n") >= 2, round_half_even(z, digits))
    return joined.withColumn(out, z).drop(f"{group}__n", f"{group}__mean", f"{group}__std")


def group_zscore(df: DataFrame, value: str, group: str, out: str, digits: int = 3) -> DataFrame:
    return apply_group_zscore(df, fit_group_stats(df, value, group), value, group, out, digits)


AGE_BAND = "_rf_band"
REGION_KEY = "_rf_region"


def age_income_zscore(df: DataFrame) -> DataFrame:
    banded = df.withColumn(AGE_BAND, age_bucket("age"))
    return group_zscore(banded, "monthly_income", AGE_BAND, "age_income_zscore").drop(AGE_BAND)


def region_income_zscore(df: DataFrame) -> DataFrame:
    keyed = with_category_key(df, "region", REGION_KEY)
    return group_zscore(keyed, "monthly_income", REGION_KEY, "region_income_zscore") \
        .drop(REGION_KEY)


def fit_bounds(df: DataFrame, raw: Column, name: str) -> DataFrame:
    """One row: min and max of ``raw`` ignoring NaN and null."""
    clean = F.when(~F.isnan(raw), raw)
    return df.agg(F.min(clean).alias(f"{name}__lo"), F.max(clean).alias(f"{name}__hi"))


def apply_min_max(df: DataFrame, bounds: DataFrame, raw: Column, name: str, out: str,
                  low: float, high: float, digits: int) -> DataFrame:
    """``out = (raw - min) / (max - min + 1e-9) * (high - low) + low``, rounded; NaN gives
    null.  The bounds are a single row, broadcast with a proven size of one."""
    joined = df.crossJoin(F.broadcast(bounds)).withColumn("_rf_raw", raw)
    lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
    scaled = (F.col("_rf_raw") - lo) / (hi - lo + F.lit(EPSILON)) * F.lit(float(high - low)) \
        + F.lit(float(low))
    scaled = F.when(~F.isnan("_rf_raw"), round_half_even(scaled, digits))
    return joined.withColumn(out, scaled).drop("_rf_raw", f"{name}__lo", f"{name}__hi")


def velocity_raw() -> Column:
    fill = F.least(F.greatest(F.col("time_to_fill_application_sec"), F.lit(0)), F.lit(1800))
    return (F.lit(2) * F.col("multiple_applications_last_1h")
            + F.lit(0.5) * F.col("multiple_applications_last_24h")
            + (F.lit(1800) - fill) / F.lit(180))


def velocity_score(df: DataFrame) -> DataFrame:
    """Add ``application_velocity_score``: burst counters and fill time scaled to 1..10."""
    bounds = fit_bounds(df, velocity_raw(), "velocity")
    return apply_min_max(df, bounds, velocity_raw(), "velocity", "application_velocity_score",
                         1, 10, 1)


def anomaly_raw(ratio: str = "cluster_fraud_ratio") -> Column:
    """Weighted sum of network, behaviour and cluster signals, added left to right."""
    terms = [
        F.lit(1.5) * F.col("proxy_flag"),
        F.col("vpn_flag"),
        F.lit(3) * F.col("tor_flag"),
        F.lit(0.8) * night_flag("application_hour"),
        F.lit(3) * F.col("copy_paste_ratio"),
        F.lit(2) * F.col("device_reuse_count") / F.lit(50),
        F.lit(2) * F.col("ip_reuse_count") / F.lit(60),
        F.lit(2) * F.col("shared_device_with_other_iin_count") / F.lit(20),
        F.lit(2) * F.col("shared_ip_with_other_iin_count") / F.lit(25),
        F.lit(3) * F.col(ratio),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def anomaly_score(df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` in 0..1; needs ``cluster_fraud_ratio`` (see ``cluster_stats``)."""
    bounds = fit_bounds(df, anomaly_raw(), "anomaly")
    return apply_min_max(df, bounds, anomaly_raw(), "anomaly", "anomaly_score", 0, 1, 4)


def calendar_flags(df: DataFrame) -> DataFrame:
    return df.withColumn("night_application_flag", night_flag("application_hour")) \
             .withColumn("weekend_flag", weekend_flag("application_weekday"))


def derived_features(df: DataFrame) -> DataFrame:
    """Add every derived column: calendar flags, cluster size and ratio, both income
    z-scores, velocity and anomaly scores.

    All statistics are fitted on ``df`` itself (each a small aggregate of it)
    and then attached in one chain of joins, so the plan references the input
    a fixed number of times however many features are added.
    """
    base = df
    clusters = fit_cluster_stats(base)
    bands = fit_group_stats(base.withColumn(AGE_BAND, age_bucket("age")), "monthly_income",
                            AGE_BAND)
    keyed_base = with_category_key(base, "region", REGION_KEY)
    regions = fit_group_stats(keyed_base, "monthly_income", REGION_KEY)
    velocity = fit_bounds(base, velocity_raw(), "velocity")

    out = calendar_flags(keyed_base.withColumn(AGE_BAND, age_bucket("age")))
    out = apply_cluster_stats(out, clusters)
    out = apply_group_zscore(out, bands, "monthly_income", AGE_BAND, "age_income_zscore")
    out = apply_group_zscore(out, regions, "monthly_income", REGION_KEY, "region_income_zscore")
    out = apply_min_max(out, velocity, velocity_raw(), "velocity", "application_velocity_score",
                        1, 10, 1)
    anomaly = fit_bounds(apply_cluster_stats(base, clusters), anomaly_raw(), "anomaly")
    out = apply_min_max(out, anomaly, anomaly_raw(), "anomaly", "anomaly_score", 0, 1, 4)
    return out.drop(AGE_BAND, REGION_KEY)


@dataclass
class FeatureStatistics:
    """What the derived model features need to know about the applications a model is fitted on.

    Applied to other applications, each row's features depend on that row and these
    tables only, and no label is needed.
    """

    clusters: DataFrame
    bands: DataFrame
    regions: DataFrame
    velocity: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureStatistics:
        clusters = df.where(_in_cluster("cluster_id")).groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
        return cls(clusters, fit_group_stats(df.withColumn(AGE_BAND, age_bucket("age")), "monthly_income", AGE_BAND),
                   fit_group_stats(with_category_key(df, "region", REGION_KEY), "monthly_income", REGION_KEY),
                   fit_bounds(df, velocity_raw(), "velocity"))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the derived features.  A cluster that was not there has a size of 1, and an
        age band or region that was not there gives no z-score."""
        out = calendar_flags(with_category_key(df, "region", REGION_KEY).withColumn(AGE_BAND, age_bucket("age")))
        out = lookup_join(out, self.clusters, on="cluster_id").withColumn("cluster_size", F.coalesce("cluster_size", F.lit(1)))
        for group, stats, name in ((AGE_BAND, self.bands, "age_income_zscore"), (REGION_KEY, self.regions, "region_income_zscore")):
            out = apply_group_zscore(out, stats, "monthly_income", group, name)
        out = apply_min_max(out, self.velocity, velocity_raw(), "velocity", "application_velocity_score", 1, 10, 1)
        return out.drop(AGE_BAND, REGION_KEY)

    def save(self, path: str) -> None:
        for name, table in vars(self).items():
            table.write.mode("errorifexists").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStatistics:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls.__dataclass_fields__))
