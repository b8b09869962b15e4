"""Fitted preprocessing: standard scaling and ordinal encoding.

Fitting produces small tables only: one row of means and deviations, and one
vocabulary row per (column, distinct value).  Applying them is a projection
plus size-checked broadcast joins, so the same fitted statistics can be
applied to a batch table or a stream and saved beside a model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.operators.joins import sized
from ringfence.operators.ordering import running_totals
from ringfence.session import ensure_checkpoint_dir

UNSEEN_CODE = -1


def _clean(c: str):
    """The value as a double, with NaN read as missing."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def fit_scaler(fit_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<c>__mean`` and ``<c>__std`` (population; 0 read as 1) per column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(_clean(c)).alias(f"{c}__mean"), F.stddev_pop(_clean(c)).alias(f"{c}__std")]
    row = fit_rows.agg(*aggs)
    return row.select(*[F.col(f"{c}__mean") for c in columns],
                      *[F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std"))
                        .alias(f"{c}__std") for c in columns])


def apply_scaler(df: DataFrame, scaler: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by ``(x - mean) / std`` as double; null stays null, NaN stays NaN."""
    joined = df.crossJoin(F.broadcast(scaler))
    scaled = {c: (F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__std")
              for c in columns}
    return joined.withColumns(scaled).drop(*scaler.columns)


def fit_vocabulary(fit_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (column, value, code): each distinct non-null value's 0-based position among
    the column's values sorted by code point.

    Positions come from running totals within ranges of about equal size, so a
    large vocabulary is never ranked in one task, whatever its values begin with.
    """
    ensure_checkpoint_dir(fit_rows.sparkSession)
    stacked = fit_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_e")).select("_e.column", "_e.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    # Ranges are drawn from a sample, so they are written once and not computed again.
    ranged = distinct.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    ranked = running_totals(ranged, ["column"], [F.col("value")], F.col("range"), {"code": F.lit(1)}, inclusive=False)
    return ranked.select("column", "value", F.col("code").cast("int").alias("code"))


def apply_vocabulary(df: DataFrame, vocab: DataFrame, columns: Sequence[str],
                     suffix: str = "") -> DataFrame:
    """Replace (or, with ``suffix``, add) each column's code: -1 if unseen, null if null."""
    vocab, fits = sized(vocab)
    out = df
    for c in columns:
        lookup = vocab.where(F.col("column") == c).select(
            F.col("value").alias(f"_rf_v_{c}"), F.col("code").alias(f"_rf_c_{c}"))
        out = out.withColumn(f"_rf_v_{c}", F.col(c).cast("string")).join(
            F.broadcast(lookup) if fits else lookup, f"_rf_v_{c}", "left")
        code = F.when(F.col(c).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col(f"_rf_c_{c}"), F.lit(UNSEEN_CODE))).cast("int")
        out = out.withColumn(c + suffix, code).drop(f"_rf_v_{c}", f"_rf_c_{c}")
    return out


@dataclass
class Preprocessor:
    """Fitted statistics of the feature preprocessing: scaled numerics, then codes."""

    numeric: list[str]
    categorical: list[str]
    scaler: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(cls, fit_rows: DataFrame, numeric: Sequence[str],
            categorical: Sequence[str]) -> "Preprocessor":
        scaler = fit_scaler(fit_rows, numeric).persist()
        vocab = fit_vocabulary(fit_rows, categorical).persist()
        return cls(list(numeric), list(categorical), scaler, vocab)

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Replace the feature columns by ``out``: an array of doubles, scaled numerics
        then codes, with null and NaN entries as 0.0.  Other columns are kept."""
        staged = apply_scaler(df, self.scaler, self.numeric) if self.numeric else df
        staged = apply_vocabulary(staged, self.vocabulary, self.categorical)
        parts = [F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))
                 for c in self.numeric]
        parts += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.categorical]
        replaced = set(self.numeric) | set(self.categorical)
        keep = [c for c in df.columns if c not in replaced]
        return staged.select(*keep, F.array(*parts).alias(out))

    def save(self, path: str) -> None:
        self.scaler.write.mode("errorifexists").parquet(f"{path}/scaler")
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
        spark = self.scaler.sparkSession
        spark.createDataFrame(
            [(self.numeric, self.categorical)], "numeric array<string>, categorical array<string>"
        ).write.mode("errorifexists").json(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        cols = spark.read.json(f"{path}/columns").first()
        return cls(list(cols["numeric"]), list(cols["categorical"]),
                   spark.read.parquet(f"{path}/scaler"), spark.read.parquet(f"{path}/vocabulary"))

