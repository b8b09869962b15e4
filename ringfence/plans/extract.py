"""Jobs over the labelled application extract: feature derivation, summaries,
feature selection and preprocessing, validation, de-duplication and export."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.bands import age_bucket as age_band
from ringfence.functions.rounding import round_half_even
from ringfence.functions.timeutil import utc_instant
from ringfence.operators import features as fe
from ringfence.operators import validation
from ringfence.operators.counters import known_before
from ringfence.operators.preprocessing import Preprocessor, apply_scaler, apply_vocabulary, \
    fit_scaler, fit_vocabulary
from ringfence.schema import (CATEGORICAL_FEATURES, EXTRACT_COLUMN_NAMES, EXTRACT_RULES,
                              EXTRACT_SCHEMA, FEATURE_TABLE_COLUMNS, FEATURES, LABEL,
                              NUMERIC_FEATURES, TRAIN_CUTOFF)
from ringfence.session import new_output_dir
from ringfence.sources.tables import distinct_rows, read_distinct, read_table

TABLE = "loan_applications"


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with one row per application_id."""
    return read_distinct(spark, folder, TABLE)


def training_window(df: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Applications submitted before ``cutoff`` (UTC)."""
    return df.where(F.col("submitted_at") < utc_instant(cutoff))


def training_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The training window, one row per application_id.

    The date decides first, in the scan, so that later applications are not shuffled.
    """
    return distinct_rows(training_window(read_table(spark, folder, TABLE)), "application_id")


def present_numeric(df: DataFrame) -> list[str]:
    return [c for c in NUMERIC_FEATURES if c in df.columns]


def present_categorical(df: DataFrame) -> list[str]:
    return [c for c in CATEGORICAL_FEATURES if c in df.columns]


# ---- derived columns -------------------------------------------------------

def age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return applications(spark, folder).select("application_id", age_band("age").alias("age_bucket"))


def calendar_flags(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select("application_id", "application_hour",
                                            "application_weekday")
    return fe.calendar_flags(df).select("application_id", "night_application_flag", "weekend_flag")


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select("application_id", "cluster_id", "is_fraud")
    return fe.cluster_stats(df).select("application_id", "cluster_size", "cluster_fraud_ratio")


def age_income_zscore(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select("application_id", "age", "monthly_income")
    return fe.age_income_zscore(df).select("application_id", "age_income_zscore")


def region_income_zscore(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select("application_id", "region", "monthly_income")
    return fe.region_income_zscore(df).select("application_id", "region_income_zscore")


def velocity_score(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select(
        "application_id", "multiple_applications_last_1h", "multiple_applications_last_24h",
        "time_to_fill_application_sec")
    return fe.velocity_score(df).select("application_id", "application_velocity_score")


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select(
        "application_id", "proxy_flag", "vpn_flag", "tor_flag", "application_hour",
        "copy_paste_ratio", "device_reuse_count", "ip_reuse_count",
        "shared_device_with_other_iin_count", "shared_ip_with_other_iin_count",
        "cluster_id", "is_fraud")
    return fe.anomaly_score(fe.cluster_stats(df)).select("application_id", "anomaly_score")


def known_fraud_links(spark: SparkSession, folder: str) -> DataFrame:
    """Applications and frauds already known on each application's applicant, device and
    address when it was submitted.  A label is known once its row is loaded, so these
    features never see the label that they help to predict."""
    return known_before(applications(spark, folder), "application_id", "submitted_at", "loaded_at", LABEL, {
        "applicant": "iin_hash", "device": "device_id_hash", "ip": "ip_address_hash"})


def feature_table(df: DataFrame) -> DataFrame:
    """The 43 columns of the labelled feature table, after application_id and submitted_at.

    Cluster statistics, both income z-scores, velocity and anomaly scores are
    computed over the whole table; calendar flags per row.
    """
    out = fe.derived_features(df)
    return out.select("application_id", "submitted_at", *FEATURE_TABLE_COLUMNS)


def build_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated 43-column feature table and return it as written."""
    out_dir = out_dir or new_output_dir(spark, "feature_table")
    feature_table(applications(spark, folder)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---- summaries -------------------------------------------------------------

def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, TABLE)
    n_columns = len(raw.columns)
    df = read_distinct(spark, folder, TABLE)
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col(LABEL) == 1).alias("fraud_rows"))
    total = F.col("total_rows")
    legit = total - F.col("fraud_rows")

    def pct(rows):
        return F.when(total > 0, round_half_even(F.lit(100.0) * rows / total, 1)) \
            .otherwise(F.lit(0.0))

    return agg.select("total_rows", "fraud_rows", legit.alias("legit_rows"),
                      pct(F.col("fraud_rows")).alias("fraud_pct"), pct(legit).alias("legit_pct"),
                      F.lit(n_columns).cast("int").alias("n_columns"))


def fraud_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder).select("application_id", "region", "loan_type", LABEL)
    keyed = fe.with_category_key(df, "region", "region_key")
    agg = keyed.groupBy("region_key", "loan_type").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col(LABEL) == 1).alias("fraud"))
    return agg.select("region_key", "loan_type", "applications", "fraud",
                      round_half_even(F.col("fraud") / F.col("applications"), 4).alias("fraud_rate"))


def class_weight_row(train: DataFrame) -> DataFrame:
    """n_pos, n_neg and ``scale_pos_weight = sqrt(n_neg / max(n_pos, 1))``."""
    agg = train.agg(F.count_if(F.col(LABEL) == 1).alias("n_pos"),
                    F.count_if(F.col(LABEL) == 0).alias("n_neg"))
    return agg.select("n_pos", "n_neg", F.sqrt(F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1)))
                      .alias("scale_pos_weight"))


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return class_weight_row(training_applications(spark, folder))


# ---- feature selection and preprocessing ----------------------------------

def select_features(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    return df.select("application_id", *present_numeric(df), *present_categorical(df), LABEL)


def aligned(df: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> list:
    """Columns conforming ``df`` to a model's feature list: absent numerics are 0.0,
    absent categoricals the string 0, in the model's order."""
    cols = [(F.col(c).cast("double") if c in df.columns else F.lit(0.0)).alias(c) for c in numeric]
    cols += [(F.col(c).cast("string") if c in df.columns else F.lit("0")).alias(c)
             for c in categorical]
    return cols


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    return df.select("application_id", *aligned(df))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    numeric = present_numeric(df)
    scaler = fit_scaler(training_applications(spark, folder), numeric)
    return apply_scaler(df.select("application_id", *numeric), scaler, numeric)


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    df = applications(spark, folder)
    cats = present_categorical(df)
    vocab = fit_vocabulary(training_applications(spark, folder), cats)
    return apply_vocabulary(df.select("application_id", *cats), vocab, cats) \
        .select("application_id", *cats)


def preprocess_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the training window, save the fitted preprocessor, encode every application."""
    df = applications(spark, folder)
    numeric, cats = present_numeric(df), present_categorical(df)
    pre = Preprocessor.fit(training_applications(spark, folder), numeric, cats)
    pre.save(out_dir or new_output_dir(spark, "preprocessor"))
    return pre.transform(df.select("application_id", *numeric, *cats)) \
        .select("application_id", "features")


# ---- validation, de-duplication, export ------------------------------------

def validated(df: DataFrame) -> DataFrame:
    return validation.validate_typed(df, EXTRACT_RULES)


def validate_loan_applications(spark: SparkSession, folder: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write valid rows for training and invalid rows with their errors to quarantine."""
    checked = validated(applications(spark, folder))
    out_dir = out_dir or new_output_dir(spark, "validated_loan_applications")
    checked.where("is_valid").drop("errors", "is_valid").write.mode("errorifexists") \
        .parquet(f"{out_dir}/valid")
    checked.where("not is_valid").drop("is_valid").write.mode("errorifexists") \
        .parquet(f"{out_dir}/quarantine")
    return checked.select("application_id", "is_valid", "errors")


def dedupe_loan_applications(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write one row per application with every column; report copies per id.

    One grouped aggregate both counts the copies and keeps one of them, so the
    extract is shuffled once; copies are identical, so any one is kept.
    """
    raw = read_table(spark, folder, TABLE)
    others = [c for c in raw.columns if c != "application_id"]
    grouped = raw.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*others)).alias("_row"))
    grouped = grouped.persist()
    out_dir = out_dir or new_output_dir(spark, "loan_applications_deduplicated")
    grouped.select("application_id", "_row.*").write.mode("errorifexists").parquet(out_dir)
    return grouped.select("application_id", "_row.submitted_at", "_row.loaded_at",
                          "_row.is_fraud", "copies")


# Options that keep every string exactly: no trimming, quotes doubled inside
# quoted values, nulls written as nothing and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, columns=EXTRACT_COLUMN_NAMES) -> None:
    """Headed CSV in the fixed column order, no index column.

    Values may hold line breaks, so a file is read by one task; its rows are bounded.
    """
    df.select(*columns).write.mode("errorifexists").options(**CSV_OPTIONS) \
        .option("maxRecordsPerFile", 500_000).csv(path)


def read_csv(spark: SparkSession, path: str, schema=EXTRACT_SCHEMA) -> DataFrame:
    """Read headed CSV, binding columns by header name and casting to the declared schema.

    Every column is read as text first, so the header, not the position,
    decides which declared column a value belongs to.  Files whose headers
    differ in order are read apart, each by its own header.
    """
    names = [f.name for f in schema.fields]
    lines = spark.read.text(path)
    header = F.split(F.regexp_replace("value", '["\ufeff\r]', ""), ",")
    found = lines.where(F.col("value").contains(names[0]) & F.col("value").contains(names[-1])).select(
        header.alias("header"), F.col("_metadata.file_path").alias("file")).where(
        F.size(F.array_except(F.array(*map(F.lit, names)), "header")) == 0)
    groups = found.groupBy("header").agg(F.collect_set("file").alias("files")).collect()
    if sum(len(g["files"]) for g in groups) != len(lines.inputFiles()):
        raise ValueError(f"some files in {path} have no header with all columns")
    parts = None
    for group in groups:
        raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("emptyValue", "").csv(
            path if len(groups) == 1 else [unquote(file) for file in group["files"]])
        part = raw.select(*[_from_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])
        parts = part if parts is None else parts.unionByName(part)
    return parts


def _from_text(c, data_type):
    if data_type.typeName() == "timestamp":
        return F.to_timestamp(c, CSV_OPTIONS["timestampFormat"])
    return c.cast(data_type)


def csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "loan_applications_csv")
    write_csv(applications(spark, folder), out_dir)
    return read_csv(spark, out_dir)


def upsert_loan_applications(spark: SparkSession, folder: str, table: str | None = None,
                             loads_per_run: int | None = None) -> DataFrame:
    """Merge the extract's daily loads (by UTC date of loaded_at) into a table keyed by
    application_id, ``loads_per_run`` loads per commit, until it is up to date."""
    from ringfence.operators import upsert
    table = table or new_output_dir(spark, "loan_applications_merged")
    source = read_table(spark, folder, TABLE).select(
        "application_id", "submitted_at", "loaded_at", "is_fraud")
    while upsert.merge_pending_loads(source, table, max_loads=loads_per_run):
        pass
    merged = upsert.current(spark, table)
    return merged.select("application_id", "submitted_at", "loaded_at", "is_fraud", "load_date")
