"""Jobs over scoring-request bodies: decoding, defaults, validation with
quarantine, violation reports and enrichment with fitted income statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.functions.bands import age_bucket
from ringfence.functions.rounding import round_half_even
from ringfence.operators import features as fe
from ringfence.operators.joins import lookup_join
from ringfence.operators.monitoring import distribution_distances
from ringfence.schema import EXTRACT_COLUMN_NAMES, OPTIONAL_REQUEST_FIELDS, REQUEST_FIELDS
from ringfence.session import new_output_dir
from ringfence.sources import requests as rq
from ringfence.sources.tables import read_distinct

TABLE = "scoring_requests"


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return read_distinct(spark, folder, TABLE)


def parse_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's body decoded into typed fields; defaults are not applied."""
    return rq.decoded_fields(scoring_requests(spark, folder), keep=["request_id", "received_at"])


def apply_request_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The seven optional fields of object bodies, with defaults for absent keys."""
    parsed = rq.parse_bodies(scoring_requests(spark, folder)).where(F.col(rq.OBJECT))
    staged = rq.with_kinds(parsed, OPTIONAL_REQUEST_FIELDS)
    return staged.select("request_id", *rq.with_defaults(OPTIONAL_REQUEST_FIELDS))


def validate_scoring_requests(spark: SparkSession, folder: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write valid requests (defaults applied) to the scoring input and invalid ones,
    with their errors and raw body, to quarantine; return every request's verdict."""
    requests = scoring_requests(spark, folder)
    checked = rq.validated_requests(requests, keep=["request_id", "received_at", "source",
                                                    "payload"]).persist()
    out_dir = out_dir or new_output_dir(spark, "validated_scoring_requests")
    checked.where("is_valid").select("request_id", "received_at", "source",
                                     *[r.name for r in REQUEST_FIELDS]) \
        .write.mode("errorifexists").parquet(f"{out_dir}/valid")
    checked.where("not is_valid").select("request_id", "received_at", "source", "payload",
                                         "errors") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return checked.select("request_id", "is_valid", "errors")


def request_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined requests per (field, rule) that occurs.  Each request appears once
    after de-duplication and breaks at most one rule per field."""
    return rq.violation_counts(scoring_requests(spark, folder))


def enrich_requests_with_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Income z-scores of requests from statistics fitted on the labelled extract.

    The fitted tables hold one row per age band and per region key; both are
    joined with a size-checked broadcast.
    """
    fields = [r for r in REQUEST_FIELDS if r.name in ("age", "monthly_income", "region")]
    decoded = rq.decoded_fields(scoring_requests(spark, folder), fields, keep=["request_id"])
    requests = decoded.where(F.col(rq.OBJECT) & F.col("age").isNotNull()
                             & F.col("monthly_income").isNotNull())
    history = read_distinct(spark, folder, "loan_applications").select(
        "age", "monthly_income", "region")

    def stats(df, group):
        return (df.where(F.col(group).isNotNull()).groupBy(group)
                  .agg(F.count("monthly_income").alias(f"{group}_n"),
                       F.avg("monthly_income").alias(f"{group}_mean"),
                       F.stddev_samp("monthly_income").alias(f"{group}_std")))

    band = "_rf_band"
    region = "_rf_region"
    band_stats = stats(history.withColumn(band, age_bucket("age")), band)
    region_stats = stats(fe.with_category_key(history, "region", region), region)
    staged = fe.with_category_key(requests.withColumn(band, age_bucket("age")), "region", region)
    staged = lookup_join(staged, band_stats, on=band, how="left")
    staged = lookup_join(staged, region_stats, on=region, how="left")

    def z(group):
        value = (F.col("monthly_income") - F.col(f"{group}_mean")) / \
            (F.col(f"{group}_std") + F.lit(fe.EPSILON))
        return F.when(F.col(f"{group}_n") >= 2, round_half_even(value, 3))

    return staged.select("request_id", z(band).alias("age_income_zscore"),
                         z(region).alias("region_income_zscore"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of live requests has moved from the extract that models are trained on."""
    fields = [r for r in REQUEST_FIELDS if r.name in EXTRACT_COLUMN_NAMES]
    parsed = rq.with_kinds(rq.parse_bodies(scoring_requests(spark, folder)).where(F.col(rq.OBJECT)), fields)
    found = distribution_distances(
        read_distinct(spark, folder, "loan_applications"), parsed.select(*rq.with_defaults(fields)),
        [r.name for r in fields if r.kind != "string"], [r.name for r in fields if r.kind == "string"])
    return found.withColumnsRenamed({"before_missing": "extract_missing", "after_missing": "request_missing"})
