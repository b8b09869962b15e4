"""Reading the workload's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Raw feeds are delivered at least
once, so most jobs start from the de-duplicated view: rows that share the
table's key are identical copies, and one copy per key is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key of each delivered table; rows equal in the key are copies of each other.
TABLE_KEYS = {
    "loan_applications": "application_id",
    "application_log": "application_id",
    "scoring_requests": "request_id",
    "prediction_log": "prediction_id",
    "training_scores": "score_id",
    "applicants": "applicant_id",
    "regions": "region",
    "email_domains": "domain",
    "model_activations": "activation_id",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as delivered, copies included."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> int | None:
    """A number that changes when any file of the table is added, removed or rewritten."""
    files = read_table(spark, folder, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.sum(F.xxhash64("*").cast("decimal(38)"))).first()[0]


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key.  Copies are identical, so any one of them is kept.

    De-duplicating on the key alone hashes one column instead of the whole row;
    Spark plans it as a partial aggregate before the shuffle, so repeated
    copies inside a partition are merged map-side.
    """
    return df.dropDuplicates([key])


def read_distinct(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table with repeated deliveries removed."""
    return distinct_rows(read_table(spark, folder, name), TABLE_KEYS[name])
