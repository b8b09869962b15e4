"""A pipeline that turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, is written as a
table and read again.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.llm.language_id import identify_languages, learn_languages
from ringfence.llm.near_texts import near_texts
from ringfence.llm.packing import pack_documents
from ringfence.llm.personal_data import find_spans, learn_spans, redact
from ringfence.llm.queries import rule_checked, tokenizer_file
from ringfence.session import new_output_dir
from ringfence.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rule_checked(docs, read_table(spark, sf_dir, "labels"), docs.columns).where("kept").select("kept_columns.*")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, which becomes their ``lang``."""
    rows = docs.select(F.lit(0).alias("doc_id"), "text", F.struct(*docs.columns).alias("document"))
    found = identify_languages(rows, learn_languages(docs), keep=["document"]).where("not rejected")
    return found.withColumn("document", F.col("document").withField("lang", F.col("lang_pred"))).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, since ids can be null or repeated.
    The key is written with them, so that it stays the same each time it is read.
    """
    folder = new_output_dir(spark, "keyed_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    classes = near_texts(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "class_id")
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("id"), "row")
    first = rows.select("row", order.alias("place")).join(classes, "row").groupBy("class_id").agg(
        F.min("place").alias("place")).select("place.row")
    return rows.join(first, "row", "left_semi").select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    carried = find_spans(docs, learn_spans(docs), keep=docs.columns)
    text = redact(F.col("text"), F.array_sort(F.concat("strict", "added")))
    return carried.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
