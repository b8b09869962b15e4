"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and a folder of tables.  Files of public
tokenizers are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.llm.collocations import mine_collocations
from ringfence.llm.language_id import identify_languages, learn_languages
from ringfence.llm.language_model import backoff_scores
from ringfence.llm.main_text import extract_main_text
from ringfence.llm.near_texts import near_texts
from ringfence.llm.near_vectors import near_vectors
from ringfence.llm.packing import pack_documents
from ringfence.llm.personal_data import KINDS, find_spans, learn_spans
from ringfence.llm.quality_model import learn_quality, score_quality
from ringfence.llm.quality_rules import apply_quality_rules, bucket_weights
from ringfence.llm.ranked_search import rank_documents
from ringfence.llm.repeated_lines import drop_repeated_lines
from ringfence.llm.token_codec import decode_documents, encode_documents
from ringfence.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    docs = read_table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    found = identify_languages(docs, learn_languages(docs.where(part != 2)))
    return found.select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs, part = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, folder, "labels").where(part != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", (part == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: Documents whose words are less typical of trusted text than this are rejected.
RULES_THRESHOLD = -0.05


def rule_checked(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",),
                 max_trusted: int = 50_000) -> DataFrame:
    """The quality rules on ``docs``; documents labelled good are the trusted ones.

    At most ``max_trusted`` of them, chosen by a hash of the id, are looked up.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    return apply_quality_rules(docs, bucket_weights(marked, F.coalesce("good", F.lit(False))), RULES_THRESHOLD, keep)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    checked = rule_checked(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return checked.select("kept_columns.doc_id", *[c for c in checked.columns if c != "kept_columns"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_texts(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies, and whether it stands for its group."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = find_spans(docs, learn_spans(docs))

    def joined(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(joined(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("strict", "added"))).alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under word triples counted over all of them."""
    return backoff_scores(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that five or more documents share, as a digest."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    return mine_collocations(read_table(spark, folder, "documents"))
