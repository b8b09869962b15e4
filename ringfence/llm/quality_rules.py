"""Rules that keep or reject documents, in Spark's own expressions.

Two rules look at one text: too few words, and too much of it in repeated
word triples.  A third compares it with the corpus: words and word pairs are
hashed into buckets, and a document is rejected if its buckets are, on average,
more typical of the whole corpus than of trusted documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = " \t\n\v\f\r"


def split_words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for a null text."""
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(inner != "", F.split(inner, f"[{_SPACE}]+")).otherwise(F.array().cast("array<string>"))


def text_measures(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, which has a text, with its words and what the rules of one text need.

    ``word_chars`` are code points in words, ``n_symbols`` signs such as # or |,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in triples of words found more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = F.struct(*keep).alias("kept_columns")
    measured = docs.select(kept, split_words(text).alias("words"), lines.alias("lines"),
                           F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    words, n = F.col("words"), F.size("words")
    triples = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))
    sorted_triples = measured.select(
        "kept_columns", "words", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(triples).alias("triples"))
    triples = F.col("triples")
    repeated = F.filter(triples, lambda t, i: F.coalesce(
        (F.get(triples, i - 1)["hash"] == t["hash"]) | (F.get(triples, i + 1)["hash"] == t["hash"]), F.lit(False)))
    covered = F.flatten(F.transform(repeated, lambda t: F.array(t["at"], t["at"] + 1, t["at"] + 2)))
    return sorted_triples.select(
        "kept_columns", "words", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))


def bucket_weights(docs: DataFrame, trusted: Column, smoothing: float = 20.0) -> list[float]:
    """Log ratio of each bucket's share in ``trusted`` documents to its share in all of ``docs``.

    Every document is counted.  ``smoothing`` words of the whole corpus are added
    per bucket, so that rare buckets weigh little.
    """
    words = docs.select(trusted.alias("trusted"), split_words(F.col("text").cast("string")).alias("words"))
    # One row per word and one per pair; a pair's number stands above a word's in one integer.
    pairs = words.select("trusted", F.explode(F.transform("words", lambda word, i: _bucket(word) + BUCKETS * _bucket(
        word, F.get(F.col("words"), i + 1)))).alias("both"))
    buckets = pairs.select("trusted", F.explode(F.array(F.col("both") % BUCKETS, F.shiftright("both", 14))).alias("bucket"))
    counts = buckets.groupBy("bucket").agg(
        F.sum(F.when(F.col("trusted"), 1).otherwise(0)).alias("target"), F.count("*").alias("raw")).toPandas()
    target, raw = [counts.set_index("bucket")[c].reindex(range(BUCKETS), fill_value=0).to_numpy(dtype=float)
                   for c in ("target", "raw")]
    prior = (raw + 1) / (raw + 1).sum()
    target_share = (target + smoothing * BUCKETS * prior) / (target.sum() + smoothing * BUCKETS)
    return np.log(target_share / prior).tolist()


def apply_quality_rules(docs: DataFrame, weights: list[float], threshold: float,
                        keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The measures of every document of ``docs`` (doc_id, text) and whether it is ``kept``, one row per row.

    A null text counts as empty and is rejected, as is any text of fewer than 50
    words.  The columns ``keep`` of ``docs`` come along in ``kept_columns``.
    """
    measured = text_measures(docs, keep)
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    words = F.col("words")
    total = F.aggregate(F.transform(words, lambda word, i: F.get(table, _bucket(word)) + F.get(
        table, _bucket(word, F.get(words, i + 1)))), F.lit(0.0), lambda sum_, weight: sum_ + weight)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ratio = total / (2 * F.greatest("n_words", F.lit(1)))
    judged = measured.select(
        "kept_columns", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), ratio.alias("log_ratio"))
    # Filters on the result stay above a generator.  Moved down, they would repeat the
    # expressions of the measures, and those within lambdas for each word.
    return judged.select(F.inline(F.array(F.struct(
        *judged.columns, (~F.col("base_failed") & (F.col("log_ratio") >= threshold)).alias("kept")))))


def _bucket(*words: Column) -> Column:
    return F.xxhash64(*words).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
