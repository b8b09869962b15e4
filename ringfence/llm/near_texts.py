"""Similarity join of texts on their sets of word n-grams.

MinHash signatures are cut into bands; texts that share a band are candidates.
Candidates are compared on their full n-gram sets, so only real links count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans
from ringfence.llm.group_links import linked_groups
from ringfence.operators.components import connected_components
from ringfence.operators.joins import lookup_join
from ringfence.session import ensure_checkpoint_dir

_BASE = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float, max_hashes: int = 192) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``threshold`` with probability ``recall``.

    Longer bands let fewer dissimilar pairs through; the longest that fit into
    ``max_hashes`` are taken.
    """
    for rows in range(max_hashes, 0, -1):
        share = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-share)) if share < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no bands reach this recall; allow more hashes")


def near_texts(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.997) -> DataFrame:
    """(doc_id, class_id, n_links) for every document of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word n-grams, in lower case, is at least ``threshold``; a shorter
    text is one n-gram.  ``class_id`` is the smallest doc_id that links lead to,
    the document itself included, and ``n_links`` the number of other documents
    linked to it.  Null texts and texts without a word have no links.  Rows with a
    null doc_id are left out, and repeated doc_ids count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                sets = ngram_sets([t or "" for t in batch.column(1)[first:last].to_pylist()], words)
                yield pa.record_batch({
                    "doc_id": batch.column(0)[first:last],
                    "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], type=pa.binary()),
                    "bands": pa.array([band_hashes(s, bands, rows) if len(s) else [] for s in sets], type=pa.list_(pa.int64()))})

    signed = texts.mapInArrow(sign, "doc_id long, content binary, bands array<long>").checkpoint()
    # Documents with the same set are one class; its smallest document stands for it.
    same = signed.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("item"), F.count_distinct("doc_id").alias("weight"), F.first("bands").alias("bands")).checkpoint()
    banded = same.select("item", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("item").alias("center"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(shared, "band").where("item > center").select(
        F.col("item").alias("src"), F.col("center").alias("dst"))
    groups = connected_components(edges).select(F.col("node").alias("item"), F.col("component").alias("group")).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                found = ngram_sets([t or "" for t in batch.column(1)[first:last].to_pylist()], words)
                yield pa.record_batch({"item": batch.column(0)[first:last],
                                       "payload": pa.array([s.tobytes() for s in found], type=pa.binary())})

    needed = lookup_join(texts.withColumnRenamed("doc_id", "item"), groups.select("item"), "item", "inner")
    payloads = needed.select("item", "text").mapInArrow(sets, "item long, payload binary").dropDuplicates(["item"]).join(
        same.select("item", "weight"), "item")
    linked = linked_groups(groups, payloads, lambda one, two: jaccard_links(one, two, threshold))
    classes = same.join(linked, "item", "left").select(
        "content", F.coalesce("component", "item").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return signed.select("doc_id", "content").dropDuplicates(["doc_id"]).join(classes, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in lower case, and the place of each text's first word.

    One more place closes the last text.  Words lie between ASCII white space.
    """
    data = [b" " + text.lower().encode("utf-8", "surrogatepass") for text in texts]
    codes = np.frombuffer(b"".join(data) + b" ", dtype=np.uint8)
    inside = codes > 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    # A word's hash: the sum of its bytes' values times powers of an odd number, moved to power 0.
    powers, back = _powers(len(codes))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_byte_values()[codes] * powers[:len(codes)], dtype=np.uint64)])
    starts = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    return _mixed((sums[end] - sums[begin]) * back[begin]), np.searchsorted(begin, starts)


def ngram_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a shorter text has one."""
    hashes, first = word_hashes(texts)
    grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        grams = grams * _BASE + hashes[k:k + len(grams)]
    grams = _mixed(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(grams[a:b - words + 1]))
        else:
            out.append(_mixed(np.cumsum(hashes[a:b] * _powers(words + 1)[0][1:b - a + 1], dtype=np.uint64)[-1:]))
    return out


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    factors, shifts = _permutations(bands * rows)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 2048):
        part = values[at:at + 2048] * factors[:, None]
        part ^= shifts[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    hashes = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, rows).T.astype(np.uint64):
        hashes = _mixed(hashes * _BASE + column)
    return hashes.view(np.int64)


def jaccard_links(one: list[bytes], two: list[bytes], threshold: float) -> np.ndarray:
    """Whether each pair of n-gram sets reaches the threshold, exactly."""
    left, right = [[np.frombuffer(p, dtype=np.uint64) for p in side] for side in (one, two)]
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    rows = []
    for side, size in zip((left, right), sizes):
        at = np.searchsorted(shared, values := np.concatenate(side))
        found = shared[np.minimum(at, len(shared) - 1)] == values if len(shared) else np.zeros(len(values), dtype=bool)
        order = np.argsort(at[found], kind="stable")
        rows.append((np.repeat(np.arange(len(side)), size)[found][order], at[found][order]))
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    for first in range(0, len(shared), width):
        matrices = []
        for (row, column), size in zip(rows, sizes):
            a, b = np.searchsorted(column, [first, first + width])
            matrix = np.zeros((len(size), min(width, len(shared) - first)), dtype=np.float32)
            matrix[row[a:b], column[a:b] - first] = 1
            matrices.append(matrix)
        both += matrices[0] @ matrices[1].T
    return both >= threshold * (sizes[0][:, None] + sizes[1] - both) - 1e-6


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


_TABLES: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    if len(_TABLES.get("powers", ())) < size:
        for name, base in (("powers", int(_BASE)), ("back", pow(int(_BASE), -1, 1 << 64))):
            table = np.full(size + (size >> 2), base, dtype=np.uint64)
            table[0] = 1
            _TABLES[name] = np.cumprod(table, dtype=np.uint64)
    return _TABLES["powers"], _TABLES["back"]


def _byte_values() -> np.ndarray:
    if "bytes" not in _TABLES:
        _TABLES["bytes"] = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    return _TABLES["bytes"]


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return (random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, count, dtype=np.uint32))
