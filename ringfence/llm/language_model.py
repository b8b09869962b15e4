"""How likely each text is under a model of word triples counted over the whole corpus.

Stupid backoff: a word after two others scores the count of that triple over the
count of the pair that begins it.  If no other document has the triple, it scores
a fixed fraction of the word's score after one other, and if no other document
has that pair either, a fixed fraction of that for its own share of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.near_texts import word_hashes

#: Texts are scored in parts of about this size, and their n-grams are counted in ranges of as many.
_PART_BYTES = 4 << 20
#: N-grams are hashes of so many bits: low enough for their sorted differences to pack well.
_KEY_BITS = 48
#: Stands for the place before a text's first word, and for any word at all.
_MARK, _ANY = np.uint64(0), np.uint64(1)

_COUNTED = pa.schema([("range", pa.int32()), ("part", pa.int32()), ("size", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_TOTALS = pa.schema([("part", pa.int32()), ("range", pa.int32()), ("size", pa.int32()), ("totals", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64()), ("mean_log_score", pa.float64())])


def backoff_scores(docs: DataFrame, backoff: float = 0.4) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every document of ``docs`` (doc_id, text).

    ``log_score`` sums the natural logarithms of the scores of a text's words, the
    first of which follows a mark that begins every text.  Words are in lower case
    between ASCII white space.  A document's own triples and pairs are no evidence
    for it.  Null and empty texts have no words, a ``log_score`` of 0 and no mean.
    Rows with a null doc_id are left out, and repeated doc_ids count as one document.

    Each part of the corpus sends its distinct n-grams, sorted and packed, to where
    ranges of them are counted.  The counts over all parts come back in the same
    order, so they need no keys, and a frequent n-gram is one entry for each part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // _PART_BYTES).bit_length()
    parts = texts.withColumn("part", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits).cast("int") if bits else F.lit(0)).groupBy("part")

    def count(part: pa.Table) -> pa.Table:
        keys, counts, _ = _Words(part).ngrams()
        rows = [(number, part["part"][0].as_py(), last - first, _packed(np.diff(keys[first:last], prepend=np.uint64(0))), _packed(counts[first:last]))
                for number, first, last in _ranges(keys, bits)]
        return pa.table(list(map(list, zip(*rows))), schema=_COUNTED)

    def add(found: pa.Table) -> pa.Table:
        sizes = found["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(*packed), dtype=np.uint64) for packed in zip(found["keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpacked(*packed) for packed in zip(found["counts"].to_pylist(), sizes)])
        _, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, counts).astype(np.uint64)[at]
        packed = [_packed(own) for own in np.split(totals, np.cumsum(sizes)[:-1])]
        return pa.table([found["part"], found["range"], found["size"], pa.array(packed, type=pa.binary())], schema=_TOTALS)

    def score(part: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("range")
        totals = np.concatenate([_unpacked(*packed) for packed in zip(found["totals"].to_pylist(), found["size"].to_pylist())])
        return _Words(part).scores(totals.astype(np.int64), backoff)

    totals = parts.applyInArrow(count, _sql(_COUNTED)).groupBy("range").applyInArrow(add, _sql(_TOTALS))
    return parts.cogroup(totals.groupBy("part")).applyInArrow(score, _sql(_SCORES))


class _Words:
    """The words of a part's texts, one after the other."""

    def __init__(self, part: pa.Table):
        self.words, starts = word_hashes([text or "" for text in part["text"].to_pylist()])
        self.ids, document = np.unique(part["doc_id"].to_numpy(), return_inverse=True)
        self.document = np.repeat(document, np.diff(starts))
        self.begins = np.zeros(len(self.words), dtype=bool)
        self.begins[starts[:-1][np.diff(starts) > 0]] = True

    def ngrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct n-grams in order, how often each occurs, and where to find those of each
        word: the word alone, after one other, after two (not for first words), then the two marks."""
        before = np.where(self.begins, _MARK, np.roll(self.words, 1))
        second = np.where(self.begins, _MARK, np.roll(before, 1))
        keys = np.concatenate([_key(self.words), _key(before, self.words), _key(second, before, self.words)[~self.begins],
                               _key(np.array([_MARK, _ANY]))])
        distinct, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        # The marks stand for every text with a word, and for every word.
        counts[at[-2:]] = self.begins.sum(), len(self.words)
        return distinct, counts, at

    def scores(self, totals: np.ndarray, backoff: float) -> pa.Table:
        """The scores of the documents, from the count of each distinct n-gram in the whole corpus."""
        size, later = len(self.words), ~self.begins
        _, _, at = self.ngrams()
        word, pair = totals[at[:size]], totals[at[size:2 * size]]
        begun, total = totals[at[-2:]]
        first = np.where(self.begins, begun, np.roll(word, 1))
        others = pair - self._own(at[size:2 * size], self.document, pair)
        score = np.where(others > 0, np.log(np.maximum(1, others) / first), np.log(backoff * word / max(1, total)))
        triple = totals[at[2 * size:-2]]
        others = triple - self._own(at[2 * size:-2], self.document[later], triple)
        score[later] = np.where(others > 0, np.log(np.maximum(1, others) / np.roll(pair, 1)[later]), score[later] + np.log(backoff))
        n_words, log_score = np.bincount(self.document, minlength=len(self.ids)), np.bincount(self.document, score, len(self.ids))
        mean = pa.array(log_score / np.maximum(1, n_words), mask=n_words == 0)
        return pa.table([pa.array(self.ids), pa.array(n_words), pa.array(log_score), mean], schema=_SCORES)

    def _own(self, ngram: np.ndarray, document: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """How often each word's n-gram occurs in its own document."""
        own = np.ones(len(ngram), dtype=np.int64)
        repeated = np.flatnonzero(totals > 1)
        _, at, counts = np.unique(ngram[repeated] * len(self.ids) + document[repeated], return_inverse=True, return_counts=True)
        own[repeated] = counts[at]
        return own


def _key(*words: np.ndarray) -> np.ndarray:
    """One hash for each row of words; rows of other lengths have other hashes."""
    keys = np.full(len(words[0]), len(words), dtype=np.uint64)
    for column in words:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _KEY_BITS)


def _ranges(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(number, first, last) of the sorted keys in each range that has some, for two to the power ``bits`` ranges."""
    cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(_KEY_BITS - bits)).tolist()
    return [(number, first, last) for number, (first, last) in enumerate(zip(cuts, cuts[1:])) if last > first]


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, those of the same weight side by side, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").reshape(-1)


def _sql(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"`{field.name}` {names[field.type]}" for field in schema)
