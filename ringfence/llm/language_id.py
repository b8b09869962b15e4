"""Language identification with character n-gram models.

One interpolated Kneser-Ney model per language, learned from labelled texts.
The models share sorted arrays of n-gram hashes; a row of log probabilities
beside each hash holds one number per language.  A text gets the language
under which its cross-entropy per character is lowest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringfence.llm.batches import text_spans

ORDER = 4
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 32


@dataclass
class LanguageModels:
    """N-gram models of all languages, and the cross-entropy up to which each is believed.

    ``grams[n]`` and ``contexts[n]`` are (sorted hashes, log values per language)
    of the n-grams and of the weights of the next shorter model.
    """

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    floor: float
    limits: np.ndarray

    def log_probabilities(self, chars: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log probability of each character's n-gram, one column per language."""
        if order == 0:
            return np.full((len(chars), len(self.languages)), self.floor, dtype=np.float32)
        grams = chars & _below(order)
        found, at = _find(self.grams[order][0], grams)
        out = self.grams[order][1][at]
        missed = np.flatnonzero(~found)
        if len(missed):
            known, at = _find(self.contexts[order][0], grams[missed] >> np.uint64(16))
            weight = np.where(known[:, None], self.contexts[order][1][at], np.float32(0))
            out[missed] = weight + self.log_probabilities(chars[missed], order - 1)
        return out

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text under each language, and the number of characters."""
        chars, starts = _characters(texts)
        values = self.log_probabilities(chars)
        values[(chars & _below(1)) == 0] = 0
        sums = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
        letters = np.add.reduceat(((chars & _below(1)) > _SPACE).astype(np.int64), starts)
        sizes = np.maximum(1, np.add.reduceat(((chars & _below(1)) != 0).astype(np.int64), starts))
        return -sums / sizes[:, None], np.where(letters > 0, sizes, 0)


def learn_languages(labelled: DataFrame, order: int = ORDER, min_share: float = 1e-6,
                    reject_share: float = 1e-3) -> LanguageModels:
    """Models of every language in ``labelled`` (text, lang); null texts and languages are left out.

    N-grams are counted over all rows.  Those with less than ``min_share`` of a
    language's n-grams are dropped from its model, so it has at most
    1 / ``min_share``.  The cross-entropy beyond which a language is not believed
    lies twice as far above the median of its own texts as the value that
    ``reject_share`` of them exceed; all rows are scored for that.  Without any
    labelled text there is no language.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(0), 2 << 20):
                texts = batch.column(0)[first:last].to_pylist()
                by_language: dict[str, list[str]] = {}
                for text, language in zip(texts, batch.column(1)[first:last].to_pylist()):
                    by_language.setdefault(language, []).append(text)
                for language, own in by_language.items():
                    chars, _ = _characters(own)
                    grams, counts = np.unique(chars[(chars & _below(1)) != 0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([language] * len(grams)),
                                           "gram": pa.array(grams.view(np.int64)),
                                           "n": pa.array(counts.astype(np.int64))})

    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= min_share * F.col("total"))
    table = kept.select("lang", "gram", "n").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModels([], {}, {}, 0.0, np.zeros(0))
    grams = table["gram"].to_numpy().view(np.uint64)
    keys, at = np.unique(grams, return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    column = np.searchsorted(languages, np.array(table["lang"].to_pylist()))
    counts[at, column] = table["n"].to_numpy()
    models = _fit(languages, keys, counts, order)

    scored = identify_languages(rows.withColumn("doc_id", F.lit(0)), models, keep=["lang"])
    # Twice as far from the median as the quantile, so that short clean texts stay.
    limits = {row["lang"]: 2 * row["at"][1] - row["at"][0] for row in scored.where("lang_pred = lang").groupBy(
        "lang").agg(F.percentile_approx("cross_entropy", [0.5, 1 - reject_share], 10_000).alias("at")).collect()}
    models.limits = np.array([limits.get(language, np.inf) for language in languages])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ()) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text), one row per row.

    ``lang_pred`` is the most likely language, or ``und`` if the text is null or
    has no letter; ``score`` its probability among the known languages, 0 for
    ``und``; ``cross_entropy`` the nats per character under it; ``rejected``
    whether that is more than texts of the language have, or there is no language.
    Only the text decides.  ``keep`` names further columns of ``docs`` to carry along.
    """
    names_out = ["doc_id", "lang_pred", "score", "cross_entropy", "rejected", *keep]
    shared = SparkSession.getActiveSession().sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, last in text_spans(batch.column(1), 2 << 20):
                texts = [text or "" for text in batch.column(1)[first:last].to_pylist()]
                entropy, sizes = known.score(texts) if known.languages else (
                    np.zeros((len(texts), 1)), np.zeros(len(texts), dtype=np.int64))
                best, each = entropy.argmin(axis=1), np.arange(len(texts))
                lowest = entropy[each, best]
                odds = np.exp(-np.minimum(700, (entropy - lowest[:, None]) * sizes[:, None])).sum(axis=1)
                none = sizes == 0
                names = np.array([*known.languages, UNKNOWN], dtype=object)
                limits = np.append(known.limits, np.inf)
                columns = [batch.column(0)[first:last],
                           pa.array(names[np.where(none, len(names) - 1, best)], type=pa.string()),
                           pa.array(np.where(none, 0.0, 1 / odds)),
                           pa.array(lowest, mask=none),
                           pa.array(none | (lowest > limits[best]))]
                kept = [column[first:last] for column in batch.columns[2:]]
                yield pa.record_batch(columns + kept, names=names_out)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    found = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    return rows.mapInArrow(identify, StructType([*StructType.fromDDL(found), *rows.schema.fields[2:]]))


def _below(order: int) -> np.uint64:
    return np.uint64((1 << (16 * order)) - 1)


def _find(keys: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each n-gram is among the sorted hashes, and where."""
    hashes = grams * _MIX
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, at


def _sorted(grams: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = grams * _MIX
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the three before it, 16 bits each, and where each text starts.

    Letters are in lower case, a run of other characters is one space, and
    three zeros come before each text.
    """
    lowered = ["\0\0\0" + text.lower().replace("\0", " ") for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(text) for text in lowered[:-1]], dtype=np.int64)]).astype(np.int64)
    codes = np.where(_letters()[codes], codes, np.uint32(_SPACE) * (codes > 0)).astype(np.uint16)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = codes[keep].astype(np.uint64)
    chars = codes.copy()
    for back in range(1, ORDER):
        chars[back:] |= codes[:-back] << np.uint64(16 * back)
    return chars, starts


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(code).isalpha() for code in range(0x110000)]))
    return _LETTERS[0]


def _fit(languages: list[str], keys: np.ndarray, counts: np.ndarray, order: int) -> LanguageModels:
    """Interpolated Kneser-Ney: shorter n-grams count how many characters come before them."""
    grams, contexts = {order: (keys, counts)}, {}
    for n in range(order - 1, 0, -1):
        longer, seen = grams[n + 1]
        short, at = np.unique(longer & _below(n), return_inverse=True)
        before = np.zeros((len(short), len(languages)))
        np.add.at(before, at, seen > 0)
        grams[n] = (short, before)
    models = LanguageModels(languages, {}, {}, float(-np.log(len(grams[1][0]) + 1)), np.full(len(languages), np.inf))
    for n in range(1, order + 1):
        own, seen = grams[n]
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip((once + 1) / (once + 2 * twice + 2), 0.1, 0.9)
        context, at = np.unique(own >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, at, seen)
        np.add.at(kinds, at, seen > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = np.exp(models.log_probabilities(own, n - 1).astype(np.float64))
        value = np.maximum(seen - discount, 0) / np.maximum(total[at], 1) + weight[at] * shorter
        models.grams[n] = _sorted(own, np.log(value))
        models.contexts[n] = _sorted(context, np.log(weight))
    return models
