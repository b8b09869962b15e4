"""Phrases whose words keep company more often than chance would have it.

Phrases are counted by dynamic itemset counting.  The texts are split into shards
that are scanned in turn, over and over.  Single words are counted from the start;
a longer phrase joins in at the next shard once both phrases that make it up (all
words but the last, all but the first) have reached the least count, and is counted
until every shard has passed once.  So all lengths are counted side by side, and
phrases with a rare part never are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans
from ringfence.llm.bit_filters import PARTS_SQL, BitFilter, SeenFilters, filter_size, merged_filters
from ringfence.session import new_output_dir

UNKNOWN = "und"
#: Texts of one language that are counted together, in bytes.
_PART_BYTES = 8 << 20
#: A-Z are lowered, tabs are spaces, and what ends a piece is a line break.
_PIECES = bytes(code + 32 if 65 <= code <= 90 else 32 if code == 9 else 10 if chr(code) in ".,;:!?\n\x0b\x0c\r" else code
                for code in range(256))
#: Stands between pieces; no word has a capital letter.
_BREAK = b"A"
_COUNTS_SQL = "lang string, words int, phrase string, n long"


def mine_collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000,
                      contained_percent: int = 50, shards: int = 2, filter_bits: int | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``docs`` has (text, lang); a null language is ``und`` and a null text empty.
    A-Z are lowered.  Phrases don't reach across punctuation marks and line breaks.
    ``a`` counts the phrase and ``n`` all words of the language.  ``l`` and ``r``
    count the two parts of the phrase, cut where its ``score``, a million times
    a * a / (l * r), is lowest.  A phrase is left out if ``contained_percent`` of its
    occurrences or more lie in one longer phrase.  Ties rank by count, then by the
    phrase's bytes.  Every row counts, repeated ones too; further columns are ignored.
    """
    counts = frequent_phrases(docs, min_count, max_words, shards, filter_bits)
    phrases = counts.where("words > 0").select("lang", "words", "phrase", F.col("n").alias("a"))
    candidates = phrases.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("parts", first, size), " ")

    def inside(size: int) -> DataFrame:
        """The phrases of ``size`` words in each longer one."""
        places = F.sequence(F.lit(1), F.col("words") - size + 1)
        return candidates.where(F.col("words") > size).select(
            "lang", F.col("a").alias("outer_a"), F.explode(F.transform(places, lambda i: part(i, F.lit(size)))).alias("phrase"))

    inner = [inside(size) for size in range(2, max_words)]
    kept = candidates
    if inner:
        whole = inner[0]
        for more in inner[1:]:
            whole = whole.union(more)
        outer = whole.groupBy("lang", "phrase").agg(F.max("outer_a").alias("outer_a"))
        kept = candidates.join(outer, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("outer_a") < contained_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    exact = cuts.withColumn("above", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", left * right)
    lowest = exact.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, shards: int = 2,
                     filter_bits: int | None = None) -> DataFrame:
    """(lang, words, phrase, n): phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    A row with 0 words has the number of all words of its language.  Phrases that can be made
    longer are known to the tasks by bit filters of ``filter_bits``; any size gives the same result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    bits = filter_bits or filter_size(8 * texts.count())
    folder = new_output_dir(spark, "phrases")
    # What was frequent after each scan; after scan 0 nothing was.
    known = [spark.sparkContext.broadcast(BitFilter(bits))]
    scan, state = 0, None
    # A scan finds something new if more phrases are frequent than when its shard came last.
    while scan < shards or not np.array_equal(known[scan].value.data, known[scan - shards].value.data):
        scan += 1
        before = known[scan - 1 - shards] if scan > shards else None
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == scan % shards)
        new = shard.mapInArrow(_counter(known[scan - 1], before, max_words), _COUNTS_SQL).withColumn("since", F.lit(scan))
        # A phrase has met all shards once as many scans have passed since it came up; if it is still rare, it stays so.
        merged = (new if state is None else new.union(state)).groupBy("lang", "words", "phrase").agg(
            F.sum("n").alias("n"), F.min("since").alias("since")).where(
            (F.col("words") == 0) | (F.col("n") >= min_count) | (F.col("since") + shards - 1 > scan))
        merged.select("lang", "words", "phrase", "n", "since").write.parquet(f"{folder}/{scan}")
        state = spark.read.parquet(f"{folder}/{scan}")
        extendable = state.where((F.col("n") >= min_count) & F.col("words").between(1, max_words - 1)).select("lang", "phrase")
        known.append(spark.sparkContext.broadcast(merged_filters(extendable.mapInArrow(_filter_of(bits), PARTS_SQL), bits).once))
    return state.where((F.col("n") >= min_count) | (F.col("words") == 0)).drop("since")


def _filter_of(bits: int):
    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(bits)
        for batch in batches:
            hashes = np.zeros(len(batch), dtype=np.uint64)
            for i, (lang, phrase) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                words = _word_hashes(lang, phrase.encode().split(b" "))
                hashes[i] = words[0]
                for word in words[1:]:
                    hashes[i:i + 1] = _longer(hashes[i:i + 1], word)
            seen.once.add(hashes)
        yield from seen.parts()

    return see


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), dtype=np.uint64, count=len(words))


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    return (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word


def _counter(now: Broadcast, before: Broadcast | None, max_words: int):
    """Counts the phrases that joined in since their shard was last scanned; the first scan counts single words too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                texts = batch.column(1)[first:last].cast(pa.binary()).to_pylist()
                for lang, text in zip(batch.column(0)[first:last].to_pylist(), texts):
                    if text:
                        held[lang].append(text)
                        sizes[lang] += len(text)
                for lang in [lang for lang, size in sizes.items() if size >= _PART_BYTES]:
                    yield from _counted(lang, held.pop(lang), now, before, max_words)
                    del sizes[lang]
        for lang, own in held.items():
            yield from _counted(lang, own, now, before, max_words)

    return count


def _counted(lang: str, texts: list[bytes], now: Broadcast, before: Broadcast | None, max_words: int) -> Iterator[pa.RecordBatch]:
    """How often ``texts`` have each phrase that is to be counted."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[_BREAK]  # the break is number 0
    tokens = b"\n".join(texts).translate(_PIECES).replace(b"\n", b" " + _BREAK + b" ").split()
    ids = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    del tokens
    words = pa.array(list(numbers), type=pa.binary()).cast(pa.string())
    hashes = _word_hashes(lang, list(numbers))
    if before is None:
        counts = np.bincount(ids, minlength=len(numbers))
        counts[0] = 0
        yield _rows(lang, 0, pa.array([""]), np.array([counts.sum()]))
        there = np.flatnonzero(counts)
        yield _rows(lang, 1, words.take(pa.array(there)), counts[there])

    # Places where a phrase of the current length begins that can be made longer: its hash, and
    # whether it could be when this shard was last scanned.  A break never can.
    can, could = now.value.holds(hashes), before.value.holds(hashes) if before else np.zeros(len(hashes), dtype=bool)
    can[0] = could[0] = False
    start = np.arange(len(ids))[can[ids]]
    phrase, old = hashes[ids[start]], could[ids[start]]
    for size in range(2, max_words + 1):
        # Both parts of a phrase begin side by side, so a start followed by a start makes a longer one.
        pairs = np.flatnonzero(np.diff(start) == 1)
        last = ids[start[pairs] + size - 1]
        start, phrase, old = start[pairs], _longer(phrase[pairs], hashes[last]), old[pairs] & old[pairs + 1]
        if not len(start):
            return
        order, first, counts = _groups(ids, start, phrase, size)
        at = order[first]
        fresh = np.flatnonzero(~old[at])
        columns = [words.take(pa.array(ids[start[at[fresh]] + i])) for i in range(size)]
        yield _rows(lang, size, pc.binary_join_element_wise(*columns, " "), counts[fresh])
        if size < max_words:
            can = now.value.holds(phrase[at])
            could = old[at] & before.value.holds(phrase[at]) if before else np.zeros(len(at), dtype=bool)
            go, old = np.empty((2, len(start)), dtype=bool)
            go[order], old[order] = np.repeat(can, counts), np.repeat(could, counts)
            start, phrase, old = start[go], phrase[go], old[go]


def _groups(ids: np.ndarray, start: np.ndarray, phrase: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which equal phrases lie side by side, the first place of each there, and how often it occurs."""
    order = np.argsort(phrase)
    start, phrase = start[order], phrase[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = phrase[1:] != phrase[:-1]
    for i in range(size):
        # Phrases that share a hash stay apart; one of them may then come up more than once.
        word = ids[start + i]
        new[1:] |= word[1:] != word[:-1]
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(start)))


def _rows(lang: str, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array([lang] * len(counts), type=pa.string()), "words": pa.array(np.full(len(counts), size, dtype=np.int32)),
                            "phrase": phrases, "n": pa.array(counts.astype(np.int64))})
