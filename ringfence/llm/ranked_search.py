"""Ranking documents for texts by their common terms.

The terms of all items are dealt to a few owners, rare terms first.  The items
travel from owner to owner with the scores that documents have gathered for them
so far; each owner adds the contributions of its own terms.  Documents are split
into blocks that travel apart, so a task never holds more than one block.  A
score is given up on the way once even the highest contributions still to come
could not lift it among the best of its block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans
from ringfence.session import new_output_dir

#: Letters, digits and all characters beyond ASCII make terms; A-Z are lowered, the rest separates.
_TERM_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or 48 <= code <= 57 or 97 <= code <= 122 else 32
    for code in range(256))
#: A contribution is below its term's weight times this.
_MOST = 1_000_000
#: Scores that a task holds at once: documents of a block times items.
BLOCK_SCORES = 4_000_000
_INDEX_SQL = "row long, doc_id long, n long, terms array<int>, counts array<int>"
_OWNED_SQL = "owner int, row long, doc_id long, m long, terms array<int>, counts array<int>"
_SCORES_SQL = "block long, item int, rows array<long>, scores array<long>"
_BEST_SQL = "item int, row long, doc_id long, score long"


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, owners: int = 3,
                   items_at_once: int = 2_000, block_scores: int = BLOCK_SCORES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for every item.

    ``items`` has (item_id, text) and ``docs`` (doc_id, text); further columns are
    ignored.  A document scores for each term of the item, repeats included, the
    term's weight times a share that grows with its count there and falls with the
    document's length.  All numbers are integers.  Equal scores rank by doc_id.
    Documents without a common term have no rank; null and empty texts have no
    terms.  Rows of ``docs`` with a null doc_id are left out, rows that share one
    are ranked each for itself, and so are repeated items.

    Items are read in groups of about ``items_at_once``, each compared with all documents.
    """
    groups = math.ceil(items.count() / items_at_once)
    found = [_rank(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group), top, owners, block_scores)
             for group in range(groups)]
    if not found:
        found = [_rank(docs, items, top, owners, block_scores)]
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _rank(docs: DataFrame, items: DataFrame, top: int, owners: int, block_scores: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.select("item_id", F.col("text").cast("string")).toArrow()
    wanted = [Counter(terms_of(text)) for text in asked["text"].to_pylist()]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*wanted)))}
    folder = new_output_dir(spark, "ranked_search")
    _index(docs, numbers).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    texts, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), dtype=np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pandas().to_numpy():
        holders[term] = count
    terms = ItemTerms.weighted(wanted, numbers, holders, texts, owners)
    _deal(index, terms.owners, owners - 1, texts, max(1, length)).write.partitionBy("owner").parquet(f"{folder}/owned")
    owned = spark.read.schema(_OWNED_SQL).parquet(f"{folder}/owned")

    blocks = max(1, math.ceil(texts * len(wanted) / block_scores))
    owned = owned.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    scores = spark.createDataFrame([], _SCORES_SQL)
    shared = spark.sparkContext.broadcast(terms)
    for owner in range(owners):
        last = owner == owners - 1
        scores = scores.groupBy("block").cogroup(owned.where(F.col("owner") == owner).groupBy("block")).applyInArrow(
            _owner_stage(shared, None if last else owner, top), _BEST_SQL if last else _SCORES_SQL)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(wanted)), type=pa.int32()), "item_id": asked["item_id"]}))
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _owner_stage(shared: Broadcast, owner: int | None, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a block; none stands for the last owner, who chooses the best."""
    def add(gathered: pa.Table, postings: pa.Table) -> pa.Table:
        block = BlockScores(shared.value, gathered, postings)
        block.add(postings)
        return block.best(top, postings) if owner is None else block.travel(top, owner, gathered, postings)

    return add


@dataclass
class ItemTerms:
    """What the items ask for: terms by number, their weights, owners and the items that use them."""

    weights: np.ndarray
    owners: np.ndarray
    #: Term, item and how often the item has the term, in the order of terms.
    uses: np.ndarray
    items: int

    @classmethod
    def weighted(cls, wanted: list[Counter], numbers: dict[bytes, int], holders: np.ndarray, texts: int, owners: int) -> ItemTerms:
        """Terms that ``holders`` of ``texts`` documents have.  Rare ones go to the first
        owner, and each owner gets about as many postings as the others."""
        weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()]
        order = np.argsort(holders, kind="stable")
        before = np.cumsum(holders[order]) - holders[order]
        owner = np.zeros(len(holders), dtype=np.int32)
        owner[order] = np.minimum(owners - 1, before * owners // max(1, int(holders.sum())))
        uses = sorted((numbers[term], item, n) for item, own in enumerate(wanted) for term, n in own.items())
        return cls(np.array(weights, dtype=np.int64), owner, np.array(uses, dtype=np.int64).reshape(-1, 3), len(wanted))

    def still_to_come(self, owner: int) -> np.ndarray:
        """For each item more than any document can gain from the owners after ``owner``."""
        term, item, n = self.uses.T
        later = self.owners[term] > owner
        most = np.zeros(self.items, dtype=np.int64)
        np.add.at(most, item[later], n[later] * self.weights[term[later]] * _MOST)
        return most


class BlockScores:
    """The scores of all items for the documents of one block."""

    def __init__(self, terms: ItemTerms, gathered: pa.Table, postings: pa.Table):
        self._terms = terms
        before = gathered["rows"].combine_chunks()
        rows, items = before.flatten().to_numpy(), np.repeat(gathered["item"].to_numpy(), before.value_lengths().to_numpy())
        self.rows = np.union1d(rows, postings["row"].to_numpy())
        self.scores = np.zeros((terms.items, len(self.rows)), dtype=np.int64)
        self.scores[items, np.searchsorted(self.rows, rows)] = gathered["scores"].combine_chunks().flatten().to_numpy()

    def add(self, postings: pa.Table) -> None:
        lists = postings["terms"].combine_chunks()
        each = np.repeat(np.arange(len(postings)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), postings["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = postings["m"].to_numpy()[each]
        gain = self._terms.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * m))
        at = np.searchsorted(self.rows, postings["row"].to_numpy())[each]
        order = np.argsort(term, kind="stable")
        at, gain, term = at[order], gain[order], term[order]
        first, last = (np.searchsorted(term, self._terms.uses[:, 0], side=side).tolist() for side in ("left", "right"))
        for (_, item, n), a, b in zip(self._terms.uses.tolist(), first, last):
            if a < b:
                self.scores[item, at[a:b]] += n * gain[a:b]

    def _least(self, top: int) -> np.ndarray:
        """The lowest score among the ``top`` best of each item."""
        size = len(self.rows)
        if size <= top:
            return np.zeros((len(self.scores), 1), dtype=np.int64)
        return np.partition(self.scores, size - top, axis=1)[:, size - top, None]

    def travel(self, top: int, owner: int, gathered: pa.Table, postings: pa.Table) -> pa.Table:
        """The scores for the next owner, without those that can't be among the ``top`` best."""
        hope = self.scores + self._terms.still_to_come(owner)[:, None] >= self._least(top)
        item, at = np.nonzero((self.scores > 0) & hope)
        items, first = np.unique(item, return_index=True)
        offsets = pa.array(np.append(first, len(item)).astype(np.int32))
        block = (gathered if len(gathered) else postings)["block"][0].as_py()
        return pa.table({
            "block": pa.array([block] * len(items), type=pa.int64()), "item": pa.array(items.astype(np.int32)),
            "rows": pa.ListArray.from_arrays(offsets, pa.array(self.rows[at])),
            "scores": pa.ListArray.from_arrays(offsets, pa.array(self.scores[item, at]))})

    def best(self, top: int, postings: pa.Table) -> pa.Table:
        """The ``top`` best documents of each item; the last owner knows the ids of all documents."""
        ids = np.zeros(len(self.rows), dtype=np.int64)
        ids[np.searchsorted(self.rows, postings["row"].to_numpy())] = postings["doc_id"].to_numpy()
        item, at = np.nonzero((self.scores > 0) & (self.scores >= self._least(top)))
        order = np.lexsort((self.rows[at], ids[at], -self.scores[item, at], item))
        item, at = item[order], at[order]
        keep = np.arange(len(item)) - np.searchsorted(item, item) < top
        item, at = item[keep], at[keep]
        return pa.table({"item": pa.array(item.astype(np.int32)), "row": pa.array(self.rows[at]),
                         "doc_id": pa.array(ids[at]), "score": pa.array(self.scores[item, at])})


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row for each document: its number of terms, and how often it has those of ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                sizes, terms, counts = [], [], []
                for text in batch.column(1)[first:last].to_pylist():
                    words = terms_of(text)
                    found = Counter(map(known.get, words))
                    found.pop(None, None)
                    sizes.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
                rows = np.arange(row, row + len(sizes))
                row += len(sizes)
                yield pa.record_batch({
                    "row": pa.array(rows), "doc_id": batch.column(0)[first:last], "n": pa.array(sizes, type=pa.int64()),
                    "terms": pa.array(terms, type=pa.list_(pa.int32())), "counts": pa.array(counts, type=pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").mapInArrow(
        count, _INDEX_SQL)


def _deal(index: DataFrame, owners: np.ndarray, last: int, texts: int, length: int) -> DataFrame:
    """The postings of each owner by document; the ``last`` one has a row for every document with a term."""
    owner_of = index.sparkSession.sparkContext.broadcast(owners)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counts = batch.column(3), batch.column(4).flatten().to_numpy()
            flat = lists.flatten().to_numpy()
            each = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            has = np.bincount(each, minlength=len(batch)) > 0
            for owner in range(last + 1):
                own = owner_of.value[flat] == owner
                sizes = np.bincount(each[own], minlength=len(batch))
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                part = pa.record_batch([
                    pa.array(np.full(len(batch), owner, dtype=np.int32)), *batch.columns[:3],
                    pa.ListArray.from_arrays(offsets, pa.array(flat[own])), pa.ListArray.from_arrays(offsets, pa.array(counts[own]))],
                    names=["owner", "row", "doc_id", "m", "terms", "counts"])
                yield part.filter(pa.array(has if owner == last else sizes > 0))

    m = F.expr(f"cast(75 + (25 * n * {texts}L) div {length}L as long)").alias("n")
    return index.select("row", "doc_id", m, "terms", "counts").mapInArrow(deal, _OWNED_SQL)
