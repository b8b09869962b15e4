"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full sequences.  What is
left is packed by best-fit decreasing: pieces from long to short, each into the
open sequence with the least room that still holds it, found in a segment tree
over the remaining room.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.batches import record_batches, text_spans
from ringfence.llm.word_tokens import WordTokenizer

#: Tokens that a task packs together; with it a task's memory stays the same at any input size.
BLOCK_TOKENS = 6_000_000

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into pieces and place them in sequences.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone.  One row per piece: its document, the number of the
    document's ids before it, its own ids as little-endian unsigned 32-bit
    numbers, the document's length, its sequence and the place there.  Pieces of
    a sequence follow each other without gaps and hold at most ``window`` ids.
    Each row of ``docs`` is packed, repeated ids and null ids included; further
    columns are ignored.  Every partition packs its own rows, so nothing is
    shuffled, and sequence numbers are unique across partitions.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        packer = SequencePacker(window, TaskContext.get().partitionId() << 40)
        end = end_id.to_bytes(4, "little")

        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                for first, last in text_spans(texts):
                    tokens = tokenizer.encode([text or "" for text in texts[first:last].to_pylist()])
                    for doc_id, data in zip(ids[first:last], tokens):
                        yield from packer.add(doc_id, data + end)
                    if packer.held_tokens >= block_tokens:
                        yield from packer.close(keep_open=True)
            yield from packer.close()

        yield from record_batches(rows(), _SCHEMA)
        # The worker process may go on with other work.
        tokenizer.forget()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long")


class SequencePacker:
    """Collects pieces and places them into sequences of ``window`` ids."""

    def __init__(self, window: int, first_sequence: int):
        self._window, self._next = window, first_sequence
        self._held: list[tuple[int | None, int, int, bytes]] = []
        self.held_tokens = 0

    def add(self, doc_id: int | None, data: bytes) -> Iterator[tuple[int, tuple]]:
        """Take in a document; its full sequences are complete at once."""
        total, step = len(data) // 4, self._window
        full = total - total % step
        for start in range(0, full, step):
            yield 4 * step, (doc_id, start, step, data[4 * start:4 * (start + step)], total, self._number(), 0)
        if full < total:
            self._held.append((doc_id, full, total, data[4 * full:]))
            self.held_tokens += total - full

    def close(self, keep_open: bool = False) -> Iterator[tuple[int, tuple]]:
        """Place the held pieces.  With ``keep_open``, those of sequences that are not
        nearly full are held on, to be packed with later documents."""
        pieces = sorted(self._held, key=lambda p: (-len(p[3]), p[0] is None, p[0] or 0, p[1]))
        sequences = best_fit_decreasing([len(piece[3]) // 4 for piece in pieces], self._window)
        self._held, self.held_tokens = [], 0
        for members in sequences:
            size = sum(len(pieces[i][3]) for i in members) // 4
            if keep_open and size < self._window - self._window // 64:
                self._held += [pieces[i] for i in members]
                self.held_tokens += size
                continue
            number, offset = self._number(), 0
            for i in members:
                doc_id, start, total, data = pieces[i]
                yield len(data), (doc_id, start, len(data) // 4, data, total, number, offset)
                offset += len(data) // 4

    def _number(self) -> int:
        self._next += 1
        return self._next - 1


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Positions of ``lengths``, which fall, grouped into sequences of at most ``window``."""
    leaves = 1 << window.bit_length()
    # open_at[r]: sequences with room r; tree: how many there are below each node.
    open_at: dict[int, list[int]] = {}
    tree = [0] * (2 * leaves)
    sequences: list[list[int]] = []

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for i, length in enumerate(lengths):
        room = _tightest(tree, leaves, length)
        if room is None:
            room, chosen = window, len(sequences)
            sequences.append([])
        else:
            chosen = open_at[room].pop()
            change(room, -1)
        sequences[chosen].append(i)
        if room > length:
            open_at.setdefault(room - length, []).append(chosen)
            change(room - length, 1)
    return sequences


def _tightest(tree: list[int], leaves: int, length: int) -> int | None:
    """The least room of at least ``length`` that an open sequence has."""
    node = length + leaves
    if not tree[node]:
        # Up to the first subtree on the right that holds a sequence, then down its left edge.
        while node > 1 and (node & 1 or not tree[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
    return node - leaves


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, with the words that it has learned."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]
