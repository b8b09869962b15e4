"""Byte-level BPE: token ids of whole texts, and texts back from ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans
from ringfence.llm.byte_pairs import BytePairEncoder, read_ranks

#: The split pattern that belongs to the rank files: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where a long text may be cut: before a single space between other characters no piece goes on.
_CUT = regex.compile(r"(?<=\S)(?= \S)")
_SECTION = 1 << 20


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """The token ids of every text of ``docs`` (doc_id, text), as doc_id and token_ids.

    Each match of ``pattern`` is encoded by itself; strings of special tokens are
    ordinary text.  A null or empty text has no ids.  One row per row of
    ``docs``; further columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file, pattern)
        for batch in batches:
            for first, last in text_spans(batch.column(1), _SECTION):
                data = encoder.encode([text or "" for text in batch.column(1)[first:last].to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in data)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(data), dtype=np.int32))
                yield pa.record_batch([batch.column(0)[first:last],
                                       pa.ListArray.from_arrays(pa.array(ends), ids)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``token_ids`` stand for.

    Null ids give null.  An id that the file lacks is an error.
    """
    @F.pandas_udf("binary")
    def decode(column):
        tokens = _tokens(ranks_file)
        return column.map(lambda ids: None if ids is None else b"".join([tokens[i] for i in ids.tolist()]))

    return encoded.withColumn("decoded", decode("token_ids"))


class TextEncoder:
    """Encodes texts; each distinct piece is merged once and kept."""

    def __init__(self, ranks_file: str, pattern: str, max_pieces: int = 200_000):
        self._merges = BytePairEncoder.from_rank_file(ranks_file)
        self._pattern = regex.compile(pattern)
        self._max_pieces = max_pieces
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        return [b"".join([self._encode([part])[0] for part in _sections(text)]) for text in texts] \
            if sum(map(len, texts)) > 2 * _SECTION else self._encode(texts)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self._pattern.findall(text) for text in texts]
        known = self._ids
        if len(known) > self._max_pieces:
            known.clear()
        missing: set[str] = set()
        for pieces in split:
            missing.update(pieces)
        missing.difference_update(known)
        known.update(zip(missing, self._merges.encode([piece.encode() for piece in missing])))
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]


def _sections(text: str) -> Iterator[str]:
    """The text in parts of about a million characters whose pieces are those of the text."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _SECTION)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}
_TOKENS: dict[str, dict[int, bytes]] = {}


def _encoder(ranks_file: str, pattern: str) -> TextEncoder:
    """One encoder for each worker process, with the pieces that it has learned."""
    if (ranks_file, pattern) not in _ENCODERS:
        _ENCODERS[ranks_file, pattern] = TextEncoder(ranks_file, pattern)
    return _ENCODERS[ranks_file, pattern]


def _tokens(ranks_file: str) -> dict[int, bytes]:
    if ranks_file not in _TOKENS:
        _TOKENS[ranks_file] = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return _TOKENS[ranks_file]
