"""Removing lines that many documents share.

Two bit filters find the lines that occur in more than one document.  Only those
are shuffled, as hashes, to count their documents and to choose the one that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.batches import record_batches, text_spans
from ringfence.llm.bit_filters import PARTS_SQL, SeenFilters, filter_size, merged_filters
from ringfence.session import new_output_dir

_SPACE = b" \t\n\x0b\x0c\r"
#: Long lines that a document has on average, to size the filters; with more, they let more lines through.
_LINES_PER_DOCUMENT = 16
_SUSPECTS = pa.schema([("line", pa.binary()), ("doc_id", pa.int64())])
_CLEANED = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        filter_bits: int | None = None) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text).

    Lines are compared without ASCII white space at their ends and with A-Z in lower
    case.  One of at least ``min_chars`` characters that at least ``min_docs``
    documents hold is removed from all of them but the one with the largest doc_id,
    where all its copies stay.  ``n_lines`` counts the lines before that.  A null or
    empty text is one empty line.  Rows that share a doc_id count as documents each and keep or
    lose a line together.  Rows with a null doc_id keep all lines and count for none.
    Further columns are ignored.

    ``filter_bits``, a power of two, is the size of each filter; by default it grows
    with the number of rows, up to 128 MB.  Any size gives the same result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = rows.where("doc_id is not null")
    bits = filter_bits or filter_size(_LINES_PER_DOCUMENT * known.count())

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(bits)
        for _, lines in _long_lines(batches, min_chars):
            seen.see(_hashes(lines))
        yield from seen.parts()

    repeated = spark.sparkContext.broadcast(merged_filters(known.mapInArrow(see, PARTS_SQL), bits).twice)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _long_lines(batches, min_chars):
            hit = np.flatnonzero(repeated.value.holds(_hashes(lines)))
            yield pa.record_batch([pa.array(lines, type=pa.binary()).take(pa.array(hit)), pa.array(ids[hit])], schema=_SUSPECTS)

    folder = new_output_dir(spark, "repeated_lines")
    known.mapInArrow(suspect, "line binary, doc_id long").write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")
    suspects.groupBy("line").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper")).where(
        F.col("holders") >= min_docs).write.parquet(f"{folder}/shared")
    # Both sides of this join are plain tables, so that Spark splits the partition of a line that very many documents hold.
    suspects.join(spark.read.parquet(f"{folder}/shared"), "line").where("doc_id < keeper").groupBy("doc_id").agg(
        F.collect_set("line").alias("lines")).write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped").select(F.col("doc_id").alias("key"), F.lit(True).alias("known"), "lines")
    # Rows without an id match nothing; a hash spreads them over the partitions.
    keyed = rows.withColumn("key", F.coalesce("doc_id", F.xxhash64("text"))).withColumn("known", F.col("doc_id").isNotNull())
    return keyed.join(dropped.hint("merge"), ["key", "known"], "left").select("doc_id", "text", "lines").mapInArrow(
        _without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def _key(line: bytes) -> bytes:
    return line.strip(_SPACE).lower()


def _digest(key: bytes) -> bytes:
    """128 bits, so that no two lines of a corpus share one."""
    return xxhash.xxh3_128_digest(key)


def _hashes(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(lines), dtype="<u8")[::2]


def _long_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents and digests of their long lines, each line once for a document."""
    for batch in batches:
        for first, last in text_spans(batch.column(1)):
            ids, lines = [], []
            texts = batch.column(1)[first:last].cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column(0)[first:last].to_pylist(), texts):
                keys = {key for key in map(_key, (text or b"").split(b"\n")) if len(key) >= min_chars}
                own = [_digest(key) for key in keys if key.isascii() or len(key.decode()) >= min_chars]
                ids += [doc_id] * len(own)
                lines += own
            if lines:
                yield np.array(ids, dtype=np.int64), lines


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                part = batch[first:last]
                for doc_id, text, dropped in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist()):
                    text = text or ""
                    total = left = text.count("\n") + 1
                    if dropped:
                        gone = set(dropped)
                        kept = [line for line in text.encode().split(b"\n") if _digest(_key(line)) not in gone]
                        text, left = b"\n".join(kept).decode(), len(kept)
                    yield len(text), (doc_id, text, total, total - left)

    yield from record_batches(rows(), _CLEANED)
