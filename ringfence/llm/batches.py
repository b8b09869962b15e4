"""Arrow record batches of bounded size for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are passed back to Spark once they hold about this many bytes.
MAX_BYTES = 8 << 20


def record_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema,
                   max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``, given as (size in bytes, values in schema order)."""
    held: list[tuple] = []
    size = 0
    for nbytes, row in rows:
        held.append(row)
        size += nbytes + 64
        if size >= max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, type=field.type)
                            for values, field in zip(zip(*rows), schema)], schema=schema)


def text_spans(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows of a string column with about ``max_bytes`` of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + max_bytes)))
        yield first, min(last, len(texts))
        first = last
