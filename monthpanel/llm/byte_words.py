"""Words of many texts at once, found and hashed in their UTF-8 bytes without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
FACTOR = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def byte_chunks(batches: Iterable[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``size`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the edges between them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[edges[0]:edges[-1]], edges - edges[0]


def word_spans(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of ``inside`` bytes; no stretch crosses an edge."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[edges] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _power_table(size: int) -> np.ndarray:
    """Powers of ``FACTOR`` and of its inverse, modulo 2 ** 64."""
    global _powers
    if _powers.shape[1] < size:
        rows = np.empty((2, size), np.uint64)
        rows[:, 0] = 1
        rows[0, 1:], rows[1, 1:] = FACTOR, pow(FACTOR, -1, 1 << 64)
        _powers = np.multiply.accumulate(rows, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, the same wherever the span lies."""
    power, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
