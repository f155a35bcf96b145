"""Cutting Arrow columns of text into words, for whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts handled at once inside a task; a longer single text is a slice of its own.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)

#: Byte maps applied before texts are cut at ASCII white space.
AS_WRITTEN = _BYTES
LOWER_CASE = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Keeps digits, letters and all non-ASCII characters; everything else separates words.
ALPHANUMERIC = np.where((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)),
                        LOWER_CASE, 32).astype(np.uint8)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``limit`` bytes in ``column``.

    Every row appears once and no text is cut, so memory is bounded by the
    limit or by the longest single text.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def split_words(texts: pa.Array, byte_map: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the position of each text's first word.

    Words are runs without ASCII white space after ``byte_map`` was applied.
    The second array has one more entry than there are texts.
    """
    data, starts = text_buffers(texts)
    mapped = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                   [None, pa.py_buffer(np.ascontiguousarray(starts)), pa.py_buffer(byte_map[data])])
    lists = pc.ascii_split_whitespace(mapped)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), before[np.asarray(lists.offsets)]


def distinct(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each word its number in the list of distinct words, and that list."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words.to_pylist()), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, 0 for an empty range."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
