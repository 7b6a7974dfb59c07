"""Hashes of the words of a text, computed over its bytes with numpy.

A word is a run of characters other than space and U+0009 to U+000D. Word
hashes come from prefix sums of a polynomial over the text's bytes, so the
cost is a few array operations a text and no Python object is made a word.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
# Longer texts are hashed in pieces of about this many bytes, cut between words.
_PIECE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal inputs give equal outputs, different ones different."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII that is neither a letter nor a digit.
NOT_WORD_LIKE = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended as longer pieces come."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(_BASE_INVERSE, 1 << 12)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return cls.up, cls.down


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``."""
    edge = np.zeros(len(inside) + 2, bool)
    edge[1:-1] = inside
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each span of ``data``; spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        high = int(ends[last - 1])
        up, down = _Powers.of(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


def text_bytes(text: str | None) -> bytes:
    """The UTF-8 bytes of ``text``; none for None."""
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; none for None or empty text.

    ``lower`` folds the letters A to Z first. ``separators`` flags the byte
    values between words.
    """
    raw = text_bytes(text)
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    return span_hashes(data, *spans(~separators[data]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> _SHIFT)) * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the values ``hashes[start:end]`` of each range; ranges may overlap."""
    up, down = _Powers.of(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rows_per_document(
    batches: Iterator[pa.RecordBatch], derive, names: list[str], least: int = 200_000
) -> Iterator[pa.RecordBatch]:
    """For batches of (id, ...), the rows that ``derive(...)`` gives for each document, as columns.

    ``derive`` returns one array for each of ``names``; each row gets its
    document's id as the first column. Batches go out as soon as they hold
    ``least`` rows, so memory follows a batch and not the partition.
    """
    ids: list[int] = []
    parts: list[tuple[np.ndarray, ...]] = []
    held = 0

    def flush() -> pa.RecordBatch:
        columns = [np.repeat(np.array(ids, np.int64), [len(p[0]) for p in parts])]
        for k in range(len(names)):
            column = np.concatenate([p[k] for p in parts])
            columns.append(column.view(np.int64) if column.dtype == np.uint64 else column)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", *names])

    for batch in batches:
        for doc, *values in zip(*batch.columns, strict=True):
            found = derive(*(v.as_py() for v in values))
            if len(found[0]):
                ids.append(doc.as_py())
                parts.append(found)
                held += len(found[0])
            if held >= least:
                yield flush()
                ids, parts, held = [], [], 0
    if parts:
        yield flush()
