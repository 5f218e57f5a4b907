"""Word hashing over whole Arrow batches of text, without a Python object per word.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Its 64-bit hash is a polynomial over random byte values, taken from one running
sum over the batch, so the cost is a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_ONE_SPACE = np.where(_SPACE, 0x20, _LOWER).astype(np.uint8)
_BYTE_VALUES = _BYTE_VALUES[_LOWER]
_BYTE_VALUES_ONE_SPACE = np.where(_SPACE, _BYTE_VALUES[0x20], _BYTE_VALUES)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.ones(n, dtype=np.uint64)
    filled = 1
    while filled < n:
        step = np.uint64(pow(base, filled, 2**64))
        more = min(filled, n - filled)
        out[filled:filled + more] = out[:more] * step
        filled += more
    return out


_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        _POWERS[:] = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(raw: np.ndarray, spaces_alike: bool = False) -> np.ndarray:
    """Odd 64-bit values of bytes for ``span_hashes``; A-Z count as a-z."""
    return (_BYTE_VALUES_ONE_SPACE if spaces_alike else _BYTE_VALUES)[raw]


def lower_bytes(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z and any white space as a space."""
    return _LOWER_ONE_SPACE[raw]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` of odd 64-bit values."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and n + 1 offsets; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (n + 1)."""
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the index of each text's first word (n + 1)."""
    raw, offsets = text_bytes(texts)
    start, end, first = word_spans(raw, offsets)
    return span_hashes(byte_values(raw), start, end), first


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text; a longer text is one slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
