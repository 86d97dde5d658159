"""Vectorised access to the words of many texts at once, for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, so words can be found in UTF-8 bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
# Bytes handled at once: bounds the temporary arrays, whatever a text's length.
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODE = _RANDOM.integers(1, 2**63, 1 << 16, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column one after another, and where each text begins
    (one entry more than texts). A null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], size: int = 4 * BLOCK_BYTES, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one long text."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def _blocks(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK_BYTES that end where no word is cut."""
    lo = 0
    while lo < len(data):
        hi = lo + BLOCK_BYTES
        while hi < len(data) and _IS_WORD[data[hi]] and not starts[hi]:
            hi += 1
        yield lo, min(hi, len(data))
        lo = hi


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of each text, and where each text's words begin
    (one entry more than texts)."""
    data, at = utf8(column)
    starts = np.zeros(len(data) + 1, bool)
    starts[at] = True
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data, starts):
        block = data[lo:hi]
        word = _IS_WORD[block]
        first = word.copy()
        first[1:] &= ~word[:-1] | starts[lo + 1 : hi]
        letters, begins = block[word], np.flatnonzero(first[word])
        if not len(begins):
            continue
        lengths = np.diff(np.append(begins, len(letters)))
        within = np.arange(len(letters)) - np.repeat(begins, lengths)
        codes = _BYTE_CODE[letters] * _PLACE_CODE[within & 0xFFFF]
        hashes.append(mix(np.add.reduceat(codes, begins) + lengths.astype(np.uint64)))
        places.append(np.flatnonzero(first) + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), at)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two runs of words read one after the other."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, by doubling the
    length; runs that would pass the end are left out."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    runs, size = words, 1
    while size * 2 <= length:
        runs, size = join_hashes(runs[:-size], runs[size:]), size * 2
    rest = length - size
    return join_hashes(runs[: len(runs) - rest], runs[rest:]) if rest else runs
