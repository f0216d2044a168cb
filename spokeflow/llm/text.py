"""Words and shingles of whole texts, as 64-bit hashes computed over Arrow buffers.

A word is a run of word bytes of the UTF-8 text after A-Z are lower-cased.  The
hash of a word is a polynomial over its bytes, so one pass of array arithmetic
hashes every word of a block of texts without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTES = np.arange(256)
#: Everything but space and the control characters 9 to 13.
SPACED_WORDS = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, letters a to z and every character beyond ASCII.
LETTER_WORDS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = _inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers, _inverses = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x)], dtype=np.uint64) for x in (_BASE, _INVERSE))
    return _powers[:n], _inverses[:n]


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    data: np.ndarray  #: the block's bytes, lower-cased
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: 64-bit hash of each word
    offsets: np.ndarray  #: first word of each text, and the number of words last


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets of each text in them); a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, text_offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Split a block's texts into words and hash each."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
    begins[edges] |= inside[edges + 1]
    stops[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        powers, inverses = _power_tables(len(data))
        values = np.where(word_bytes, _BYTE_VALUES, np.uint64(0))[data] * powers
        hashes = mix(np.add.reduceat(values, starts) * inverses[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_offsets))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``width`` words, or
    the whole sequence of a text with fewer; empty without words."""
    h, n = words.hashes, len(words.hashes)
    runs = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + h[k : k + len(runs)])
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if last - first >= width:
            yield np.unique(runs[first : last - width + 1])
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for k in range(first, last):
                whole = mix(whole + h[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
