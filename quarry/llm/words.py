"""Words of Arrow text columns as 64-bit hashes, whole batches at a time.

A word is a run of bytes other than the space and 0x09-0x0D. Its hash is a polynomial over its
bytes, taken from running sums over the text buffer, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_GRAM = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words hashed at a time, and bytes of text handled at a time (a longer text is one piece).
_WORDS = 1 << 17
_BYTES = 1 << 22

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """``hashes`` of all words; row i has those from ``first[i]`` to ``first[i + 1]``, which lie
    at ``starts`` to ``ends`` in ``data``, the bytes of the rows in a row."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n - 1 of the base and of its inverse, modulo 2^64."""
    size = 1 << max(20, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts`` (NULL: none); with ``lower``, A-Z count as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[bounds[0] : bounds[-1]] if whole and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none, data)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _WORDS):
        s, e = starts[a : a + _WORDS], ends[a : a + _WORDS]
        piece = data[s[0] : e[-1]]
        power, inverse = power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[piece] if lower else piece] * power[: len(piece)], out=sums[1:])
        hashes[a : a + _WORDS] = mix((sums[e - s[0]] - sums[s - s[0]]) * inverse[s - s[0]])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words of ``hashes``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * (_GRAM[k % 64] + np.uint64(2 * (k // 64)))
    return mix(total)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles of a text's words; a shorter text is one shingle."""
    return np.unique(grams(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that a piece holds about 4 MB of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // _BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
