"""Words of many texts at once, found and hashed on their UTF-8 bytes.

Word rules here only ever separate on ASCII characters, so a text can be split, lower-cased
(A-Z) and hashed byte by byte without decoding it. Doing that for a slab of texts in one go
keeps Python out of the per-word work. Slabs hold about ``SLAB_BYTES`` of text, whatever the
size of an Arrow batch, so memory stays bounded; one text longer than that is a slab of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 2 << 20
PIECE_BYTES = 1 << 20

_bytes = np.arange(256)
#: Bytes of words that white space separates: all but space and \t \n \v \f \r.
SPACED = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Bytes of words made of digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = (
    ((_bytes >= 0x30) & (_bytes <= 0x39))
    | ((_bytes >= 0x41) & (_bytes <= 0x5A))
    | ((_bytes >= 0x61) & (_bytes <= 0x7A))
    | (_bytes >= 0x80)
)

_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)
_draw = np.random.Generator(np.random.PCG64(20240611))
_BYTE_VALUE = _draw.integers(1, 2**64, 256, dtype=np.uint64)
_LOWERED_VALUE = _BYTE_VALUE[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _draw.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (both[0], both[1])
    return _powers


@dataclass
class Slab:
    """The bytes of consecutive texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slab: byte ranges, hashes, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    of_text: np.ndarray  # text i has words of_text[i] .. of_text[i + 1]


def slabs(texts: pa.Array | pa.ChunkedArray, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """The texts of an Arrow string column in order; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield Slab(at, every[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hashes of byte ranges that are in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    value = _LOWERED_VALUE if lower else _BYTE_VALUE
    at = 0
    while at < len(starts):  # pieces of whole ranges keep the 64-bit work arrays small
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        low, high = starts[at], ends[to - 1]
        power, inverse = _powers_up_to(int(high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(value[data[low:high]] * power[: high - low], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return hashes


def find_words(slab: Slab, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` in each text, hashed with A-Z lower-cased if ``lower``."""
    data, bounds = slab.data, slab.bounds
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside[:-1]
    opens = inside & ~before
    closes = before & ~inside
    touching = edges[inside[edges] & before[edges]]  # a word ends where the next text starts with one
    opens[touching] = True
    closes[touching] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = hash_ranges(data, starts, ends, lower)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += mix(hashes[k : k + n] ^ _PLACE[k]) * _PLACE[k]
    return mix(total + np.uint64(length))


def word_hash(word: str) -> int:
    """The hash that :func:`find_words` gives a lower-cased word."""
    column = pa.array([word])
    found = find_words(next(slabs(column)), np.ones(256, bool))
    return int(found.hashes[0])
