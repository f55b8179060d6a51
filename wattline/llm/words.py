"""Word hashes of whole Arrow text columns, computed with numpy and no loop over words.

A word is a maximal run of bytes other than space and U+0009 to U+000D; A-Z count as
a-z. Each word gets a 64-bit hash that depends on its bytes alone, so two tasks always
agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at once. Bounds the working memory; a longer single text is one block.
BLOCK_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# For words without the punctuation around them: every ASCII byte but letters and digits.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
# Thai, Lao, Burmese, Khmer, Tai, Chinese and Japanese, with the punctuation of the last two.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
                      (0x2E80, 0x2FDF), (0x3000, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
                      (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
                      (0xFF3B, 0xFF40), (0xFF5B, 0xFF9F)):
    UNSPACED[_first:_last + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20260107).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of consecutive texts: text ``first + i`` owns ``splits[i]:splits[i + 1]``, and its
    bytes in ``data`` begin at ``text_starts[i]``. A word is ``data[starts[k]:ends[k]]``."""
    first: int
    splits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        size = max(size, BLOCK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if size <= 8 * BLOCK_BYTES:
            _powers[base] = known
    return known


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[starts[i]:ends[i]]``, wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n + 1)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(ends) == 0:
        ends = np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends


def text_blocks(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts, by first and last index, of about BLOCK_BYTES or one text each."""
    first = 0
    while first < len(ends) - 1:
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script without spaces begins or ends at each byte, and at the end."""
    edges = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(data >> 4 == 0xE)
    lead, second, third = (data[at + i].astype(np.int64) & mask for i, mask in enumerate((0x0F, 0x3F, 0x3F)))
    at = at[UNSPACED[lead << 12 | second << 6 | third]]
    edges[at] = edges[at + 3] = True
    # Rarer Chinese characters, from U+20000 on.
    at = np.flatnonzero(data == 0xF0)
    at = at[data[at + 1] >= 0xA0]
    edges[at] = edges[at + 4] = True
    return edges


def hashed_words(texts: pa.Array, fold_case: bool = True, breaks: np.ndarray = SPACES,
                 split_unspaced: bool = False) -> Iterator[Words]:
    """Splits a text column into blocks of whole texts with the hash of every word.

    ``breaks`` says which bytes stand between words. With ``split_unspaced``, every character
    of a script without spaces is a word.
    """
    data, ends = text_bytes(texts)
    for first, last in text_blocks(ends):
        block = data[ends[first]:ends[last]]
        bounds = ends[first:last + 1] - ends[first]
        if fold_case:
            block = _LOWER[block]
        n = len(block)
        inside = ~breaks[block]
        edges = bounds[:-1][np.diff(bounds) > 0]
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        before[edges] = False
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        after[edges[1:] - 1] = False
        if split_unspaced:
            edges = unspaced_edges(block)
            before &= ~edges[:-1]
            after &= ~edges[1:]
        starts = np.flatnonzero(inside & ~before)
        stops = np.flatnonzero(inside & ~after) + 1
        yield Words(first, np.searchsorted(starts, bounds), starts, stops,
                    span_hashes(block, starts, stops), block, bounds)
