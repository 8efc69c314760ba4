"""Words and word shingles of one text as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than space and tab to carriage
return (U+0009-U+000D); A-Z count as a-z. A text's set holds the distinct
runs of ``width`` consecutive words; a text with fewer words has one shingle,
its whole word sequence, and a text without words has none.

Texts are hashed in blocks that end at a word boundary, so a very long text
needs little more memory than its word hashes.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: One random 64-bit value per byte, A-Z mapped to the values of a-z.
_BYTES = np.random.Generator(np.random.PCG64(20260301)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _table(kind: str, size: int) -> np.ndarray:
    """Powers of the base (``up``) or of its inverse (``down``), at least ``size`` of them."""
    if len(_powers[kind]) < size:
        factors = np.full(max(size, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(raw: np.ndarray) -> np.ndarray:
    """One hash per word of a block of UTF-8 bytes."""
    edge = np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _table("up", len(raw))[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _table("down", len(raw))[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [], 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        if end < len(raw):
            spaces = np.flatnonzero(_SPACE[raw[at:end]])
            while not len(spaces) and end < len(raw):
                ahead = min(end + BLOCK_BYTES, len(raw))
                spaces = np.flatnonzero(_SPACE[raw[end:ahead]]) + (end - at)
                end = ahead
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(raw)
        found.append(_block_words(raw[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of the text."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return np.unique(mix(total + np.uint64(size)))
