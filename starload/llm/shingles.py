"""Hashed sets of word shingles of many texts at once, with numpy over Arrow buffers.

Words are runs of bytes other than ASCII white space, A-Z lower-cased. A text's set
holds the distinct 64-bit hashes of its runs of ``width`` words. A text with fewer
words has its whole word sequence as its one shingle, and a text without words, or a
null one, an empty set. Two different shingles of a pair of texts share a hash with a
chance of about 1 in 10^13 for texts of a thousand words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_PART = 1 << 18  # bytes hashed at a time, so that the numbers stay in the cache


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64))
_BYTE[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PART), _powers(pow(_BASE, -1, 1 << 64), _PART)


def _parts(spaces: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about _PART bytes that cut no word."""
    at, size = 0, spaces.size
    while at < size:
        end = min(size, at + _PART)
        if end < size:
            inner = np.flatnonzero(spaces[at + 1 : end])
            start = starts[np.searchsorted(starts, end, side="right") - 1]
            cut = max(at + 1 + int(inner[-1]) if inner.size else 0, int(start))
            if cut <= at:  # one long word: up to its end
                later = np.flatnonzero(spaces[end:])
                after = np.searchsorted(starts, end, side="right")
                cut = min(end + int(later[0]) if later.size else size, int(starts[after]) if after < starts.size else size)
            end = cut
        yield at, end
        at = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of texts that lie end to end, and the place of each word's first
    byte. ``starts`` holds the places where texts begin.

    A word's hash is a polynomial in its bytes: each byte is weighted by its place, and
    the word's sum is then shifted back to its own start."""
    codes = _LOWER[data]
    spaces = _SPACE[codes]
    first = ~spaces
    first[1:] &= spaces[:-1]
    begins = starts[starts < data.size]
    first[begins] = ~spaces[begins]
    hashes, places = [], []
    for at, end in _parts(spaces, starts):
        words = np.flatnonzero(first[at:end])
        if not words.size:
            continue
        up, down = (_UP, _DOWN) if end - at <= _PART else (_powers(_BASE, end - at), _powers(pow(_BASE, -1, 1 << 64), end - at))
        sums = np.add.reduceat(_BYTE[codes[at:end]] * up[: end - at], words)
        hashes.append(_mixed(sums * down[words]))
        places.append(words + at)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return [np.empty(0, np.uint64)] * len(texts)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    words, places = word_hashes(data, offsets[:-1])
    bounds = np.searchsorted(places, offsets)
    factors = _mixed(np.arange(1000, 1000 + width, dtype=np.uint64)) | np.uint64(1)
    runs = max(0, words.size - width + 1)
    shingles = np.zeros(runs, np.uint64)
    for k, factor in enumerate(factors):
        shingles += words[k : k + runs] * factor
    shingles = _mixed(shingles)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            one = np.sort(shingles[a : b - width + 1])
            new = np.empty(one.size, bool)
            new[0] = True
            np.not_equal(one[1:], one[:-1], out=new[1:])
            sets.append(one if new.all() else one[new])
        elif b > a:
            few = sum((int(w) * int(f) for w, f in zip(words[a:b], factors, strict=False)), b - a)
            sets.append(_mixed(np.array([few & _MASK], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
