"""Hashes of words and word shingles for whole batches of texts at once, in numpy.

Texts are bytes.  A word is a maximal run of bytes other than ASCII white space
(space and 0x09 to 0x0D), with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15 | 1)
PIECE_BYTES = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, U64), np.cumprod(np.full(n, BASE))]) if n else np.ones(1, U64)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, end to end, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.empty(0, U64), np.zeros(len(texts), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, U64), counts
    lower = data.astype(U64) + U64(1)
    lower[(data >= 65) & (data <= 90)] += U64(32)
    lower[space] = 0
    place = np.arange(len(data))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    longest = int(place[~space].max())
    lower *= _powers(longest)[np.minimum(place, longest)]
    return mixed(np.add.reduceat(lower, starts)), counts


def shingle_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= PIECE_BYTES:
            size += len(texts[last])
            last += 1
        hashes, counts = word_hashes(texts[first:last])
        factors = _powers(2 * words)[1::2]
        n = len(hashes) - words + 1
        grams = mixed(sum((hashes[i:i + n] * factors[i] for i in range(words)), np.zeros(n, U64))) if n > 0 else None
        at = 0
        for count in counts:
            if count >= words:
                yield np.unique(grams[at:at + count - words + 1])
            elif count:
                own = (hashes[at:at + count] * factors[:count]).sum(dtype=U64) + U64(count)
                yield mixed(np.array([own]))
            else:
                yield np.empty(0, U64)
            at += count
        first = last
