"""Hashes of word shingles, computed for many texts at once.

Words are runs of bytes other than ASCII white space, A-Z lower-cased. Both
happen on UTF-8 bytes, where ASCII bytes never occur inside other characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.arange(256, dtype=np.uint64) + np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], separates: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word (one more at the end).

    ``separates`` tells for each byte whether it stands between words; a space has to.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    inside = np.flatnonzero(~separates[data])
    if not len(inside):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=len(inside))
    within = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = np.full(lengths.max(), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    words = np.add.reduceat(_VALUE[data[inside]] * powers[within], first)
    return mixed(words), np.searchsorted(inside[first], begins)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than ``width`` has its whole sequence as one shingle;
    one without words has none.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        words, firsts = word_hashes(texts[at:end])
        total = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            total = total * _BASE + words[k : k + len(total)]
        total = mixed(total)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                yield np.unique(total[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mixed(np.array([short]) * _BASE + word)[0]
                yield np.array([short])
            else:
                yield np.empty(0, np.uint64)
        at = end
