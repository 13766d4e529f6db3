"""Words and word runs of a text as numpy arrays of 64-bit hashes, without a loop over words.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the text alone, so every worker computes the same ones.
"""

from __future__ import annotations

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
IS_BLANK = np.isin(np.arange(256), list(BLANKS))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
OF_PLACE = mix(np.arange(1000, 1000 + (1 << 14), dtype=np.uint64)) | np.uint64(1)


def byte_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end."""
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of ``text``, in order."""
    data = byte_array(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    letters = data[~IS_BLANK[data]]
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    values = OF_BYTE[letters] * OF_PLACE[place & (len(OF_PLACE) - 1)]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; a shorter text has one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for j in range(size):
        total += words[j:len(words) - size + 1 + j] * OF_PLACE[j]
    return mix(total)


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Make repeated values differ by the number of their occurrence, so that all are distinct."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return hashes
    begin = np.flatnonzero(new)
    nth = np.empty(len(ranked), dtype=np.uint64)
    nth[order] = np.arange(len(ranked)) - np.repeat(begin, np.diff(np.append(begin, len(ranked))))
    return np.where(nth > 0, mix(hashes + nth * OF_PLACE[7]), hashes)
