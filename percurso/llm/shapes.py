"""How a piece of text looks, whatever its language: kinds of characters in a row, and repetition."""

from __future__ import annotations

import numpy as np

from percurso.llm import text_bytes

# kinds of bytes: 0 blank, 1 line feed, 2 lower case, 3 upper case, 4 digit, 5 stop or comma, 6 other sign, 7 non-ASCII
KIND = np.full(256, 6, dtype=np.int64)
KIND[128:] = 7
KIND[list(text_bytes.BLANKS)] = 0
KIND[ord("\n")] = 1
KIND[ord("a"):ord("z") + 1] = 2
KIND[ord("A"):ord("Z") + 1] = 3
KIND[ord("0"):ord("9") + 1] = 4
KIND[list(b".,;:")] = 5
FEATURES = 64 + 4


def shape_features(data: np.ndarray, words: np.ndarray, spans: tuple[np.ndarray, np.ndarray],
                   begin: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each group of words; ``begin`` has each group's first word.

    The first 64 are shares of pairs of neighbouring bytes by their kinds; then come the share of
    words equal to the one before, the share that occurred before in the group, the mean word
    length and the number of words, on a logarithmic scale.
    """
    groups, sizes = len(begin), np.diff(np.append(begin, len(words)))
    starts, ends = spans
    group_of_word = np.repeat(np.arange(groups), sizes)
    edges = np.append(starts[begin], len(data))
    group_of_byte = np.repeat(np.arange(groups), np.diff(edges))[:-1]
    kinds = KIND[data[edges[0]:]]
    pairs = np.bincount(group_of_byte * 64 + kinds[:-1] * 8 + kinds[1:], minlength=groups * 64).reshape(groups, 64)
    same = np.zeros(len(words))
    same[1:] = (words[1:] == words[:-1]) & (group_of_word[1:] == group_of_word[:-1])
    distinct = np.unique(np.stack([group_of_word.astype(np.uint64), words]), axis=1)[0].astype(np.int64) \
        if groups > 1 else np.zeros(len(np.unique(words)), dtype=np.int64)
    per_group = np.column_stack([
        np.bincount(group_of_word, same, groups) / sizes, 1 - np.bincount(distinct, minlength=groups) / sizes,
        np.log(np.bincount(group_of_word, ends - starts, groups) / sizes), np.log(sizes) / 4])
    return np.hstack([pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)), per_group]).astype(np.float32)
