"""Byte-level BPE encoding and decoding with a rank queue made of bitmaps.

Merging always takes the adjacent pair of lowest rank, the leftmost first. The queue keeps one
bucket of positions for each rank, and two levels of bitmaps tell which buckets hold something;
the lowest set bit of each level finds the next rank in constant time. Parts form a linked
list, and an entry whose pair has changed since is skipped when it comes up. The work grows with
the length of a piece rather than its square, so a megabyte without a blank is no problem.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from functools import lru_cache
from heapq import heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame

from percurso.llm.map_texts import map_texts
from percurso.llm.tokens import PATTERN

REMEMBERED = 600_000
LONGEST_REMEMBERED = 100
LEAF = 256


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines ``base64(token) rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece of text."""
    find = ranks.get
    if (whole := find(piece)) is not None:
        return [whole]
    end = len(piece)
    after, before = list(range(1, end + 1)), list(range(-1, end))
    pair = [find(piece[i:i + 2], -1) for i in range(end - 1)] + [-1]
    buckets: dict[int, list[int]] = {}
    for i, rank in enumerate(pair):
        if rank in buckets:
            buckets[rank].append(i)
        elif rank >= 0:
            buckets[rank] = [i]
    leaves: dict[int, int] = {}
    top = 0
    for rank in buckets:
        leaves[rank // LEAF] = leaves.get(rank // LEAF, 0) | 1 << rank % LEAF
        top |= 1 << rank // LEAF

    while top:
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = leaf * LEAF + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaves[leaf] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        if pair[i] != rank:
            continue
        gone = after[i]
        after[i] = follows = after[gone]
        before[follows] = i
        pair[gone] = pair[i] = -1
        changed = [(i, after[follows])] if follows < end else []
        if before[i] >= 0:
            changed.append((before[i], follows))
        for at, stop in changed:
            pair[at] = new = find(piece[at:stop], -1)
            if new in buckets:
                heappush(buckets[new], at)
            elif new >= 0:
                buckets[new] = [at]
                leaves[new // LEAF] = leaves.get(new // LEAF, 0) | 1 << new % LEAF
                top |= 1 << new // LEAF
    ids, i = [], 0
    while i < end:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes texts by a table of ranks and decodes ids back to bytes.

    Pieces repeat, so their ids are remembered, up to a fixed number of pieces of a bounded length. When
    that many are known, only those met since the last such moment stay.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        if 2 * len(self.known) >= REMEMBERED:
            self.older = dict(self.known)
            self.known.clear()
        ids = self.older.get(piece)
        if ids is None:
            merged = merge_piece(piece.encode("utf-8", "replace"), self.ranks)
            ids = pack(f"<{len(merged)}I", *merged)
        if len(piece) <= LONGEST_REMEMBERED:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, learn = self.known, self._learn
        return b"".join([known.get(piece) or learn(piece) for piece in self.pieces.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(2)
def codec(content: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(content), pattern)


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``); null texts are empty.

    Returns the number of tokens and SHA-256 digests of the ids and of the decoded bytes, so that
    another encoder's output, and the texts themselves, can be compared without moving either.
    """
    with open(ranks_path, "rb") as file:
        content = file.read()

    def start() -> Callable[[str], tuple]:
        coder = codec(content, pattern)

        def run(text: str) -> tuple:
            ids = coder.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

        return run

    return map_texts(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string")
