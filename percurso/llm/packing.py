"""Pack documents into training sequences of a fixed length, next to documents like them.

Every document becomes its token ids and an end token. Whole windows of a long document are
sequences of their own; the rest of each document waits to be packed. Rests are sorted by their
most telling terms, the more common ones first, so those that share a subject lie side by side
however large the corpus is, and neighbours in that order form shards of a bounded number of
documents. Each shard holds a BM25 inverted index of its rests: a seed asks it for unused
neighbours, best match first, which fill the seed's window. The neighbour that doesn't fit whole is
cut, and what remains of it seeds the next window. So only the last window of a shard has padding.

Defined results: a null text is empty and has the end token alone; repeated rows are packed each;
a null id stays null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from percurso.frames import stored
from percurso.llm.map_texts import map_texts
from percurso.llm.tokens import encoder

WINDOW = 1024
END = 0
SHARD_DOCUMENTS = 2000
QUERY_TERMS = 24
SORT_TERMS = 16
K1, B = 1.2, 0.75


def counted_terms(rests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of every rest, but for the end token: the rest's number, the term, how often it occurs."""
    sizes = pc.binary_length(rests).to_numpy(zero_copy_only=False) // 4
    ids = np.frombuffer(b"".join(rests.to_pylist()), dtype="<u4").astype(np.int64)
    pairs, counts = np.unique(np.repeat(np.arange(len(rests)), sizes) << 32 | ids, return_counts=True)
    owner, terms = pairs >> 32, pairs & 0xFFFFFFFF
    real = terms != END
    return owner[real], terms[real], counts[real]


def telling_terms(rests: pa.Array, idf: np.ndarray) -> list[bytes]:
    """The most telling terms of every rest, from common to rare, as bytes that sort like the terms."""
    owner, terms, counts = counted_terms(rests)
    told = counts * idf[terms]
    order = np.argsort(owner - told / (told.max(initial=0) + 1), kind="stable")
    owner, terms = owner[order], terms[order]
    told = np.arange(len(owner)) - np.searchsorted(owner, owner) < SORT_TERMS
    owner, terms = owner[told], terms[told]
    terms = terms[np.lexsort((terms, idf[terms], owner))].astype(">u4")
    return [terms[a:b].tobytes() for a, b in pairwise(np.searchsorted(owner, np.arange(len(rests) + 1)).tolist())]


def inverse_frequencies(rests: DataFrame) -> np.ndarray:
    """BM25's weight of every term by the share of ``rests`` that have it; as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            found = np.bincount(counted_terms(batch.column(0))[1], minlength=len(total))
            found[:len(total)] += total
            found[END] += batch.num_rows
            total = found
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], names=["term", "n"])

    found = rests.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, counts = found["term"].to_numpy(), found["n"].to_numpy()
    have = np.zeros(terms.max(initial=END) + 1)
    have[terms] = counts
    return np.log1p((have[END] - have + 0.5) / (have + 0.5))


def in_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` as tables of ``size`` rows; the last may be shorter."""
    kept, missing = [], size
    for batch in batches:
        while batch.num_rows >= missing:
            yield pa.Table.from_batches([*kept, batch.slice(0, missing)])
            batch, kept, missing = batch.slice(missing), [], size
        kept.append(batch)
        missing -= batch.num_rows
    if missing < size:
        yield pa.Table.from_batches(kept)


class ShardIndex:
    """A BM25 inverted index over arrays of token ids."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        terms, self.documents = np.divmod(pairs, len(texts))
        self.terms, self.begin, found_in = np.unique(terms, return_index=True, return_counts=True)
        self.end = self.begin + found_in
        self.idf = np.log1p((len(texts) - found_in + 0.5) / (found_in + 0.5))
        length = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        self.weight = np.repeat(self.idf, found_in) * counts * (K1 + 1) / (counts + length[self.documents])
        self.size = len(texts)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 of every text for the most telling terms of ``query``."""
        terms, counts = np.unique(query, return_counts=True)
        at = np.searchsorted(self.terms, terms)
        told = counts * self.idf[at]
        if len(at) > QUERY_TERMS:
            at = at[np.argpartition(-told, QUERY_TERMS)[:QUERY_TERMS]]
        postings = np.concatenate([np.arange(self.begin[i], self.end[i]) for i in at])
        return np.bincount(self.documents[postings], self.weight[postings], self.size)


def fill_windows(texts: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces of ``texts`` as (text, start, length, sequence, offset), each id in one piece."""
    index = ShardIndex(texts)
    unused = np.ones(len(texts), dtype=bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence, remainder = 0, None
    while remainder or unused.any():
        seed, start = remainder or (int(np.argmax(unused)), 0)
        unused[seed], remainder = False, None
        size = len(texts[seed]) - start
        pieces.append((seed, start, size, sequence, 0))
        room = window - size
        if room and unused.any():
            ranked = np.where(unused, index.scores(texts[seed][start:]), -1.0)
            for near in np.argsort(-ranked, kind="stable")[:int(unused.sum())].tolist():
                take = min(room, len(texts[near]))
                pieces.append((near, 0, take, sequence, window - room))
                unused[near] = False
                room -= take
                if take < len(texts[near]):
                    remainder = near, take
                if not room:
                    break
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                   window: int = WINDOW, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """One row per piece of a document: where it begins there, its length, and its place in a sequence."""
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()

    def start() -> Callable[[str], tuple]:
        encode = encoder(description)

        def cut(text: str) -> tuple:
            ids = np.append(encode(text), END).astype("<u4")
            whole = len(ids) // window * window
            return (len(ids), [crc32(ids[i:i + window].tobytes()) for i in range(0, whole, window)],
                    ids[whole:].tobytes())

        return cut

    cut = stored(map_texts(docs, start, "doc_tokens long, whole array<long>, rest binary", id_col, text_col), "tokens")
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(cut.select("rest")))
    sorted_schema = StructType([*cut.schema, *StructType.fromDDL("_terms binary").fields])
    schema = StructType([cut.schema[0], *StructType.fromDDL(
        "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long").fields])

    def add_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array(telling_terms(batch.column(3), idf.value), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, terms], names=sorted_schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 32
        for table in in_shards(batches, shard_documents):
            tokens = table["doc_tokens"].to_numpy()
            rests = [np.frombuffer(r.as_py(), dtype="<u4") for r in table["rest"]]
            waiting = [i for i, r in enumerate(rests) if len(r)]
            rows = []
            for text, begin, size, sequence, offset in fill_windows([rests[i] for i in waiting], window) if waiting else []:
                i = waiting[text]
                crc = crc32(rests[i][begin:begin + size].tobytes())
                rows.append((i, int(tokens[i]) - len(rests[i]) + begin, size, crc, int(tokens[i]), used + sequence, offset))
            used = rows[-1][5] + 1 if rows else used
            for i, whole in enumerate(table["whole"]):
                for n, crc in enumerate(whole.as_py()):
                    rows.append((i, n * window, window, crc, int(tokens[i]), used, 0))
                    used += 1
            at, *columns = zip(*rows)
            packed = pa.Table.from_arrays([table[id_col].take(pa.array(at)), *map(pa.array, columns)], names=schema.names)
            yield from packed.cast(to_arrow_schema(schema)).combine_chunks().to_batches()

    # the row's place splits groups of equal texts over tasks, and gives a retried task the same order
    order = ["_terms", "_place"]
    placed = cut.mapInArrow(add_terms, sorted_schema).withColumn("_place", F.monotonically_increasing_id())
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)
