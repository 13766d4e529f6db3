"""Phrases whose words belong together, per language, found by growing the most promising ones first.

A phrase of two or three words scores by how much more often it occurs than its parts: its count
squared over the product of the counts of the two parts that a cut leaves, for the worst cut. A phrase
that mostly occurs inside a longer one is dropped.

1. **Words**, then **pairs** of frequent words, are counted over all texts.
2. A pair's count over that of its first or last word bounds the score of every longer phrase
   that begins or ends with it, and its own. So pairs above a bound are **opened** first: the phrases
   of three words around them are counted, which also decides which opened pairs survive.
3. The bound starts at the score of a pair far enough down its language's list and is lowered until
   enough phrases above it survive, or every pair is open. Then no phrase below the bound can
   enter the result, not even by a tie.

Tasks learn which words and pairs are frequent or open from bitmaps of a fixed size, indexed by hash.
A hash that two phrases share only costs some needless counting, as exact counts decide.

Defined results: a null text is empty; a null language is ``und``; repeated rows all count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from percurso.config import shuffle_partitions
from percurso.frames import literal_frame, stored
from percurso.llm.workers import ship_package
from percurso.operators.joins import salted_join

LEAST_COUNT = 10
INSIDE_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
BREAKS = b".,;:!?\n\v\f\r"
BREAK = b"\xff"  # stands for any of them; UTF-8 has no such byte
PLAIN = bytes.maketrans(BREAKS + b"\t", BREAK * len(BREAKS) + b" ")
CHUNK = 1 << 20
AT_ONCE = 3_000_000
BITMAP = 1 << 26


class Vocabulary(dict):
    """Numbers for words from 1 on, in the order they are met; 0 for breaks and for words that aren't ``kept``."""

    def __init__(self, kept: Callable[[bytes], bool]):
        super().__init__({BREAK: 0})
        self.kept = kept
        self.words = [b""]

    def __missing__(self, word: bytes) -> int:
        number = 0
        if self.kept(word):
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number


def places(lang: str, phrases: list[bytes]) -> np.ndarray:
    """Where a ``hash_bitmap`` has the bits of ``phrases``."""
    seed = xxh64_intdigest(lang.encode(), 42)
    return np.array([xxh64_intdigest(p, seed) for p in phrases], dtype=np.uint64) % np.uint64(BITMAP)


def marked(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at // np.uint64(64)] >> at % np.uint64(64) & np.uint64(1)).astype(bool)


def word_test(bitmap: np.ndarray | None, lang: str) -> Callable[[bytes], bool]:
    """Tells of single words whether ``bitmap`` has them; without one, all count."""
    seed = xxh64_intdigest(lang.encode(), 42)

    def test(word: bytes) -> bool:
        at = xxh64_intdigest(word, seed) % BITMAP
        return bool(int(bitmap[at // 64]) >> at % 64 & 1)

    return test if bitmap is not None else lambda word: True


def tally(numbers: np.ndarray, words: list[bytes], size: int, pair_state: Callable[[list[bytes]], np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Distinct phrases of ``size`` words in a row of word ``numbers`` and their counts; none spans a 0.

    For phrases of three words, ``pair_state`` says of pairs whether they may be part of one (1) and are open (2).
    """
    if size == 1:
        counts = np.bincount(numbers, minlength=1)
        counts[0] = 0
        found = np.flatnonzero(counts)
        return [words[i] for i in found.tolist()], counts[found]
    first, last = numbers[:-1], numbers[1:]
    pairs = np.where((first > 0) & (last > 0), first << 32 | last, 0)
    codes, place, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    names = [words[code >> 32] + b" " + words[code & 0xFFFFFFFF] for code in codes.tolist()]
    if size == 2:
        return names[codes[:1].tolist() == [0]:], counts[codes > 0]
    state = np.where(codes > 0, pair_state(names), 0)[place]
    at = np.flatnonzero((state[:-1] > 0) & (state[1:] > 0) & (state[:-1] + state[1:] > 2))
    codes, counts = np.unique(place[at] << 32 | numbers[at + 2], return_counts=True)
    return [names[code >> 32] + b" " + words[code & 0xFFFFFFFF] for code in codes.tolist()], counts


def hash_bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits set at the hashes of (``lang``, ``phrase``), in 64-bit words; its size doesn't depend on the data."""
    place = F.pmod(F.xxhash64("lang", "phrase"), F.lit(BITMAP))
    words = phrases.select(place.alias("place")).select(F.expr("place DIV 64").alias("at"), F.expr("shiftleft(1L, int(place % 64))").alias("bit"))
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(BITMAP // 64, dtype=np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def count_phrases(docs: DataFrame, size: int, frequent: np.ndarray | None = None, pairs: np.ndarray | None = None,
                  opened: np.ndarray | None = None) -> DataFrame:
    """Occurrences of phrases of ``size`` words per language in ``docs`` (``lang``, ``text``).

    Only words in ``frequent`` count and, for phrases of three words, only those made of two ``pairs``
    of which one is ``opened``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    maps = [m if m is None else spark.sparkContext.broadcast(m) for m in (frequent, pairs, opened)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, pairs_known, pairs_open = (m if m is None else m.value for m in maps)
        vocabularies: dict[str, Vocabulary] = {}
        read: dict[str, list[np.ndarray]] = defaultdict(list)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in read.items():
                phrases, counts = tally(np.concatenate(parts), vocabularies[lang].words, size, lambda pairs: (
                    marked(pairs_known, at := places(lang, pairs)) * (1 + marked(pairs_open, at))))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                                  pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])
            read.clear()
            vocabularies.clear()

        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at = text.as_py().encode("utf-8", "replace").lower().translate(PLAIN), 0
                while at < len(data):
                    cut = data.find(BREAK, at + CHUNK)
                    end = cut if cut >= 0 else len(data)
                    words = data[at:end].replace(BREAK, b" " + BREAK + b" ").split() + [BREAK]
                    if lang not in vocabularies:
                        vocabularies[lang] = Vocabulary(word_test(words_known, lang))
                    read[lang].append(np.fromiter(map(vocabularies[lang].__getitem__, words), np.int64, len(words)))
                    at, waiting = end, waiting + len(words)
                    if waiting >= AT_ONCE:
                        yield from counted()
                        waiting = 0
        yield from counted()

    return (docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def cut_score(a: str, left: str, right: str) -> Column:
    """``SCALE`` times a squared over left times right, rounded down; exact for counts up to 15 digits."""
    return F.expr(f"CAST((CAST({SCALE} AS DECIMAL(7,0)) * CAST({a} AS DECIMAL(15,0)) * CAST({a} AS DECIMAL(15,0)))"
                  f" DIV (CAST({left} AS DECIMAL(18,0)) * CAST({right} AS DECIMAL(18,0))) AS LONG)")


def with_count(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """``phrases`` with the count ``name`` of the phrase in their column ``part``."""
    return salted_join(phrases, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], spread=["phrase"])


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with the counts of their words, their score, and the bound for phrases around them."""
    split = pairs.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ")[0].alias("first"), F.split("phrase", " ")[1].alias("last"))
    both = with_count(with_count(split, words, "first", "l"), words, "last", "r")
    return both.select("lang", "phrase", "a", "l", "r", cut_score("a", "l", "r").alias("score"),
                       F.expr(f"({SCALE} * a) DIV least(l, r)").alias("bound"))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words with the counts and the score of their worse cut; the first if both are equal."""
    counts = pairs.select("lang", "phrase", F.struct("a", "l", "r").alias("n"))
    split = triples.select("lang", "phrase", F.col("n").alias("a"), F.substring_index("phrase", " ", 2).alias("head"),
                           F.substring_index("phrase", " ", -2).alias("tail"))
    both = with_count(with_count(split, counts, "head", "h"), counts, "tail", "t")
    cuts = both.withColumns({"early": cut_score("a", "h.l", "t.a"), "late": cut_score("a", "h.a", "t.r")})
    worse = F.col("late") < F.col("early")
    return cuts.select("lang", "phrase", "head", "tail", "a", F.when(worse, F.col("h.a")).otherwise(F.col("h.l")).alias("l"),
                       F.when(worse, F.col("t.r")).otherwise(F.col("t.a")).alias("r"), F.least("early", "late").alias("score"))


def surviving(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """All ``triples``, and the ``pairs`` that aren't mostly part of one of them."""
    inside = (triples.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    alone = pairs.join(inside, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {INSIDE_PERCENT} * a")
    return alone.select("lang", "phrase", "a", "l", "r", "score").unionByName(triples.drop("head", "tail"))


def first_per_language(phrases: DataFrame, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` phrases of each language by score, count and text, with their place ``out``.

    Each part of a language is cut to ``k`` before the parts meet, so no task sorts a whole language.
    """
    parts = shuffle_partitions(phrases.sparkSession)
    best_first = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for keys in (["lang", "part"], ["lang"]):
        part = part.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).filter(F.col(out) <= k)
    return part.drop("part")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, top: int = TOP,
                 least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` surviving phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its worst cut, ``n`` all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    all_words = stored(count_phrases(texts, 1), "words")
    words = all_words.filter(F.col("n") >= least_count)
    frequent = hash_bitmap(words)
    pairs = stored(count_phrases(texts, 2, frequent).filter(F.col("n") >= least_count), "pair-counts")
    pairs = stored(scored_pairs(pairs, words), "pairs")
    known = hash_bitmap(pairs)

    waiting, depth, settled = [r.lang for r in pairs.select("lang").distinct().collect()], 2 * top, []
    while waiting:
        listed = first_per_language(pairs.filter(F.col("lang").isin(waiting)), depth)
        bounds = {r.lang: r.low if r.n == depth else 0 for r in
                  listed.groupBy("lang").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).collect()}
        bound = F.broadcast(literal_frame(spark, list(bounds.items()), "lang string, least bigint"))  # a row per language
        opened = pairs.join(bound, "lang").filter("bound >= least")
        grown = count_phrases(texts.join(bound.select("lang"), "lang"), 3, frequent, known, hash_bitmap(opened))
        triples = scored_triples(stored(grown.filter(F.col("n") >= least_count), "triple-counts"), pairs)
        phrases = stored(surviving(opened.filter("score >= least"), stored(triples, "triples")).join(bound, "lang")
                         .filter("score >= least"), "phrases")
        enough = {r.lang: r["count"] for r in phrases.groupBy("lang").count().collect()}
        done = [lang for lang in waiting if not bounds[lang] or enough.get(lang, 0) >= top]
        settled.append(phrases.filter(F.col("lang").isin(done)))
        waiting, depth = [lang for lang in waiting if lang not in done], 4 * depth

    empty = "lang string, phrase string, a bigint, l bigint, r bigint, score bigint, least bigint"
    found = literal_frame(spark, [], empty)
    for phrases in settled:
        found = found.unionByName(phrases)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (first_per_language(found, top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
