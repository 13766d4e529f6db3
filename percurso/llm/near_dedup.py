"""Near-duplicate documents by order MinHash and banded alignment.

A text is a sequence of five-word runs, each numbered by its occurrence, so all are distinct.

1. **Sketch.** Each of 16 sketches takes the three runs with the smallest hash and keeps them in
   text order. Texts that share a sketch value contain the same runs in the same order, so the
   sketches respond to edits and to moved passages, not only to the set of runs.
2. **Copies.** Texts with the same words collapse to the smallest id before anything is compared.
3. **Candidates.** In every group of texts with a common sketch value, each text is compared with one
   leader: first the text with most ties, then, among texts that are still apart, one drawn anew
   for each group, until a round links few texts or few could still meet. So a group of n near copies
   costs about n comparisons a round, never all its pairs.
   Then all texts that share a sketch value and are still in different classes meet, however many they are.
   A checksum of each text's runs bounds from below how many runs two texts don't share; only pairs that it
   can't rule out are verified. Such a bound never drops texts that are alike enough.
4. **Verification.** Two texts are aligned run by run within a band around the diagonal. The runs
   aligned, divided by all runs of both texts, must reach ``similarity``.
5. **Classes.** Connected components of the verified links, named by their smallest id.

Leaders are compared only with texts that agree in at least three of the 16 sketches; the last step has no
such bound, and no group is too large for it. It takes time with the square of the classes in a group, but
in blocks of bounded size, so neither memory nor a single task grows with the group. A pair is missed only if
it has no sketch in common; with a similarity of exactly 0.8 the probability of that is about 0.00001.

Defined results for odd rows: null and blank texts have the same (no) words, so they form one
class; ids that are null are left out; rows with a repeated id count as one document of any of its
texts' classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.llm import text_bytes
from percurso.llm.workers import ship_package
from percurso.operators.graph import connected_components
from percurso.operators.joins import hot_keys, salted_join

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
RUNS_PER_SKETCH = 3
SHARED_SKETCHES = 3
FEW_LINKS = 0.01
PARITY_WORDS = 32
BLOCK = 1000
MEETINGS = 1000
TEXTS_PER_FILE = 10_000
PAIRS_PER_FILE = 1000


def text_runs(text: str | None, words: int = WORDS) -> np.ndarray:
    return text_bytes.numbered(text_bytes.run_hashes(text_bytes.word_hashes((text or "").lower()), words))


def order_sketches(runs: np.ndarray, sketches: int = SKETCHES, take: int = RUNS_PER_SKETCH) -> np.ndarray:
    """One value per sketch: its ``take`` smallest runs in text order, hashed together."""
    out = np.empty(sketches if len(runs) else 0, dtype=np.uint64)
    for s in range(len(out)):
        ranks = text_bytes.mix(runs ^ text_bytes.OF_PLACE[100 + s])
        best = np.argpartition(ranks, take - 1)[:take] if len(runs) > take else np.arange(len(runs))
        chosen = runs[np.sort(best)]
        out[s] = text_bytes.mix((chosen * text_bytes.OF_PLACE[:len(chosen)]).sum(keepdims=True) + np.uint64(s))[0]
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Runs aligned between two texts, over all runs of both; 0 where ``similarity`` is out of reach.

    Texts alike enough leave at most ``band`` runs of either side unaligned, so no aligned pair
    lies further off the diagonal. Within it, the longest common subsequence of distinct values
    is the longest increasing run of their positions.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    least = similarity / (1 + similarity) * (len(a) + len(b))
    if min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = max(len(a), len(b)) - least + 1
    near = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < least - 1e-9:
        return 0.0
    at_b = at_b[np.argsort(at_a)]
    if np.all(at_b[1:] > at_b[:-1]):
        common = len(at_b)
    else:
        tails: list[int] = []
        for x in at_b.tolist():
            if not tails or x > tails[-1]:
                tails.append(x)
            else:
                tails[bisect_left(tails, x)] = x
        common = len(tails)
    return common / (len(a) + len(b) - common)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``doc``, ``copy`` (equal for texts with the same words) and ``sketches`` for every document."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copies, sketches = [], []
            for text in batch["text"]:
                hashed = text_bytes.word_hashes((text or "").lower())
                copies.append(blake2b(hashed.tobytes(), digest_size=16).hexdigest())
                runs = text_bytes.numbered(text_bytes.run_hashes(hashed, words))
                sketches.append(order_sketches(runs).view(np.int64))
            yield pd.DataFrame({"doc": batch["doc"], "copy": copies, "sketches": sketches})

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"),
                                                         F.col(text_col).alias("text"))
    return rows.mapInPandas(sketch, "doc long, copy string, sketches array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts align to at least ``similarity``."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = lru_cache(64)(lambda text: text_runs(text, words))
        for batch in batches:
            alike = [aligned_share(runs(x), runs(y), similarity) >= similarity - 1e-9
                     for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[alike, ["a", "b"]]

    both = pairs
    for side, other in (("a", "b"), ("b", "a")):  # a leader is in as many pairs as its group has texts
        both = salted_join(both, texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}")), side,
                           spread=[other], hot=hot_keys(pairs, side))
    return both.select("a", "b", "text_a", "text_b").mapInPandas(verify, "a long, b long")


def run_parities(texts: DataFrame, words: int) -> DataFrame:
    """``doc``, the ``size`` of its runs and their ``parity``: a bit per bucket of hashes, set where it holds an odd number.

    A bit in which two texts differ stands for at least one run that only one of them has.
    """
    bits = 64 * PARITY_WORDS

    def parities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [text_runs(text, words) for text in batch["text"]]
            odd = [np.bincount((r % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1 for r in runs]
            yield pd.DataFrame({"doc": batch["doc"], "size": [len(r) for r in runs],
                                "parity": [np.packbits(o).view(np.int64) for o in odd]})

    return texts.select("doc", "text").mapInPandas(parities, "doc long, size long, parity array<long>")


def likely_pairs_of_blocks(blocks: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of a text in ``texts`` and one in ``others``, from different classes, that may be alike enough."""
    fields = ("doc", "class", "size", "parity")

    def of_row(texts: pa.ListArray, row: int) -> list[np.ndarray]:
        rows = texts[row].values
        return [(rows.field(f).flatten() if f == "parity" else rows.field(f)).to_numpy(zero_copy_only=False) for f in fields]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, main in enumerate(batch["main"].to_pylist()):
                docs, classes, sizes, parity = of_row(batch["texts"], row)
                parity, found = parity.reshape(len(docs), -1), []
                others = of_row(batch["others"], row)
                for doc, own, size, bits in zip(*others[:3], others[3].reshape(len(others[0]), -1)):
                    most = (1 - similarity) / (1 + similarity) * (sizes + size) + 1e-6
                    near = np.flatnonzero((classes != own) & ((classes == main) | (docs < doc)) & (np.abs(sizes - size) <= most))
                    near = near[np.bitwise_count((parity[near] ^ bits).view(np.uint64)).sum(axis=1) <= most[near]]
                    found.append(np.stack([np.minimum(docs[near], doc), np.maximum(docs[near], doc)]))
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], ["a", "b"])

    return blocks.select("main", "texts", "others").mapInArrow(compare, "a long, b long")


def groups_apart(state: DataFrame) -> DataFrame:
    """Groups that hold several classes: their number of texts ``n``, ``main`` (the largest class) and the number of ``others``."""
    return (state.groupBy("key", "class").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("main"))
            .filter("n > main.n").select("key", "n", F.col("main.class").alias("main"), (F.col("n") - F.col("main.n")).alias("others")))


def pairs_apart(state: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float, words: int, files: int) -> DataFrame:
    """All pairs (``a``, ``b``) from different classes that share a sketch value and may be alike enough.

    In each group, the texts outside its largest class meet all others. Both sides are cut into blocks of about
    ``BLOCK`` texts, and every two blocks meet in a row of their own.
    """
    sizes = groups.select("key", "main", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("others") / BLOCK).alias("other_blocks"))
    mixed = stored(salted_join(state.select("key", "doc", "class"), sizes, "key", spread=["doc"]), "mixed-groups", files)
    parities = run_parities(texts.join(mixed.select("doc").distinct(), "doc", "left_semi"), words)
    placed = stored(mixed.join(parities, "doc"), "placed-texts", files)

    def cut(rows: DataFrame, own: str, other: str, name: str) -> DataFrame:
        """The rows of each block as one array, once for every block of the other side."""
        return (rows.groupBy("key", "main", own, other, F.pmod(F.xxhash64("doc"), F.col(own)).alias(f"{own}_at"))
                .agg(F.collect_list(F.struct("doc", "class", "size", "parity")).alias(name))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop(own, other))

    blocks = cut(placed, "blocks", "other_blocks", "texts").join(
        cut(placed.filter("class <> main"), "other_blocks", "blocks", "others").drop("main"), ["key", "blocks_at", "other_blocks_at"])
    return likely_pairs_of_blocks(blocks, similarity).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                           similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """One row per document id: ``doc`` and ``class_id``, the smallest id of its class."""
    ship_package(docs.sparkSession)
    sketched = stored(sketch_documents(docs, id_col, text_col, words), "sketches")
    distinct = stored(sketched.groupBy("copy").agg(F.min(F.struct("doc", "sketches")).alias("first"))
                      .select("copy", "first.*"), "distinct-texts", sketched.count() // TEXTS_PER_FILE)
    sketches = distinct.select("doc", F.explode("sketches").alias("key"))
    sizes = sketches.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(salted_join(sketches, sizes, "key", spread=["doc"]).groupBy("doc")
                     .agg(F.sum("n").alias("ties"), F.collect_set("key").alias("keys")), "members", distinct.count() // TEXTS_PER_FILE)
    texts = stored(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
                   .join(members.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]), "candidate-texts")

    hints, total = members.select("doc", "keys"), members.count()
    files = total // TEXTS_PER_FILE
    classes = members.select("doc", F.col("doc").alias("class"))
    state = members.select("doc", "ties", F.col("doc").alias("class"), F.explode("keys").alias("key"))
    tried = None
    for number in count():
        rank = F.col("ties") if number == 0 else F.xxhash64("doc", "key", F.lit(number))
        leaders = (state.groupBy("key").agg(F.max(F.struct(rank.alias("rank"), (-F.col("doc")).alias("doc"), "class"))
                                            .alias("lead"), F.min("class").alias("low"), F.max("class").alias("high"))
                   .filter("low < high").select("key", (-F.col("lead.doc")).alias("lead"), F.col("lead.class").alias("lead_class")))
        pairs = (salted_join(state, leaders, "key", spread=["doc"]).filter(F.col("class") != F.col("lead_class"))
                 .select(F.least("doc", "lead").alias("a"), F.greatest("doc", "lead").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        likely = stored(pairs.join(hints.toDF("a", "keys_a"), "a").join(hints.toDF("b", "keys_b"), "b")
                        .filter(F.size(F.array_intersect("keys_a", "keys_b")) >= SHARED_SKETCHES)
                        .select("a", "b"), "likely-pairs", files)
        found = stored(similar_pairs(likely, texts, similarity, words), "links", likely.count() // PAIRS_PER_FILE).toDF("src", "dst")
        tried = likely if tried is None else tried.unionByName(likely)
        new = found.count()
        if new:
            classes = stored(connected_components(classes.toDF("src", "dst").unionByName(found), members.select(F.col("doc").alias("v")))
                             .toDF("doc", "class"), "classes", files)
        state = stored(members.join(classes, "doc").select("doc", "ties", "class", F.explode("keys").alias("key")), "members-by-class", files)
        groups = stored(groups_apart(state), "groups-apart", files)
        meetings = groups.agg(F.sum(F.col("n").cast("double") * F.col("others"))).first()[0] or 0
        if new <= FEW_LINKS * total or meetings <= MEETINGS * total:
            break

    untried = stored(pairs_apart(state, groups, texts, similarity, words, files).join(tried, ["a", "b"], "left_anti"), "untried-pairs", files)
    links = stored(similar_pairs(untried, texts, similarity, words), "links", untried.count() // PAIRS_PER_FILE).toDF("src", "dst")
    firsts = distinct.join(classes, "doc", "left").select("copy", F.coalesce("class", "doc").alias("dst"))
    copies = salted_join(sketched.select("copy", F.col("doc").alias("src")), firsts, "copy", spread=["src"]).select("src", "dst")

    return connected_components(copies.unionByName(links), sketched.select(F.col("doc").alias("v"))
                                .distinct()).select(F.col("v").alias("doc"), F.col("label").alias("class_id"))
