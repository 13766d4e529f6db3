"""Hard negatives for training an embedding: rows of another class that score close to the positives.

For each anchor, its best rows of the same label are its positives. A hard negative of an anchor and a
positive has another label and a score within a window below that of the positive. Scores are inner
products of integer vectors, so they are exact.

Rows are dealt to blocks, and every block is searched for all anchors in the manner of threshold
joins over an inverted index:

1. Dimensions are ordered by how much of the block's length they hold. A row is indexed only on the
   first of them: on the others its length is too small to lift a score to the threshold.
2. Scores are added up group by group of dimensions, and a row is dropped once its remaining length,
   times that of each anchor, can't reach the threshold any more. What is left is scored in full.
3. The threshold starts at the upper end of a window and is lowered until the window has enough
   rows or ends.

The best rows of all blocks together are the result.

Defined results: rows with a null id, label or vector, or a null component, take no part; shorter vectors count as
if they ended in zeros; of an anchor's repeated rows the smallest counts, and none is its own positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.llm.workers import ship_package

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS, BLOCK_QUERIES, AT_ONCE = 8192, 4096, 256
GROUPS = 8
NONE = np.iinfo(np.int64).max


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width`` floats, which hold sums of products up to 2**53 exactly."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.arange(n) for n in sizes])] = lists.flatten().to_numpy()
    return out


class ThresholdIndex:
    """Vectors that can be searched for those whose inner product with a query reaches a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.cuts = np.linspace(0, vectors.shape[1], GROUPS + 1).astype(int)
        self.remaining = self.lengths_from(self.vectors)

    def lengths_from(self, vectors: np.ndarray) -> np.ndarray:
        """Length of each vector from each group of dimensions on; a little more than exact, to be safe."""
        squares = np.add.reduceat(np.pad(vectors ** 2, ((0, 0), (0, 1))), self.cuts, axis=1)
        return np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]) * (1 + 1e-9) + 1e-6

    def reach(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may reach ``least`` for some query, and their exact scores for all queries."""
        queries = queries[:, self.order]
        left = self.lengths_from(queries)
        needed = (least / left[:, 0]).min()
        indexed = (self.remaining[:, :-1] >= needed).sum(axis=1)
        rows = np.argsort(-indexed, kind="stable")[:np.count_nonzero(indexed)]
        scores = np.zeros((len(queries), len(rows)))
        for group, (begin, end) in enumerate(zip(self.cuts, self.cuts[1:])):
            listed = np.count_nonzero(indexed[rows] > group)
            scores[:, :listed] += queries[:, begin:end] @ self.vectors[rows[:listed], begin:end].T
            known = np.minimum(indexed[rows], group + 1)
            alive = (scores + left[:, known] * self.remaining[rows, known] >= least[:, None]).any(axis=0)
            if not alive.all():
                rows, scores = rows[alive], scores[:, alive]
        return rows, queries @ self.vectors[rows].T


def best_in_windows(index: ThresholdIndex, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
                    allowed: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, row, score) of the ``k`` best allowed rows per query with a score from ``low`` to ``high``."""
    limit = index.lengths_from(queries)[:, 0] * index.remaining[:, 0].max()
    high, low = np.minimum(high, limit), np.maximum(low, -limit)
    found, waiting, share = [], np.flatnonzero(low <= high), 0.125
    while len(waiting):
        least = np.where(share >= 1, low[waiting], high[waiting] - share * (high[waiting] - low[waiting]))
        rows, scores = index.reach(queries[waiting], least)
        fits = (scores >= least[:, None]) & (scores <= high[waiting][:, None]) & allowed[np.ix_(waiting, rows)]
        filled = (fits.sum(axis=1) >= k) | (share >= 1)
        for i in np.flatnonzero(filled):
            at = np.flatnonzero(fits[i])
            best = at[np.lexsort((ids[rows[at]], -scores[i, at]))[:k]]
            found += [(waiting[i], row, int(score)) for row, score in zip(rows[best], scores[i, best])]
        waiting, share = waiting[~filled], share * 2
    return found


def best_rows(rows: DataFrame, queries: DataFrame, k: int, *, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each of ``queries`` whose label equals the query's or, else, differs from it.

    ``rows`` has id, label and vector; ``queries`` has anchor, positive, low, high, label and vector.
    Equal scores go by the smaller id. Returns anchor, positive, ``found``, ``score`` and ``rank``.
    """
    ship_package(rows.sparkSession)
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks, parts = -(-rows.count() // BLOCK_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(asked):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            index, vectors = ThresholdIndex(matrix(block["vector"], width)), matrix(asked["vector"], width)
            anchors, positives, low, high, wanted = (asked[c].to_numpy() for c in ("anchor", "positive", "low", "high", "label"))
            for i in range(0, len(asked), AT_ONCE):
                some = slice(i, i + AT_ONCE)
                allowed = (labels == wanted[some, None]) & (ids != anchors[some, None]) if same_label else labels != wanted[some, None]
                out += [(anchors[i + q], positives[i + q], ids[row], score) for q, row, score in best_in_windows(
                    index, ids, vectors[some], low[some].astype(float), high[some].astype(float), allowed, k)]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in
                         zip(("anchor", "positive", "found", "score"), zip(*out) if out else [()] * 4)})

    dealt = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    asked = (queries.select("*", F.pmod(F.xxhash64("anchor", "positive"), F.lit(parts)).cast("int").alias("part"))
             .select("*", every(blocks).alias("block")))
    found = (dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(search, "anchor long, positive long, found long, score long"))
    best_first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, *, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Hard negatives for the rows where ``anchors`` holds.

    ``rows`` has ``id`` (long), ``label`` (integer) and ``vector`` (array of integers). A negative's score is
    from ``least_percent`` to ``most_percent`` of the positive's. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    taking_part = stored(rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                                     & ~F.exists("vector", lambda x: x.isNull()))
                         .select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
                                 F.coalesce(anchors, F.lit(False)).alias("asks")), "vectors")
    asking = (taking_part.filter("asks").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("own"))
              .select("anchor", "own.*"))
    taking_part = taking_part.drop("asks")
    anywhere = asking.select("anchor", F.lit(0).cast("long").alias("positive"), F.lit(-NONE).alias("low"), F.lit(NONE).alias("high"),
                             "label", "vector")
    best = stored(best_rows(taking_part, anywhere, positives, same_label=True)
                  .select("anchor", F.col("found").alias("positive"), F.col("score").alias("positive_score")), "positives")
    windows = (best.join(asking, "anchor")
               .select("anchor", "positive", F.expr(f"-floor(-{least_percent} * positive_score / 100BD)").cast("long").alias("low"),
                       F.expr(f"floor({most_percent} * positive_score / 100BD)").cast("long").alias("high"), "label", "vector"))
    return (best_rows(taking_part, windows, negatives, same_label=False).join(best, ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
