"""Hard negatives against brute force over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from percurso.llm import hard_negatives, queries
from tests.conftest import data_dir


def brute_force(rows):
    """rows: id -> (label, vector of integers); anchors are ids divisible by 100."""
    out = set()
    for anchor in (i for i in rows if i % 100 == 0):
        label, vector = rows[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in rows.items() if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and -30 * positive <= -100 * r[0] <= -90 * positive][:10]
            out |= {(anchor, i, n, other, -positive, -score) for n, (score, other, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_table_equals_brute_force(spark, sf):
    root, rows = data_dir(sf), {}
    for r in spark.read.parquet(f"{root}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
    got = {tuple(r) for r in queries.hard_negatives(spark, root).collect()}
    assert got == brute_force(rows) and got


def test_invented_vectors_with_ties_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 9)
    rng = random.Random(3)
    rows = {i * 20: (rng.randrange(3), [rng.randrange(-3, 9) for _ in range(rng.choice([0, 5, 12]))] if i % 4 else [5] * 12) for i in range(400)}
    df = spark.createDataFrame([(i, own, v, "x") for i, (own, v) in rows.items()], "id long, label int, vector array<int>, score string")
    df = df.union(spark.createDataFrame([(None, 1, [1], ""), (100, None, [1], ""), (300, 1, None, ""), (500, 1, [None], "")], df.schema))
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("id") % 100 == 0).collect()}
    assert got == brute_force(rows) and got
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("id") % 100 == 0).isEmpty()


def test_index_reaches_every_row_and_drops_hopeless_ones():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(3000, 64)) * np.geomspace(300, 1, 64))
    queries, index = vectors[:20], hard_negatives.ThresholdIndex(vectors)
    scores = queries @ vectors.T
    least = np.sort(scores, axis=1)[:, -10]
    rows, found = index.reach(queries, least)
    assert set(np.flatnonzero((scores >= least[:, None]).any(axis=0))) <= set(rows) and len(rows) < 1000
    assert (found == scores[:, rows]).all()
