"""SimHash components against brute force over all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from percurso.llm import simhash
from tests.conftest import data_dir


def expected_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable from each id over pairs at most two bits apart, by union-find."""
    ids, values = list(prints), np.array([*prints.values()], dtype=np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[:n] ^ values[n]) <= 2):
            a, b = sorted((find(i), find(ids[m])))
            root[b] = a
    return {i: find(i) for i in ids}


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, print int")
    rows = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = {i: expected_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in rows.items()} == components(prints)


def test_odd_texts(spark):
    rng = random.Random(1)
    long = " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(70_000))
    check(spark, {1: None, 2: "", 3: " \n\t ", 4: "One", 5: "one", 6: "É two", 7: "é two", 8: long, 9: long + " end", 10: "a b c a b c"})
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_components_of_the_sample_corpus_equal_brute_force(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    check(spark, {r.doc_id: r.text for r in rows})


@pytest.mark.parametrize("even", [True, False])
def test_links_of_crowded_and_even_fingerprints(spark, even):
    """Invented fingerprints: spread evenly, or hundreds that share most bits and so crowd the keys."""
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(400 if even else 2)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64 if even else 12), rng.randrange(5))) for b in base for _ in range(4 if even else 600)}
    df = spark.createDataFrame([(simhash.signed(p),) for p in prints], "print long")
    together = simhash.connected_components(simhash.links(df), df.withColumnRenamed("print", "v")).collect()
    ids = {simhash.signed(p): p for p in sorted(prints, key=simhash.signed)}
    assert {r.v: r.label for r in together} == components(ids)


def test_more_fingerprints_get_longer_keys():
    groups = {m: simhash.group_bits(np.full((64, 64), 250.0) + np.diag([250.0] * 64), 1000, m) for m in range(1, 5)}
    best = {n: min((simhash.allocate(groups[m], np.full(64, 0.5), n), m) for m in groups) for n in (10 ** 5, 10 ** 9)}
    assert best[10 ** 5][1] == 3 and best[10 ** 9][1] == 2
    assert all(sum(thresholds) == 2 - m + 1 for (_, thresholds), m in best.values())
