"""Collocations against brute force over all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from percurso.llm import collocations, queries
from tests.conftest import data_dir


def brute_force(rows, top=2000, least=10):
    """rows: (lang, text). Returns (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    longest[q] = max(longest[q], a)
        ranked = []
        for p, a in candidates.items():
            if not (longest[p] and 100 * longest[p] >= 50 * a):
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, n, p.decode(), -a, l, r, totals[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_corpus_equals_brute_force(spark, sf):
    rows = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("lang", "text").collect()
    assert {tuple(r) for r in queries.common_phrases(spark, data_dir(sf)).collect()} == brute_force(rows)


@pytest.mark.parametrize("top", [3, 40])
def test_growth_settles_every_place_and_tie(spark, monkeypatch, top):
    """Invented texts with many ties; small chunks, so that tasks hand over counts often."""
    for name, value in (("AT_ONCE", 50), ("CHUNK", 30)):
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(top)
    words = [a + b for a in "aeiou" for b in ("b", "É", "D", "x\\")]
    rows = [(rng.choice(["a", "b", None]), "".join(rng.choice(words[:1 + rng.randrange(20)]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " . "])
                                                  for _ in range(200))) for _ in range(60)]
    rows += [("a", None), (None, ""), ("c", "once upon a time"), ("c", " ,. ")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert {tuple(r) for r in collocations.collocations(df, top=top).collect()} == brute_force(rows, top)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
