"""Toxic passages by maximum-scoring segments, and a score for the whole document.

1. **Terms.** Words are compared between toxic and other labelled documents by their log-odds
   under a Dirichlet prior drawn from all of them, which keeps rare words from standing out by
   chance. Words that lean to toxic documents beyond doubt get their log-odds as score, and so do
   beginnings of words, for inflected forms; every other word has the same small negative score.
2. **Passages.** One scan over a text finds every segment whose total can't be raised by growing or
   shrinking it. Long clean stretches count as one step.
3. **Calibration.** The best segment of a clean text of n words follows an extreme-value law, so a
   segment's total becomes the evidence that it isn't chance in a text that long.
   The evidence of all significant segments adds up, and a logistic curve turns it into a score.

Defined results: a text without words has no evidence and the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.llm.labelled import labelled_sample
from percurso.llm.map_texts import map_texts

SAMPLE = 20_000
CERTAINTY = 14.0
PRIOR = 0.01
BEGINNINGS = (4, 5, 6)
OTHER_WORD = -0.15
WORD = re.compile(r"[^\W\d_]+")


def top_segments(steps: Iterable[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of ``steps`` (start, end, score), in linear time.

    Each kept segment remembers the running total before it and at its end. A new positive step
    joins the nearest earlier segment that began lower, if that makes a better whole, and
    otherwise stands alone. It then remembers that earlier segment, so a later search skips
    all between the two, none of which began lower.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for start, end, gain in steps:
        before, total = total, total + gain
        if gain <= 0:
            continue
        low = before
        while True:
            at = len(kept) - 1
            while at >= 0 and kept[at][2] >= low:
                at = kept[at][4]
            if at < 0 or kept[at][3] >= total:
                break
            start, low = kept[at][0], kept[at][2]
            del kept[at:]
        kept.append((start, end, low, total, at))
    return [(start, end, high - low) for start, end, low, high, _ in kept]


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    decay: float
    slope: float = 1.0
    offset: float = -1.0

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Maximal segments of a text as (first word, word after the last, score)."""
        steps, at = [], 0
        gains = {word: self.gain(word) for word in set(words)}
        for i, gain in enumerate(map(gains.__getitem__, words)):
            if gain:
                if i > at:
                    steps.append((at, i, OTHER_WORD * (i - at)))
                steps.append((i, i + 1, gain))
                at = i + 1
        return top_segments(steps)

    def gain(self, word: str) -> float:
        """The score of a word, or of its longest known beginning; 0 for an unmarked word."""
        for known in (word, *(word[:n] for n in sorted(BEGINNINGS, reverse=True) if n < len(word))):
            if known in self.terms:
                return self.terms[known]
        return 0.0

    def evidence(self, text: str) -> float:
        """Total evidence of the segments that chance doesn't explain in a text of this length."""
        words = WORD.findall(text.lower())
        chance = np.log(max(1, len(words)))
        return float(sum(max(0.0, self.decay * total - chance) for _, _, total in self.segments(words)))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.offset))))


def learn_terms(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Scores of the terms that mark toxic documents, and their share of terms in other ones.

    A term is a word or the first 4, 5 or 6 letters of one, so inflected forms count together. A term
    counts once per document and equal texts count once, so copies don't vote.
    """
    beginnings = ", ".join(f"transform(words, w -> left(w, {n}))" for n in BEGINNINGS)
    found = labelled.dropDuplicates(["text"]).select("label", F.array_distinct(F.expr(
        r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("words"))
    counts = stored(found.select("label", F.explode(F.expr(f"array_distinct(concat(words, {beginnings}))")).alias("term"))
                    .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")),
                    "term-counts")
    sums = counts.agg(F.sum("toxic"), F.sum("other")).first()
    toxic, other = (float(n or 0) for n in sums)
    prior = PRIOR * (F.col("toxic") + F.col("other"))
    a, b, every = F.col("toxic") + prior, F.col("other") + prior, PRIOR * (toxic + other)
    odds = F.log(a / (toxic + every - a)) - F.log(b / (other + every - b))
    # log-likelihood that the term leans to toxic documents, over that of the overall shares
    both, share = F.col("toxic") + F.col("other"), toxic / max(1.0, toxic + other)
    gain = (F.col("toxic") * F.log(F.greatest("toxic", F.lit(1)) / (both * share))
            + F.col("other") * F.log(F.greatest("other", F.lit(1)) / (both * (1 - share))))
    marked = (counts.withColumn("odds", odds).filter("odds > 0").withColumn("certainty", gain)
              .filter(F.col("certainty") >= CERTAINTY)
              .collect()) if toxic and other else []  # few: each must stand out in a bounded sample
    return {r.term: r.odds for r in marked}, {
        r.term: (r.other + PRIOR * (r.toxic + r.other)) / (other + every) for r in marked}


def decay_rate(scores: dict[str, float], shares: dict[str, float]) -> float:
    """The positive root of E[exp(rate * score)] = 1 over the words of clean text."""
    value, share = np.array([*scores.values()]), np.array([shares[w] for w in scores])
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (1 - share.sum()) * np.exp(middle * OTHER_WORD) + (share * np.exp(np.minimum(middle * value, 500))).sum()
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn terms and calibration from at most ``sample`` of the labelled documents."""
    labelled = labelled_sample(docs, labels, label, sample)
    terms, shares = learn_terms(labelled)
    model = ToxicityModel(terms, decay_rate(terms, shares) if terms else 1.0)
    rows = map_texts(labelled.withColumn("label_text", F.concat_ws(" ", F.col("label"), F.col("text"))),
                     lambda: lambda text: (int(text[0]), model.evidence(text[2:])), "label int, evidence double",
                     text_col="label_text").select("label", "evidence").collect()
    y = np.array([r.label for r in rows] or [0.0], dtype=float)
    x = np.column_stack([np.log1p([r.evidence for r in rows] or [0.0]), np.ones(len(y))])
    w = np.array([model.slope, model.offset])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (y - p) - 0.01 * w)
    model.slope, model.offset = map(float, w)
    return model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1, higher: more toxic) and ``evidence`` of every document."""
    def start() -> Callable[[str], tuple]:
        def run(text: str) -> tuple:
            evidence = model.evidence(text)
            return model.score(evidence), evidence

        return run

    return map_texts(docs, start, "score double, evidence double", id_col, text_col)
