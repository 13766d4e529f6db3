"""Keep documents whose lines are mostly content, by fixed limits and a line labeller.

Exact word and line counts reject texts that are short or repeat themselves. For the rest, a
linear-chain conditional random field labels every line as content or boilerplate: each line has
its look (kinds of characters, repetition), and neighbouring lines tend to be of one kind. Viterbi
decoding finds the best labels of all lines together, and the share of words in content
lines decides. The field is learned from document labels: lines of good documents count as content,
those of poor ones as boilerplate; ordinary lines in poor documents are outvoted.

Defined results: a null, empty or blank text has no words and is not kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from percurso.llm import text_bytes
from percurso.llm.labelled import labelled_sample
from percurso.llm.map_texts import map_texts
from percurso.llm.shapes import FEATURES, shape_features

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
CONTENT_SHARE = 0.5
SAMPLE = 1500
CHAIN = 16
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur at least twice in the text, the first one included."""
    if len(words) <= window:
        return 0
    _, which, count = np.unique(text_bytes.run_hashes(words, window), return_inverse=True, return_counts=True)
    begin = np.flatnonzero(count[which] > 1)
    edges = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def line_features(text: str, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shape features of the lines that have words, and their numbers of words."""
    data = text_bytes.byte_array(text)
    spans = text_bytes.word_spans(data)
    line = np.cumsum(data == ord("\n"))[spans[0]]
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    return shape_features(data, words, spans, begin), np.diff(np.append(begin, len(words)))


@dataclass
class LineLabeller:
    """A linear-chain field over two labels, 0 boilerplate and 1 content."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    bias: float
    step: np.ndarray

    def content_scores(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weight + self.bias

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines together (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.step.tolist()
        best0, best1, back = 0.0, 0.0, []
        for gain in self.content_scores(features).tolist():
            from1_0, from1_1 = best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1
            back.append((from1_0, from1_1))
            best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + gain
        out, now = np.empty(len(back), dtype=int), int(best1 >= best0)
        for i in range(len(back) - 1, -1, -1):
            out[i] = now
            now = int(back[i][now])
        return out


def fit(chains: list[np.ndarray], labels: np.ndarray, *, steps: int = 120, rate: float = 0.05) -> LineLabeller:
    """Maximum likelihood by Adam; every line of a chain carries the chain's label.

    The chains are padded to one length, so forward and backward sums run over all of them at once.
    """
    rows = np.concatenate(chains)
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-2
    sizes = np.array([len(c) for c in chains])
    longest, n = sizes.max(), len(chains)
    real = np.arange(longest) < sizes[:, None]
    x = np.zeros((n, longest, FEATURES), dtype=np.float32)
    x[real] = (rows - mean) / scale
    share = labels.mean()
    vote = np.where(labels > 0, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    p = np.zeros(FEATURES + 5)
    first, second = np.zeros_like(p), np.zeros_like(p)
    for at in range(1, steps + 1):
        step = p[FEATURES + 1:].reshape(2, 2)
        gain = np.stack([np.zeros((n, longest)), x @ p[:FEATURES] + p[FEATURES]], axis=2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = gain[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + gain[:, t]
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(step + (gain[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], on, 0)
        whole = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        off = np.where(real, (labels[:, None] - np.exp(ahead[..., 1] + behind[..., 1] - whole[:, None])) * vote[:, None], 0)
        pairs = np.exp(ahead[:, :-1, :, None] + step + (gain[:, 1:] + behind[:, 1:])[:, :, None] - whole[:, None, None, None])
        seen = np.zeros((n, 2, 2))
        seen[np.arange(n), labels.astype(int), labels.astype(int)] = 1
        moves = ((seen[:, None] - pairs) * (real[:, 1:] * vote[:, None])[..., None, None]).sum(axis=(0, 1))
        slope = np.concatenate([np.tensordot(off, x, 2), [off.sum()], moves.ravel()]) / real.sum() - 1e-3 * p
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        p += rate * first / (1 - 0.9 ** at) / (np.sqrt(second / (1 - 0.999 ** at)) + 1e-8)
    return LineLabeller(mean, scale, p[:FEATURES], float(p[FEATURES]), p[FEATURES + 1:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> LineLabeller:
    """Fit on all lines of at most ``sample`` labelled documents, in chains of at most ``CHAIN`` lines."""
    labelled = labelled_sample(docs, labels, label, sample)

    def features(text: str) -> tuple:
        words = text_bytes.word_hashes(text)
        return (line_features(text, words)[0].tobytes() if len(words) else b"",)

    rows = map_texts(labelled, lambda: features, "features binary")
    made = rows.join(labelled.select("doc_id", "label"), "doc_id").orderBy("doc_id").collect()
    made = [(np.frombuffer(r.features, dtype=np.float32).reshape(-1, FEATURES), r.label) for r in made if r.features]
    made = [(lines[i:i + CHAIN], label) for lines, label in made for i in range(0, len(lines), CHAIN)]
    chains, marks = zip(*made) if made else ([np.zeros((1, FEATURES), np.float32)], [1])
    return fit(list(chains), np.array(marks, dtype=float))


def judge(docs: DataFrame, labeller: LineLabeller, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and the verdict for every document: see the columns' names and the module's text."""
    def run(text: str) -> tuple:
        data = text_bytes.byte_array(text)
        words = text_bytes.word_hashes(text)
        n, repeated = len(words), repeated_words(words)
        characters = int(((data & 0xC0 != 0x80) & ~text_bytes.IS_BLANK[data]).sum())
        failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
        share = 0.0
        if n:
            features, sizes = line_features(text, words)
            share = float((labeller.labels(features) * sizes).sum() / n)
        return (n, characters, int(IS_SYMBOL[data].sum()), repeated_lines(text), repeated, failed,
                not failed and share >= CONTENT_SHARE, share)

    def start() -> Callable[[str], tuple]:
        return run

    return map_texts(docs, start, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, content_share double", id_col, text_col)
