"""Document quality by attention over passages, learned from labels of whole documents.

A poor document often has good passages, and a label doesn't say which ones are poor. So a text
is a bag of passages of 64 words. Each passage is encoded from its shape (kinds of characters in a
row, repetition), gated attention weighs the passages, and the weighted mean of their encodings
gives the score. All parts are learned together, from document labels alone.

Defined results: a null or blank text has one empty passage and gets a score like any other.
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

PASSAGE_WORDS = 64
SAMPLE = 6000
HIDDEN, GATE = 24, 12


def passages(text: str) -> np.ndarray:
    """One row of shape features for each passage of 64 words."""
    data = text_bytes.byte_array(text)
    words = text_bytes.word_hashes(text)
    if not len(words):
        return np.zeros((1, FEATURES), dtype=np.float32)
    return shape_features(data, words, text_bytes.word_spans(data), np.arange(0, len(words), PASSAGE_WORDS))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """``weights``: encoder (w, b), attention (v, u, a) and classifier (c, d)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of passages; ``begin`` has each bag's first row in ``x``."""
        p, bag = self.weights, np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(x))))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), sigmoid(h @ p["u"])
        raw = (t * g) @ p["a"]
        e = np.exp(raw - np.maximum.reduceat(raw, begin)[bag])
        attention = e / np.add.reduceat(e, begin)[bag]
        z = np.add.reduceat(h * attention[:, None], begin)
        return {"x": x, "h": h, "t": t, "g": g, "attention": attention, "z": z, "bag": bag,
                "score": sigmoid(z @ p["c"] + p["d"])}

    def gradient(self, f: dict[str, np.ndarray], begin: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p, bag, h, t, g = self.weights, f["bag"], f["h"], f["t"], f["g"]
        off = (f["score"] - y) / len(y)
        dz = (off[:, None] * p["c"])[bag]
        pull = (h * dz).sum(axis=1)
        raw = f["attention"] * (pull - np.add.reduceat(f["attention"] * pull, begin)[bag])
        dt = raw[:, None] * p["a"] * g * (1 - t * t)
        dg = raw[:, None] * p["a"] * t * g * (1 - g)
        dh = (f["attention"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        return {"w": f["x"].T @ dh, "b": dh.sum(axis=0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ raw,
                "c": f["z"].T @ off, "d": off.sum(keepdims=True)}


def fit(bags: list[np.ndarray], y: np.ndarray, *, epochs: int = 40, batch: int = 200, rate: float = 0.004,
        decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on whole bags."""
    rng = np.random.default_rng(7)
    rows = np.concatenate(bags)
    shape = {"w": (FEATURES, HIDDEN), "b": HIDDEN, "v": (HIDDEN, GATE), "u": (HIDDEN, GATE), "a": GATE, "c": HIDDEN, "d": 1}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3,
                           {k: rng.normal(0, 0.15, s) * (k not in "bd") for k, s in shape.items()})
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            begin = np.cumsum(sizes) - sizes
            slope = model.gradient(model.forward(np.concatenate([bags[i] for i in chosen]), begin), begin, y[chosen])
            step += 1
            for k, v in model.weights.items():
                d = slope[k] + decay * v
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.999 * second[k] + 0.001 * d * d
                v -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> AttentionModel:
    """Fit on at most ``sample`` of the labelled documents; their passages' features go to the driver."""
    labelled = labelled_sample(docs, labels, label, sample)
    rows = map_texts(labelled, lambda: lambda text: (passages(text).tobytes(),), "features binary")
    made = rows.join(labelled.select("doc_id", "label"), "doc_id").orderBy("doc_id").collect()
    bags = [np.frombuffer(r.features, dtype=np.float32).reshape(-1, FEATURES) for r in made]
    return fit(bags or [np.zeros((1, FEATURES), np.float32)], np.array([r.label for r in made] or [1.0]))


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: better) of every document."""
    def start() -> Callable[[str], tuple]:
        return lambda text: (float(model.forward(passages(text), np.zeros(1, dtype=int))["score"][0]),)

    return map_texts(docs, start, "score double", id_col, text_col)
