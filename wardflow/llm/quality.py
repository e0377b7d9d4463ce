"""A quality classifier: a small convolutional network over bytes, in numpy.

A text's UTF-8 bytes become learned vectors, and learned filters eight bytes wide
run over all of it in steps of four.  Chunks of 512 bytes, each half covered by
the next, keep every filter's largest answer; their mean over the whole text goes
into one logistic unit.  The network is fitted on the driver, on a sample of
labelled rows whose size is a parameter, and scores every text in the workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import in_portions

STEP, HALF = 4, 256  # bytes between windows, and half a chunk
WINDOWS = HALF // STEP


def padded_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each padded with zeros to whole half chunks; and the half chunks of each."""
    halves = np.array([len(text) // HALF + 1 for text in texts])
    return np.frombuffer(b"".join(text.ljust(int(n) * HALF, b"\0") for text, n in zip(texts, halves)), np.uint8), halves


class ByteNet:
    """The network's weights, its answers, and one step of learning."""

    def __init__(self, filters: int = 24, width: int = 4, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, width)), "filters": rng.normal(0, (2 * STEP * width) ** -0.5, (2 * STEP * width, filters)),
            "bias": np.zeros(filters), "out": rng.normal(0, filters**-0.5, filters), "base": np.zeros(1),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}
        self.moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in self.weights.items()}
        self.steps = 0

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Every filter's answer at every window, as (half chunks, windows, filters)."""
        w = self.weights
        inputs = w["bytes"][data].reshape(len(data) // STEP, -1)
        half = inputs.shape[1]
        out = inputs @ w["filters"][:half]
        out[:-1] += (inputs @ w["filters"][half:])[1:]
        return out.reshape(-1, WINDOWS, out.shape[1])

    def pooled(self, best: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunks' features, and for each chunk its first half chunk and its text."""
        text = np.repeat(np.arange(len(halves)), halves)
        last = np.append(text[1:] != text[:-1], True)
        first = np.flatnonzero(~last | (halves[text] == 1))  # a text of one half chunk has one short chunk
        second = np.where(last[first], first, first + 1)
        return np.maximum(best[first], best[second]), first, text[first]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability of being good."""
        data, halves = padded_bytes(texts)
        features, _, text = self.pooled(self.answers(data).max(1), halves)
        starts = np.searchsorted(text, np.arange(len(texts)))
        mean = np.add.reduceat(np.maximum(features + self.weights["bias"], 0), starts) / np.bincount(text)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.weights["out"] + self.weights["base"]).astype(float)))

    def learn(self, texts: list[bytes], labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the log loss of some texts."""
        w = self.weights
        data, halves = padded_bytes(texts)
        answers = self.answers(data)
        best, where = answers.max(1), answers.argmax(1) + np.arange(len(answers))[:, None] * WINDOWS
        features, first, text = self.pooled(best, halves)
        active = np.maximum(features + w["bias"], 0)
        share = 1 / np.bincount(text)[text]
        mean = np.zeros((len(texts), len(w["bias"])))
        np.add.at(mean, text, active * share[:, None])
        wrong = (1 / (1 + np.exp(-(mean @ w["out"] + w["base"]))) - labels) / len(texts)
        back = (wrong[text] * share)[:, None] * w["out"] * (active > 0)  # at every chunk's largest answers
        second = np.minimum(first + 1, len(best) - 1)
        window = np.where(best[first] == features, where[first], where[second])
        places = np.minimum(window[..., None] * STEP + np.arange(2 * STEP), len(data) - 1)
        inputs = w["bytes"][data[places]].reshape(*window.shape, -1)
        to_inputs = (back[..., None] * w["filters"].T).reshape(*places.shape, -1)
        to_bytes = np.stack([np.bincount(data[places].ravel(), to_inputs[..., i].ravel(), 256) for i in range(to_inputs.shape[-1])], 1)
        self.steps += 1
        for name, slope in {"bytes": to_bytes, "filters": np.einsum("cf,cfi->if", back, inputs), "bias": back.sum(0), "out": wrong @ mean, "base": wrong.sum(keepdims=True)}.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (slope - first_moment)
            second_moment += 0.01 * (slope**2 - second_moment)
            w[name] -= rate * (first_moment / (1 - 0.9**self.steps)) / (np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-8)


def fit(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 64, most_bytes: int = 2048, seed: int = 2) -> ByteNet:
    """A network fitted to texts labelled 1 (good) or 0.

    Each pass takes another stretch of at most ``most_bytes`` from a long text.
    Without both labels the network stays as it began but for its base rate.
    """
    net, rng = ByteNet(), np.random.default_rng(seed)
    data, good = [text.encode("utf-8", "replace") for text in texts], np.array(labels, float)
    if len(set(labels)) < 2:
        net.weights["out"][:] = 0
        net.weights["base"][:] = 4 * (good.mean() - 0.5) if len(good) else 0
        return net
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for start in range(0, len(order), batch):
            some = order[start : start + batch]
            cut = [int(rng.integers(0, max(1, len(data[i]) - most_bytes + 1))) for i in some]
            net.learn([data[i][at : at + most_bytes] for i, at in zip(some, cut)], good[some], 0.01 * 0.8**epoch)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 4000) -> ByteNet:
    """Fit on at most ``sample_rows`` of the ``labels`` (doc_id and ``label_col``, 0 or 1).

    The sample is chosen by a hash of doc_id, so it is the same in every run.
    Null ids and labels and documents without text are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).distinct()
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows))  # bounded by the limit
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").isNotNull())
    rows = sorted(texts.join(sample, "doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows).toLocalIterator(), key=lambda row: (row.doc_id, row.text))
    return fit([row.text for row in rows], [row.label for row in rows])


def quality_score(text: Column, net: ByteNet) -> Column:
    """The probability that each whole text is good; a null text counts as empty."""
    weights = net.weights

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ByteNet()
        model.weights = weights
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([value for portion in in_portions(texts, 1 << 19) for value in model.score([(text or "").encode("utf-8", "replace") for text in texts[portion]])], dtype="float64")

    return score(text)
