"""Language of whole texts from a bidirectional recurrent network over bytes.

A text's UTF-8 bytes are read in windows, in both directions, by gated recurrent
units, and every position gets a probability for each language. A document's
probabilities are the mean over the positions of its letters. The network is
small, written in NumPy and trained by backpropagation through time on windows
from a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 64
#: Windows that go through the network together.
BLOCK = 1024
UNKNOWN = "und"
IS_LETTER_BYTE = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Network(NamedTuple):
    """The first axis of ``inputs`` and ``recurrent`` is the direction. Their last
    holds the update gate, the reset gate and the candidate state."""
    inputs: np.ndarray  # 2 x 256 x 3 units
    recurrent: np.ndarray  # 2 x units x 3 units
    output: np.ndarray  # 2 x units x languages
    bias: np.ndarray  # languages
    languages: tuple[str, ...]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def states(net: Network, windows: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States before the first and after each byte: steps + 1, 2, windows, units.
    Step ``t`` of the second direction is the byte ``t`` from the end. ``kept``
    gets what training needs of each step."""
    units, steps = net.recurrent.shape[1], windows.shape[1]
    h = np.zeros((steps + 1, 2, len(windows), units), dtype=np.float32)
    both = np.stack([windows.T, windows.T[::-1]], axis=1)
    for t in range(steps):
        x = np.stack([net.inputs[0][both[t, 0]], net.inputs[1][both[t, 1]]])
        a = h[t] @ net.recurrent
        gates = sigmoid(x[..., :2 * units] + a[..., :2 * units])
        update, reset = gates[..., :units], gates[..., units:]
        new = np.tanh(x[..., 2 * units:] + reset * a[..., 2 * units:])
        h[t + 1] = new + update * (h[t] - new)
        if kept is not None:
            kept.append((update, reset, new, a[..., 2 * units:]))
    return h


def position_probabilities(net: Network, h: np.ndarray) -> np.ndarray:
    """Steps x windows x languages."""
    scores = h[1:, 0] @ net.output[0] + h[:0:-1, 1] @ net.output[1] + net.bias
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def slopes(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss over the letters of all windows."""
    kept: list = []
    h = states(net, windows, kept)
    wrong = position_probabilities(net, h)
    wrong[:, np.arange(len(labels)), labels] -= 1
    letters = IS_LETTER_BYTE[windows.T]
    wrong *= letters[..., None] / max(1, letters.sum())
    back = wrong[::-1]
    to_output = np.stack([np.einsum("tbh,tbl->hl", h[1:, 0], wrong), np.einsum("tbh,tbl->hl", h[1:, 1], back)])
    to_state = np.stack([wrong @ net.output[0].T, back @ net.output[1].T], axis=1)
    to_recurrent, later = np.zeros_like(net.recurrent), np.zeros_like(h[0])
    to_inputs = np.empty((len(kept), *later.shape[:2], net.inputs.shape[2]), dtype=np.float32)
    turned = net.recurrent.transpose(0, 2, 1)
    for t in range(len(kept) - 1, -1, -1):
        update, reset, new, candidate = kept[t]
        now = to_state[t] + later
        to_new = now * (1 - update) * (1 - new * new)
        to_update = now * (h[t] - new) * update * (1 - update)
        to_reset = to_new * candidate * reset * (1 - reset)
        through = np.concatenate([to_update, to_reset, to_new * reset], axis=-1)
        to_inputs[t] = np.concatenate([to_update, to_reset, to_new], axis=-1)
        to_recurrent += h[t].transpose(0, 2, 1) @ through
        later = now * update + through @ turned
    by_byte = []
    for way, order in enumerate((windows.T, windows.T[::-1])):
        one_hot = np.zeros((order.size, 256), dtype=np.float32)
        one_hot[np.arange(order.size), order.ravel()] = 1
        by_byte.append(one_hot.T @ to_inputs[:, way].reshape(order.size, -1))
    return [np.stack(by_byte), to_recurrent, to_output, wrong.sum((0, 1))]


def train(windows: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], units: int = 8, updates: int = 700,
          batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Adam with a falling rate; each window has the label of its document."""
    rng = np.random.default_rng(seed)
    shapes = (2, 256, 3 * units), (2, units, 3 * units), (2, units, len(languages)), (len(languages),)
    at = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    mean, square = [np.zeros_like(a) for a in at], [np.zeros_like(a) for a in at]
    for step in range(1, updates + 1):
        rows = rng.integers(0, len(windows), batch)
        now = rate * (1 - step / (updates + 1))
        for a, g, m, s in zip(at, slopes(Network(*at, languages), windows[rows], labels[rows]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return Network(*at, languages)


def windows_of(data: bytes) -> np.ndarray:
    """All bytes in rows of WINDOW, filled up with spaces."""
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW), dtype=np.uint8).reshape(-1, WINDOW)


def fit_language(sample: DataFrame, windows_each: int = 8) -> Network:
    """Train on a bounded sample with ``text`` and ``label`` (the language), on up
    to ``windows_each`` evenly spaced windows of each text. An empty sample gives
    a network that knows no language."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, w.tobytes()) for label, text in zip(batch["label"], batch["text"]) if has_letter(text)
                    for w in (lambda x: x[np.unique(np.linspace(0, len(x) - 1, windows_each).astype(int))])(windows_of(text.encode()))]
            yield pd.DataFrame(rows, columns=["label", "bytes"])

    found = sample.select("text", "label").mapInPandas(cut, "label string, bytes binary").toPandas()
    languages = tuple(sorted(found["label"].unique()))
    if not languages:
        return Network(*(np.zeros(0, np.float32),) * 4, languages)
    found = found.sort_values(["label", "bytes"])
    windows = np.frombuffer(b"".join(found["bytes"]), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, found["label"]), languages)


def document_probabilities(net: Network, texts: list[str]) -> np.ndarray:
    """Mean probability of each language over the letters of each text."""
    parts = [windows_of(x.encode()) for x in texts]
    windows, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    totals = np.zeros((len(texts), len(net.languages)))
    for i in range(0, len(windows), BLOCK):
        block = windows[i:i + BLOCK]
        found = position_probabilities(net, states(net, block))
        np.add.at(totals, owner[i:i + BLOCK], np.einsum("tbl,tb->bl", found, IS_LETTER_BYTE[block.T].astype(np.float32)))
    return totals / np.maximum(totals.sum(1, keepdims=True), 1e-12)


def predict_language(spark: SparkSession, docs: DataFrame, net: Network, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every whole text. A null text,
    one without letters, and any text under a network that knows no language is
    ``und`` with score 0. Repeated rows stay; other columns are not read."""
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = [x if x and has_letter(x) else "" for x in batch]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for i in range(0, len(texts) if model.languages else 0, 128):
                found = document_probabilities(model, texts[i:i + 128])
                known = np.array([bool(x) for x in texts[i:i + 128]])
                best[i:i + 128] = np.where(known, found.argmax(1), len(names) - 1)
                score[i:i + 128] = np.where(known, found.max(1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return docs.select(F.col(id_col).alias("doc_id"), predict(text_col).alias("found")).select("doc_id", "found.*")
