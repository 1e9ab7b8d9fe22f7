"""Text quality by a vote of the nearest labelled documents.

A text becomes counts of hashed terms: its words, the shapes of its words (case,
digits and marks) and words that repeat the one before. TF-IDF weights and a
truncated singular value decomposition, both from a bounded sample of labelled
documents, turn the counts into latent-semantic vectors. The sample's vectors
are broadcast; every document is compared with all of them by exact cosine, in
blocks of one matrix product, and its nearest neighbours vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns for hashed words, for hashed shapes, and one for repeated words.
WORDS, SHAPES = 3072, 1023
COLUMNS = WORDS + SHAPES + 1
REMEMBERED = 400_000
BLOCK = 256
LETTERS, DIGITS, AGAIN = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"(.)\1+")


def shape(chunk: str) -> str:
    """``Word`` is ``A``, ``word`` is ``a``, ``WORD!!`` is ``U!`` and ``2024`` is ``0``."""
    runs = LETTERS.sub(lambda m: "U" if len(m[0]) > 1 and m[0].isupper() else "A" if m[0][0].isupper() else "a", chunk)
    return AGAIN.sub(r"\1", DIGITS.sub("0", runs))


class TermCounts:
    """Counts of a text's terms; chunks seen before cost one look-up."""

    def __init__(self):
        self.chunks: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        chunks = text.split()
        if len(self.chunks) > REMEMBERED:
            self.chunks = {}
        for chunk in set(chunks).difference(self.chunks):
            word = "".join(filter(str.isalpha, chunk)).lower()
            places = crc32(word.encode()) % WORDS, WORDS + crc32(shape(chunk).encode()) % SHAPES
            self.chunks[chunk] = np.array(places, dtype=np.uint16).tobytes()
        found = np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), dtype=np.uint16)
        counts = np.bincount(found, minlength=COLUMNS).astype(np.float32)
        words = found[::2]
        counts[-1] = np.count_nonzero(words[1:] == words[:-1])
        return counts


class Neighbours(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each column
    axes: np.ndarray  # columns x latent dimensions
    vectors: np.ndarray  # unit latent vectors of the labelled documents
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(weigh(counts, self.weights) @ self.axes)

    def vote(self, counts: np.ndarray, k: int) -> np.ndarray:
        """Similarity-weighted mean label of the ``k`` nearest labelled documents."""
        likeness = self.project(counts) @ self.vectors.T
        k = min(k, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 0) ** 4 + 1e-9
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled, in place, to length 1."""
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    return x


def weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length, from the square roots of term counts; in place."""
    np.sqrt(counts, out=counts)
    counts *= weights
    return unit(counts)


def fit_neighbours(sample: DataFrame, dimensions: int = 64, seed: int = 7) -> Neighbours:
    """Fit on a bounded sample with ``text`` and ``label`` (0 or 1). An empty
    sample counts as one neighbour of label 1."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = TermCounts()
        for batch in batches:
            counts = [count(x) for x in batch["text"]]
            places = [np.flatnonzero(x) for x in counts]
            yield pd.DataFrame({"label": batch["label"], "places": [p.astype(np.uint16).tobytes() for p in places],
                                "counts": [x[p].tobytes() for x, p in zip(counts, places)]})

    found = sample.mapInPandas(rows, "label int, places binary, counts binary").toPandas()
    if not len(found):
        return Neighbours(np.ones(COLUMNS, np.float32), np.zeros((COLUMNS, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1))
    x = np.zeros((len(found), COLUMNS), dtype=np.float32)
    for row, places, counts in zip(x, found["places"], found["counts"]):
        row[np.frombuffer(places, dtype=np.uint16)] = np.frombuffer(counts, dtype=np.float32)
    weights = np.log((1 + len(x)) / (1 + np.count_nonzero(x, axis=0))).astype(np.float32) + 1
    x = weigh(x, weights)
    # Singular vectors by subspace iteration.
    axes = np.random.default_rng(seed).normal(size=(COLUMNS, min(dimensions, len(x)))).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(x.T @ (x @ axes))
    return Neighbours(weights, axes, unit(x @ axes), found["label"].to_numpy(dtype=np.float64))


def neighbour_vote(spark: SparkSession, machine: Neighbours, k: int = 15) -> Callable[[Column], Column]:
    """A function of a text column: the weighted vote, from 0 to 1, of each text's
    ``k`` nearest labelled documents. Null and empty texts are equally far from all
    of them and get their mean label."""
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, count = shared.value, TermCounts()
        for batch in batches:
            scores = []
            for i in range(0, len(batch), BLOCK):
                counts = np.stack([count(x or "") for x in batch.iloc[i:i + BLOCK]])
                known = counts.any(1)
                scores.append(np.where(known, model.vote(counts, k), model.labels.mean()))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return score


def quality_scores(spark: SparkSession, docs: DataFrame, machine: Neighbours, k: int = 15, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every whole text, as ``neighbour_vote`` gives it.
    Repeated rows stay; other columns are not read."""
    return docs.select(F.col(id_col).alias("doc_id"), neighbour_vote(spark, machine, k)(F.coalesce(text_col, F.lit(""))).alias("score"))
