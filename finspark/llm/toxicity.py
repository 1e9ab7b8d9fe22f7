"""Toxicity scores from a factorization machine over hashed terms.

Terms are the lower-case words of a document and their first letters, hashed into
a fixed number of columns. The machine has a weight for every column and a short
vector for every column, whose inner products weigh pairs of terms; so words that
are harmless apart can count together. No term is left out for having no effect
of its own. The machine is fitted on a bounded sample of labelled documents and
then scores every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of word starts that are terms too, so that inflected forms share one.
STARTS = (4, 5, 6)
#: Columns that terms are hashed into. Every text also has column 0.
COLUMNS = 1 << 18
REMEMBERED = 400_000
#: Squared slopes that every parameter starts with, so that first steps stay small
#: where slopes are.
START = 1e-6


def hashed_terms(chunk: str) -> set[int]:
    """Columns of a piece of text without white space."""
    terms = set()
    for word in LETTERS.findall(chunk.lower()):
        terms.add(word)
        terms.update(f"{word[:n]}*" for n in STARTS if len(word) > n - 1)
    return {1 + crc32(term.encode()) % (COLUMNS - 1) for term in terms}


class Texts(NamedTuple):
    """Columns of several texts behind one another, and where each text starts."""
    columns: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, parts: list[np.ndarray]) -> Texts:
        return cls(np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])]))


class FactorizationMachine(NamedTuple):
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of texts, and the sum of each one's vectors."""
        vectors = self.factors.take(texts.columns, axis=0)
        alone = self.weights[texts.columns] - np.einsum("ij,ij->i", vectors, vectors) / 2
        sums = np.add.reduceat(vectors, texts.starts)
        return np.add.reduceat(alone, texts.starts) + (sums ** 2).sum(1) / 2, sums


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def descend(texts: list[np.ndarray], y: np.ndarray, columns: int, epochs: int, penalty: float, rank: int = 4,
            rate: float = 0.05, seed: int = 7) -> FactorizationMachine:
    """Logistic loss and ``penalty`` times all sizes, by steps scaled to each
    parameter's past slopes, over batches of 256 texts."""
    rng = np.random.default_rng(seed)
    prior = (y.sum() + 1) / (len(y) + 2)
    machine = FactorizationMachine(np.zeros(columns), rng.normal(0, 0.02, (columns, rank)))
    machine.weights[0], machine.factors[0] = np.log(prior / (1 - prior)), 0
    past = [np.full(x.shape, START) for x in machine]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // 256)):
            part = Texts.of([texts[i] for i in rows])
            margin, sums = machine.margin(part)
            error = (chance(margin) - y[rows]) / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff([*part.starts, len(part.columns)]))
            slopes = np.stack([np.bincount(part.columns, weights=x[row], minlength=columns)
                               for x in (error, *(error[:, None] * sums).T)], axis=1)
            slopes[:, 1:] -= slopes[:, :1] * machine.factors
            met = np.bincount(part.columns, minlength=columns) > 0
            for at, slope, seen in zip(machine, (slopes[:, 0], slopes[:, 1:]), past):
                seen[met] += slope[met] ** 2
                step = rate / np.sqrt(seen[met])
                moved = at[met] - step * slope[met]
                at[met] = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
    return machine


def narrowed(texts: list[np.ndarray], kept: np.ndarray) -> list[np.ndarray]:
    """The texts' columns that are ``kept``, numbered anew; column 0 always is."""
    place = np.where(kept, np.cumsum(kept) - 1, -1)
    return [x[x >= 0] for x in (place[x] for x in texts)]


def fit(texts: list[np.ndarray], y: np.ndarray, least: int, sparse: float = 2e-3, penalty: float = 1e-3,
        epochs: tuple[int, int] = (10, 20)) -> FactorizationMachine:
    """Fit twice: a high penalty leaves the columns that count, alone or in pairs, and
    a low one then gives these their full weight. Columns of fewer than ``least``
    texts are passed over."""
    kept = np.bincount(np.concatenate(texts), minlength=COLUMNS) >= least
    kept[0] = True
    known = np.flatnonzero(kept)
    texts = narrowed(texts, kept)
    first = descend(texts, y, len(known), epochs[0], sparse)
    telling = (first.weights != 0) | (np.abs(first.factors).max(1) > 0.1)
    telling[0] = True
    second = descend(narrowed(texts, telling), y, telling.sum(), epochs[1], penalty)
    machine = FactorizationMachine(np.zeros(COLUMNS), np.zeros((COLUMNS, second.factors.shape[1])))
    for whole, part in zip(machine, second):
        whole[known[telling]] = part
    return machine


class TermColumns:
    """Columns that a text sets, of those in ``used``; chunks seen before cost one look-up."""

    def __init__(self, used: np.ndarray):
        self.used, self.chunks = used, {}

    def __call__(self, text: str) -> np.ndarray:
        chunks = text.split()
        if len(self.chunks) > REMEMBERED:
            self.chunks = {}
        for chunk in set(chunks).difference(self.chunks):
            self.chunks[chunk] = np.array([x for x in hashed_terms(chunk) if self.used[x]], dtype=np.int32).tobytes()
        return np.unique(np.frombuffer(bytes(4) + b"".join(map(self.chunks.__getitem__, set(chunks))), dtype=np.int32))


def fit_toxicity(sample: DataFrame, least: int = 5) -> FactorizationMachine:
    """Fit on a bounded sample with ``text`` and ``label`` (0 or 1), on the terms that
    ``least`` of its texts have. Without both classes in it, the machine gives every
    text the same score."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = TermColumns(np.ones(COLUMNS, dtype=bool))
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "columns": [find(x).tobytes() for x in batch["text"]]})

    found = sample.mapInPandas(rows, "label int, columns binary").toPandas()
    labels = found["label"].to_numpy(dtype=np.float64)
    if len(set(labels)) < 2:
        return FactorizationMachine(np.zeros(COLUMNS), np.zeros((COLUMNS, 1)))
    return fit([np.frombuffer(x, dtype=np.int32) for x in found["columns"]], labels, least)


def toxicity_scores(spark: SparkSession, docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 of every whole text. Null and empty texts get the
    score of a text without known terms; repeated rows stay."""
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        find = TermColumns((model.weights != 0) | model.factors.any(axis=1))
        for batch in batches:
            scores = [np.zeros(0)]
            for i in range(0, len(batch), 256):
                texts = Texts.of([find(text or "") for text in batch.iloc[i:i + 256]])
                scores.append(chance(model.margin(texts)[0]))
            yield pd.Series(np.concatenate(scores))

    return docs.select(F.col(id_col).alias("doc_id"), score(F.coalesce(text_col, F.lit(""))).alias("score"))
