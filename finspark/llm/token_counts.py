"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and the distinct pre-tokens of a batch are held
together as one ragged NumPy array of symbols. Each round finds the pair of
lowest merge rank in every pre-token and merges all its occurrences in all
pre-tokens at once, until nothing merges; the surviving symbols are the tokens.
Counts of frequent words are remembered between batches up to a fixed number of
entries, which bounds a worker's memory and never changes a result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Where a space is not simply the start of the next word.
SPACE_RUN = regex.compile(r"\p{White_Space}\p{White_Space}")
NO_RANK = np.iinfo(np.int32).max


def byte_alphabet() -> dict[int, str]:
    """Printable stand-in of every byte: itself where Latin-1 prints it, else 256 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairMerger:
    """Merge ranks of one vocabulary file, applied to many pre-tokens at a time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.size = max(vocab.values()) + 1
        alphabet = byte_alphabet()
        word_end = spec["model"].get("end_of_word_suffix") or ""
        self.of_byte = np.array([vocab[alphabet[b]] for b in range(256)], dtype=np.int64)
        self.of_last = np.array([vocab[alphabet[b] + word_end] for b in range(256)], dtype=np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1), np.append(order, NO_RANK).astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.searchsorted(self.keys[:-1], key)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, pre_tokens: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens of non-empty pre-tokens, in groups that finish together: their
        places in the list, the number of tokens of each, and all their ids."""
        lengths = np.array([len(p) for p in pre_tokens], dtype=np.int64)
        places, ends = np.arange(len(lengths)), np.cumsum(lengths)
        data = np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)
        symbols = self.of_byte[data]
        symbols[ends - 1] = self.of_last[data[ends - 1]]
        ranks = np.full(len(symbols), NO_RANK, dtype=np.int32)  # of the pair that starts here
        ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
        ranks[ends - 1] = NO_RANK
        while len(places):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            live = lowest < NO_RANK
            if not live.all():  # finished pre-tokens leave the arrays
                inside = np.repeat(live, lengths)
                yield places[~live], lengths[~live], symbols[~inside]
                symbols, ranks = symbols[inside], ranks[inside]
                places, lengths, lowest = places[live], lengths[live], lowest[live]
                if not len(places):
                    return
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run such as "aaaa" every other pair merges, from the left.
            step = np.arange(len(at))
            head = np.r_[True, np.diff(at) > 1]
            at = at[(step - np.maximum.accumulate(np.where(head, step, 0))) % 2 == 0]
            owner = np.searchsorted(np.cumsum(lengths), at, side="right")
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            lengths = lengths - np.bincount(owner, minlength=len(lengths))
            symbols, ranks = symbols[keep], ranks[keep]
            at = at - np.arange(len(at))  # the merged symbols after the cut
            ends = np.cumsum(lengths)[owner]
            ranks[at] = NO_RANK
            inner = at[at + 1 < ends]
            ranks[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
            before = at[at > ends - lengths[owner]] - 1
            ranks[before] = self.pair_ranks(symbols[before], symbols[before + 1])

    def counts(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        found = np.zeros(len(pre_tokens), dtype=np.int64)
        for places, lengths, _ in self.merge(pre_tokens):
            found[places] = lengths
        return found


class TokenCounter:
    """Counts tokens of whole texts; words seen before cost one look-up."""

    def __init__(self, path: str, remembered: int = 400_000):
        self.merger, self.remembered = PairMerger(path), remembered
        self.special = regex.compile("|".join(map(regex.escape, self.merger.specials))) if self.merger.specials else None
        self.words: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Add the counts of new words, each with the space before it."""
        plain = [w for w in words if w[1:].isalpha() and w[0] == " "]
        ended = [w for w in words if w[-1] in ".," and w[1:-1].isalpha() and w[0] == " "]  # the mark is a token
        cut = {w: PRE_TOKEN.findall(w) for w in words.difference(plain, ended)}
        distinct = list({*plain, *(w[:-1] for w in ended), *(p for parts in cut.values() for p in parts)})
        if distinct:
            count = dict(zip(distinct, self.merger.counts([p.encode() for p in distinct]).tolist()))
            self.words.update((w, count[w]) for w in plain)
            self.words.update((w, count[w[:-1]] + 1) for w in ended)
            self.words.update((w, sum(count[p] for p in parts)) for w, parts in cut.items())

    def pieces(self, text: str) -> list[str]:
        """Parts of a text whose tokens are independent of each other: words with
        the space before them, or the whole text where white space runs together."""
        if SPACE_RUN.search(text):
            return PRE_TOKEN.findall(text)
        head, *rest = text.split(" ")
        return ([head] if head else []) + [" " + w for w in rest]

    def count(self, texts: list[str]) -> list[int]:
        parts, extra = [], []
        for text in texts:
            plain = self.special.split(text) if self.special else [text]
            extra.append(len(plain) - 1)
            parts.append([p for x in plain for p in self.pieces(x)])
        if len(self.words) > self.remembered:
            self.words = {}
        self.learn({p for x in parts for p in x}.difference(self.words))
        return [sum(map(self.words.__getitem__, x)) + n for x, n in zip(parts, extra)]


_COUNTERS: dict[str, TokenCounter] = {}


def token_count(text: str | Column, vocabulary: str) -> Column:
    """Tokens of each text under the byte-level BPE file ``vocabulary``, a path
    that every executor can open. A null text has none. Special strings inside
    a text count as one token each; none are added around it."""

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _COUNTERS.get(vocabulary) or _COUNTERS.setdefault(vocabulary, TokenCounter(vocabulary))
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([n for i in range(0, len(texts), 500) for n in counter.count(texts[i:i + 500])], dtype="int64")

    return counts(text)


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and exact tokens of every document, and whether it has more
    than ``limit`` tokens. Null and empty texts have 0 of both; repeated rows
    stay; other columns are not read. ``vocabulary`` defaults to
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), token_count("text", path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
