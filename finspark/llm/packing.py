"""Packing of tokenised documents into training sequences of several context sizes.

Every document goes to the shortest context that holds it whole; one longer than
the longest context is cut into full contexts and a rest. Each context size is
packed on its own, the longest first. The gap that a document leaves in its
window takes the largest document of any shorter size that still fits, again and
again, and the last few tokens of the gap take the head of one more document, so
windows are full. The windows of one size are then dealt into step groups of
equal token count and nearly equal attention cost.

Each task packs its own documents in pools of bounded size, so nothing is
shuffled. What is left at the end of a task is cut at powers of two, which
needs no padding either.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.llm.token_counts import PairMerger

ID_BYTES = 4
#: Start of special strings, and characters that only some libraries take for white space.
UNSAFE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
                "context int, step_group bigint, token_ids binary")


class WordTokenizer:
    """Token ids, as little-endian 32-bit integers, under a vocabulary that drops
    white space. Words are then independent of each other, so each distinct word
    is tokenised once, as long as it is remembered: plain words many at a time by
    their merge ranks, all others by the tokenizers library."""

    def __init__(self, path: str, remembered: int = 600_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        self.library, self.merger = Tokenizer.from_file(path), PairMerger(path)
        self.remembered, self.words = remembered, {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def learn(self, words: set[str]) -> None:
        """ASCII letters are looked up in lower case, and all letters without a
        full stop or comma after them, which are tokens of their own."""
        stem = {w: (w[:-1] if w[-1] in ".," and w[:-1].lower().isalpha() else w) for w in words}
        stem = {w: s.lower() if s.isascii() else s for w, s in stem.items()}
        new = {*stem.values(), ".", ","}.difference(self.words)
        plain = {w: w if w.isascii() else normalize("NFC", w).lower() for w in new if w.isalpha()}
        plain = {w: x.encode() for w, x in plain.items() if x.isascii() or x.isalpha() and "ς" not in x}
        names = list(plain)
        for places, lengths, ids in self.merger.merge(list(plain.values())) if names else ():
            found, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths) * ID_BYTES
            self.words.update((names[i], found[a:b]) for i, a, b in zip(places.tolist(), (ends - lengths * ID_BYTES).tolist(), ends.tolist()))
        others = list(new.difference(names))
        self.words.update(zip(others, self.encode(others)))
        self.words.update((w, self.words[s] + (self.words[w[-1]] if len(s) < len(w) else b"")) for w, s in stem.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = {i for i, x in enumerate(texts) if any(mark in x for mark in UNSAFE)}
        parts = [[] if i in whole else x.replace("\n", " ").split(" ") for i, x in enumerate(texts)]
        if len(self.words) > self.remembered:
            self.words = {"": b""}
        self.learn({w for x in parts for w in x}.difference(self.words))
        return [self.encode([x])[0] if i in whole else b"".join(map(self.words.__getitem__, parts[i])) for i, x in enumerate(texts)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


class Piece(NamedTuple):
    """A run of tokens of one document; pieces sort by length."""
    length: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens and the rest."""
        return (self._replace(length=n, ids=self.ids[:n * ID_BYTES]),
                self._replace(length=self.length - n, start=self.start + n, ids=self.ids[n * ID_BYTES:]))


def by_length(piece: Piece) -> int:
    return piece.length


def pack_pool(pieces: list[Piece], contexts: tuple[int, ...]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows, as (context, pieces), and the pieces that fill no window.

    ``contexts`` rise, and each is half of the next."""
    windows, waiting = [], []
    for piece in pieces:
        while piece.length > contexts[-1]:
            head, piece = piece.cut(contexts[-1])
            windows.append((contexts[-1], [head]))
        waiting.append(piece)
    waiting.sort(key=by_length)
    while waiting:
        window = [waiting.pop()]
        context = next(c for c in contexts if c >= window[0].length)
        gap = context - window[0].length
        while gap and waiting:
            at = bisect_right(waiting, gap, key=by_length)
            if at:
                window.append(waiting.pop(at - 1))
            else:
                head, rest = waiting.pop(0).cut(gap)
                window.append(head)
                insort(waiting, rest, key=by_length)
            gap -= window[-1].length
        if gap:
            return windows, window
        windows.append((context, window))
    return windows, []


def cut_at_powers(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """Windows of falling powers of two that hold exactly these pieces."""
    windows, left, waiting = [], sum(p.length for p in pieces), pieces[::-1]
    while left:
        context = gap = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            piece = waiting.pop()
            if piece.length > gap:
                piece, rest = piece.cut(gap)
                waiting.append(rest)
            window.append(piece)
            gap -= piece.length
        windows.append((context, window))
        left -= context
    return windows


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """Group of each window: windows of one context, ``step_tokens`` in all, dealt
    to and fro by attention cost (the sum of squared piece lengths)."""
    groups, first = [0] * len(windows), 0
    by_context: dict[int, list[tuple[int, int]]] = {}
    for i, (context, window) in enumerate(windows):
        by_context.setdefault(context, []).append((sum(p.length ** 2 for p in window), i))
    for context, members in sorted(by_context.items()):
        n = -(-len(members) * context // step_tokens)
        for k, (_, i) in enumerate(sorted(members, reverse=True)):
            lap, at = divmod(k, n)
            groups[i] = first + (at if lap % 2 == 0 else n - 1 - at)
        first += n
    return groups


def pack_documents(docs: DataFrame, vocabulary: str | None = None, contexts: tuple[int, ...] = (512, 1024, 2048, 4096),
                   end_id: int = 2, step_tokens: int = 65_536, pool_tokens: int = 1_048_576, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document, its tokens followed by ``end_id``, into sequences.

    One row for each piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``context`` (the sequence's length), ``step_group`` and ``token_ids``
    (little-endian 32-bit). Every token is in exactly one piece and sequences
    have no gaps. A null or empty text is the end id alone; repeated rows are
    packed each; no documents give no rows; other columns are not read.

    ``vocabulary`` is a file of the tokenizers library that drops white space,
    by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    ``pool_tokens`` bounds what a task holds at a time."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if any(2 * a != b for a, b in zip(contexts, contexts[1:])) or contexts[0] & (contexts[0] - 1):
        raise ValueError("contexts must be powers of two, each half of the next")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _TOKENIZERS.get(path) or _TOKENIZERS.setdefault(path, WordTokenizer(path)), np.array([end_id], dtype="<u4").tobytes()
        sequence = group = TaskContext.get().partitionId() << 33
        pool: list[Piece] = []
        held = 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pd.DataFrame:
            nonlocal sequence, group
            groups, out = step_groups(windows, step_tokens), []
            for (context, window), step in zip(windows, groups):
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, p.length, p.doc_tokens, sequence, offset, context, group + step, bytes(p.ids)))
                    offset += p.length
                sequence += 1
            group += max(groups, default=-1) + 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for i in range(0, len(texts), 256):
                for doc_id, found in zip(ids[i:i + 256], encode(texts[i:i + 256])):
                    n = len(found) // ID_BYTES + 1
                    pool.append(Piece(n, None if pd.isna(doc_id) else int(doc_id), 0, n, memoryview(found + end)))
                    held += n
                if held >= pool_tokens:
                    windows, pool = pack_pool(pool, contexts)
                    held = sum(p.length for p in pool)
                    yield rows(windows)
        windows, pool = pack_pool(pool, contexts)
        yield rows(windows + cut_at_powers(pool))

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(pack, PIECE_SCHEMA)
