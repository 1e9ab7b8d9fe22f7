"""The best documents for each of many queries, by a search over two trees.

A document is a vector: for every term of the queries what one unit of the term's
weight adds to its score. A query is the vector of its terms' weights, and a score
is the product of the two. Documents and queries each form a tree of similar
vectors, whose nodes hold the largest value of every coordinate. The product of
two nodes bounds all scores between them, so a pair of nodes below the weakest
k-th best score of its queries is passed over with all that it holds.

All values are whole numbers below 2^53, so products in doubles are exact and
nothing that belongs to the result is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor, log
from string import ascii_uppercase, ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finspark.sources.files import new_run_dir

#: Documents whose vectors are held at once, at most; and values that they may have.
BATCH, VALUES = 2048, 1 << 24
#: Vectors in each node, from the first level below the root down.
DOCUMENT_NODES, QUERY_NODES = (32, 4), (8, 1)
#: Queries are searched in blocks of at most so many, and of about so many characters.
QUERIES, CHARACTERS = 1024, 1 << 20
#: About so many documents give the first k-th best scores.
PILOT = 4096

SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
PLAIN = bytes.maketrans(ascii_uppercase.encode() + SEPARATORS, ascii_lowercase.encode() + b" " * len(SEPARATORS))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(PLAIN).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the ``terms`` of the vocabulary that the text has with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                terms = terms_of(text)
                lengths.append(len(terms))
                known = [x for x in map(place, terms) if x is not None]
                found.append(np.unique(np.array(known, dtype=np.int32), return_counts=True))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "terms": [x for x, _ in found], "counts": [n for _, n in found]})

    return docs.mapInPandas(count, "doc_id bigint, length bigint, terms array<int>, counts array<bigint>")


def contributions(batch: pd.DataFrame, width: int, documents: int, words: int) -> np.ndarray:
    """Documents' vectors: what each term adds for a weight of one."""
    out = np.zeros((len(batch), width), dtype=np.float32)  # whole numbers below 2^20
    lengths = batch["length"].to_numpy(dtype=np.int64)
    norm = 75 + 25 * lengths * documents // max(words, 1)
    rows = np.repeat(np.arange(len(batch)), batch["terms"].str.len())
    if len(rows):
        counts = np.concatenate(batch["counts"].tolist()).astype(np.int64)
        out[rows, np.concatenate(batch["terms"].tolist())] = 1_000_000_000 * counts // (1000 * counts + 12 * norm[rows])
    return out


def grouped(vectors: np.ndarray, size: int, scale: np.ndarray) -> np.ndarray:
    """An order of vectors in which similar ones lie together: halved again and
    again at the middle of the coordinate that spreads most, down to ``size``."""
    parts, done = [np.arange(len(vectors))], []
    while parts:
        own = parts.pop()
        if len(own) <= size:
            done.append(own)
            continue
        by = np.argmax(vectors[own].std(axis=0) * scale)
        own = own[np.argsort(-vectors[own, by], kind="stable")]
        half = -(-len(own) // (2 * size)) * size
        parts += [own[half:], own[:half]]
    return np.concatenate(done) if done else np.arange(0)


class Tree:
    """Vectors in an order of similar ones, and for each level the largest
    coordinates of its nodes. ``levels`` starts with the root, ``sizes`` has the
    vectors in a node of each level; the last level is the vectors themselves."""

    def __init__(self, vectors: np.ndarray, sizes: tuple[int, ...], scale: np.ndarray):
        self.order = grouped(vectors, sizes[-1], scale)
        last = vectors[self.order]
        self.sizes = (max(len(last), 1), *sizes, 1)
        self.levels = [np.maximum.reduceat(last, np.arange(0, len(last), size), axis=0) for size in self.sizes[:-1]] + [last]


def search(docs: Tree, queries: Tree, weakest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, queries and scores of all pairs with a score above 0 and not below
    the query's ``weakest`` score that counts. Both trees are descended together."""
    alive, scores = np.ones((1, 1), dtype=bool), np.zeros((1, 1))
    for level, (vectors, weights) in enumerate(zip(docs.levels, queries.levels)):
        above, alive = alive, np.zeros((len(vectors), len(weights)), dtype=bool)
        scores = np.zeros(alive.shape)
        least = np.minimum.reduceat(weakest[queries.order], np.arange(0, len(queries.order), queries.sizes[level]))
        parents = np.arange(len(weights)) * queries.sizes[level] // queries.sizes[max(level - 1, 0)]
        children = -(-docs.sizes[max(level - 1, 0)] // docs.sizes[level])
        for node in np.flatnonzero(above.any(axis=1)):
            own, columns = slice(node * children, (node + 1) * children), np.flatnonzero(above[node, parents])
            bounds = vectors[own].astype(np.float64) @ weights[columns].T
            scores[own, columns] = bounds
            alive[own, columns] = (bounds >= least[columns]) & (bounds > 0)
    found, query = np.nonzero(alive)
    return docs.order[found], queries.order[query], scores[found, query].astype(np.int64)


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query, equal scores by ascending id."""
    return found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query", sort=False).head(k)


def ranked(vectors: DataFrame, weights: np.ndarray, documents: int, words: int, k: int, weakest: np.ndarray) -> DataFrame:
    """``query`` (its place), ``doc_id`` and ``score`` of all that may be among the ``k`` best."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights, weakest))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, least = shared.value[0], shared.value[1].copy()
        queries = Tree(weights, QUERY_NODES, np.ones(weights.shape[1]))
        scale, rows = weights.max(axis=0), max(DOCUMENT_NODES[0], min(BATCH, VALUES // weights.shape[1]))
        kept = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i:i + rows]
                tree = Tree(contributions(part, weights.shape[1], documents, words), DOCUMENT_NODES, scale)
                place, query, score = search(tree, queries, least)
                if len(place):
                    new = pd.DataFrame({"query": query, "doc_id": part["doc_id"].to_numpy()[place], "score": score})
                    kept = best(pd.concat([kept, new]), k)
                    full = kept.groupby("query")["score"].agg(["size", "min"])
                    full = full[full["size"] == k]
                    least[full.index] = np.maximum(least[full.index], full["min"])
        yield kept

    return vectors.mapInPandas(find, "query int, doc_id bigint, score bigint")


def query_blocks(queries: DataFrame) -> Iterator[list]:
    """Queries in blocks of bounded size, one at a time on the driver."""
    rows = queries.toLocalIterator()
    while block := list(islice(rows, 1)):
        size = len(block[0]["text"])
        while len(block) < QUERIES and size < CHARACTERS and (more := next(rows, None)):
            block.append(more)
            size += len(more["text"])
        yield block


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents with the
    highest scores above 0 for each query, equal scores by ascending id.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))), where df of the N documents
    with terms hold it. A document adds the weight times
    (10^9 tf) div (1000 tf + 12 m) for each time that the query has the term; tf are its
    occurrences in the document and m is 75 + (25 times the document's length) div the
    mean length.

    Null and empty texts match nothing. Repeated rows of either table are documents or
    queries of their own; null ids stay null. Empty tables give no rows. Other columns
    are not read. Queries are read in blocks of bounded size; each block takes a pass
    over all documents."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    items = queries.select(F.col(item_id).alias("item_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    results = []
    for number, block in enumerate(query_blocks(items)):
        terms = [terms_of(row["text"]) for row in block]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
        if not vocabulary:
            continue
        term_counts(docs, vocabulary).write.parquet(f"{folder}/{number}/vectors")
        vectors = spark.read.parquet(f"{folder}/{number}/vectors").where("length > 0")
        documents, words = vectors.agg(F.count("*"), F.sum("length")).first()
        frequency = np.zeros(len(vocabulary))
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = n
        weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in frequency])
        weights = np.zeros((len(block), len(vocabulary)))
        for i, own in enumerate(terms):
            np.add.at(weights[i], [vocabulary[x] for x in own], 1)
        weights *= weight
        holding = vectors.where(F.size("terms") > 0)
        sample = holding.where(F.pmod(F.xxhash64("doc_id", "length", "terms"), F.lit(max(1, documents // PILOT))) == 0)
        first = best(ranked(sample, weights, documents, words or 0, k, np.zeros(len(block))).toPandas(), k).groupby("query")["score"].agg(["size", "min"])
        weakest = np.zeros(len(block))
        weakest[first.index[first["size"] == k]] = first["min"][first["size"] == k]
        ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        (ranked(holding, weights, documents, words or 0, k, weakest).withColumn("rank", place).where(F.col("rank") <= k)
         .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/{number}/best"))
        results.append(f"{folder}/{number}/best")
    if not results:
        return items.join(docs.limit(0), F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("bigint").alias("score"))
    return spark.read.parquet(*results)
