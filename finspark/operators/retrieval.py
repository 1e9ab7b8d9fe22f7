"""Exact nearest-neighbour search over embedding vectors, and context assembly
for retrieval.

Exact k-NN must compare every query with every candidate, but it need not
materialise those pairs as rows. Vectors are dealt into B blocks by id. Two blocks
meet once, in a cell where a grouped function computes squared distances with NumPy
and keeps only the k best candidates per query, with either block's vectors as the
queries. The per-query merge then sees at most B * k rows, and each vector is shipped
B times.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.bloom import perhaps_listed
from finspark.session import ship_package
from finspark.sources.files import shared_work_dir

KNN_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _measured(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> list[pd.DataFrame]:
    """The ``k`` nearest candidates of each query by plain differences, distances that are no number last."""
    out = []
    for vector, own in zip(queries, query_ids):
        with np.errstate(invalid="ignore"):
            gap = candidates - vector
            distance = np.einsum("ij,ij->i", gap, gap)
        best = [i for i in np.lexsort((ids, distance))[:k + 1] if ids[i] != own][:k]
        out.append(pd.DataFrame({"query_id": own, "neighbor_id": ids[best], "distance": distance[best]}))
    return out


def nearest(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query, equally near ones by lower id. Vectors
    with NaN or infinite parts are farther than all others and are measured one by one."""
    sound, usable = np.isfinite(queries).all(axis=1), np.isfinite(candidates).all(axis=1)
    if usable.sum() <= k:  # too few for a query that is one of them
        sound[:] = False
    parts = _measured(queries[~sound], query_ids[~sound], candidates, ids, k)
    if sound.any():
        parts.append(_nearest(queries[sound], query_ids[sound], candidates[usable], ids[usable], k))
    return pd.concat(parts, ignore_index=True)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query. One matrix product gives distances
    up to rounding; all candidates that could be among the nearest are measured again
    exactly, so ties go to the lower id."""
    lengths = np.einsum("ij,ij->i", candidates, candidates)
    own = np.einsum("ij,ij->i", queries, queries)
    rough = own[:, None] + lengths - 2 * queries @ candidates.T
    rough[query_ids[:, None] == ids] = np.inf
    kth = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    slack = 1e-9 * (own + lengths.max() + 1)
    at, near = np.nonzero((rough <= (kth + slack)[:, None]) & np.isfinite(rough))
    gap = queries[at] - candidates[near]
    found = pd.DataFrame({"at": at, "query_id": query_ids[at], "neighbor_id": ids[near], "distance": np.einsum("ij,ij->i", gap, gap)})
    return found.sort_values(["at", "distance", "neighbor_id"]).groupby("at").head(k)[["query_id", "neighbor_id", "distance"]]


def _cell_topk(k: int, budget: int = 4_000_000):
    def found(left: pd.DataFrame, right: pd.DataFrame) -> list[pd.DataFrame]:
        out = []
        sizes = right["vec"].map(len)
        # Vectors of different lengths never compare; each length is handled apart.
        for dim, some in left.groupby(left["vec"].map(len)) if len(left) else ():
            other = right[sizes == dim]
            if other.empty or not dim:
                continue
            candidates = np.stack(other["vec"].to_numpy()).astype(np.float64)
            step = max(1, budget // len(other))  # bounds the table of distances
            for i in range(0, len(some), step):
                part = some.iloc[i:i + step]
                out.append(nearest(np.stack(part["vec"].to_numpy()).astype(np.float64), part["vec_id"].to_numpy(np.int64),
                                   candidates, other["vec_id"].to_numpy(np.int64), k))
        return out

    def run(low: pd.DataFrame, high: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []})]
        if len(low):
            out += found(low, low) if low["inside"].iloc[0] else found(low, high) + found(high, low)
        return pd.concat(out, ignore_index=True)
    return run


def knn_l2(embeddings: DataFrame, k: int = 5, block_rows: int = 16_000, id_col: str = "vec_id",
           vec_col: str = "embedding") -> DataFrame:
    """Exact k nearest neighbours of every vector among the other vectors of the
    same length, by squared Euclidean distance (double precision), ties by
    lower id. One row per (query_id, rank).

    There are as many blocks as give each task one pair of them, or more where a block
    would hold over ``block_rows`` vectors."""
    ship_package(embeddings.sparkSession)
    vecs = embeddings.filter(F.col(vec_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vec_col).alias("vec"))
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max((math.isqrt(8 * tasks + 1) - 1) // 2, math.ceil(vecs.count() / block_rows))
    own, met = F.col("own"), F.col("met")
    vecs = vecs.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    low = vecs.withColumn("met", F.explode(F.sequence(own, F.lit(blocks - 1))))
    high = vecs.where(own > 0).withColumn("met", F.explode(F.sequence(F.lit(0), own - 1)))

    def in_cells(side: DataFrame) -> DataFrame:
        first, last = F.least(own, met), F.greatest(own, met)
        cell = (last * (last + 1) / 2 + first).cast("int")  # numbered without gaps
        # The work is in the comparisons, so the number of tasks is set, not left to sizes,
        # and cells are dealt to them in turn, as by a hash some would get several and some none.
        return side.select("vec_id", "vec", (own == met).alias("inside"), cell.alias("cell")).repartitionById(tasks, "cell")

    partial = (in_cells(low).groupBy("cell")
               .cogroup(in_cells(high).groupBy("cell"))
               .applyInPandas(_cell_topk(k), schema=KNN_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.col("distance").asc_nulls_last(), F.col("neighbor_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbor_id", F.coalesce("distance", F.lit(float("nan"))).alias("distance"))  # pandas writes NaN as NULL


def retrieve_context(queries: DataFrame, neighbours: DataFrame, documents: DataFrame, separator: str = "\n\n") -> DataFrame:
    """For each ``query_id`` of ``queries``, the texts of its neighbour documents joined
    in rank order.

    Neighbours without a document or with NULL text are skipped; a query with
    none gets an empty id list and NULL context. Each query holds at most k
    neighbours, so the per-query collection is bounded.

    The neighbours are stored first, as they are read twice: a small filter of their
    ids keeps the texts of other documents out of the join's shuffle.
    """
    shared_work_dir(neighbours.sparkSession)
    neighbours = neighbours.select("query_id", "rank", "neighbor_id").checkpoint()
    docs = documents.filter(F.col("text").isNotNull()).select(
        F.col("doc_id").alias("neighbor_id"), "text")
    if docs.schema["neighbor_id"].dataType == neighbours.schema["neighbor_id"].dataType:  # else equal ids may differ in hash
        docs = perhaps_listed(docs, neighbours, "neighbor_id")
    used = neighbours.join(docs, "neighbor_id", "inner")
    per_q = used.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "text"))).alias("__hits"))
    joined = queries.join(per_q, "query_id", "left")
    hits = F.coalesce(F.col("__hits"), F.array().cast("array<struct<rank:int,neighbor_id:bigint,text:string>>"))
    ids = F.transform(hits, lambda h: h["neighbor_id"])
    texts = F.transform(hits, lambda h: h["text"])
    context = F.when(F.size(hits) > 0, F.array_join(texts, separator))
    return joined.select("query_id", ids.alias("doc_ids"), context.alias("context"))
