"""Vector retrieval queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.operators import retrieval as ret
from finspark.sources.tables import read_table


def knn_l2(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact ``k`` nearest neighbours of every embedding vector."""
    return ret.knn_l2(read_table(spark, data_dir, "embeddings"), k)


def retrieve_context(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Context passage of each query vector from its nearest documents' texts."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("embedding is not null").select(F.col("vec_id").alias("query_id")).distinct()
    return ret.retrieve_context(queries, ret.knn_l2(vectors, k), read_table(spark, data_dir, "documents"))
