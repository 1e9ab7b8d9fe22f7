"""From crawled documents to packed training sequences.

Quality filter, near-duplicate removal, benchmark decontamination, removal of
personal data and packing, each over all that the stage before kept. A stage
takes ``(spark, docs, data_dir)``; ``run`` writes each stage's result as Parquet
in the shared work folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.decontamination import benchmark_overlaps
from finspark.llm.labelled import labelled_sample
from finspark.llm.near_duplicates import near_duplicates
from finspark.llm.packing import pack_documents
from finspark.llm.personal_data import personal_data, redacted
from finspark.llm.quality import fit_neighbours, neighbour_vote
from finspark.llm.queries import QUALITY_SAMPLE, table
from finspark.session import ship_package
from finspark.sources.files import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours vote for."""
    ship_package(spark)
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    neighbours = fit_neighbours(labelled_sample(table(spark, data_dir, "documents").select("doc_id", "text"), labels, QUALITY_SAMPLE))
    return docs.where(neighbour_vote(spark, neighbours)(F.coalesce("text", F.lit(""))) >= 0.5)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near copies, the one with the smallest id. Rows with
    the same id but different texts are documents of their own. Rows without an id stay."""
    ship_package(spark)
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    named = keyed.where("doc_id is not null")
    classes = near_duplicates(named, id_col=key).withColumnRenamed("doc_id", key)
    first = (named.select("doc_id", key).join(classes, key)
             .groupBy("class_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}"))
    kept = named.join(first, key, "left_semi")
    repeated = named.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1").select(key)
    if not repeated.isEmpty():
        single = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").unionByName(single)
    return kept.unionByName(keyed.where("doc_id is null")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    content, leak = F.xxhash64("text"), unused(docs, "leak")  # a hash finds rows without an id too
    leaks = benchmark_overlaps(docs.select(content.alias("content"), "text"), table(spark, data_dir, "benchmark"), id_col="content")
    return docs.join(leaks.select(F.col("doc_id").alias(leak)).distinct(), content == F.col(leak), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    text = redacted(F.col("kept.text"), F.col("spans"))
    found = personal_data(docs, keep=tuple(docs.columns)).select("kept", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return found.select(*(changed.get(c, F.col(f"kept.`{c}`")).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
