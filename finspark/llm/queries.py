"""Training-data jobs over the tables of a data folder.

Each function takes ``(spark, data_dir)``, applies one operator of this package
to a whole table and returns a digest of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.collocations import collocations
from finspark.llm.decontamination import benchmark_overlaps
from finspark.llm.labelled import is_held_out, labelled_sample
from finspark.llm.language import fit_language, predict_language
from finspark.llm.near_duplicates import near_duplicates
from finspark.llm.packing import pack_documents
from finspark.llm.personal_data import KINDS, personal_data, span_list
from finspark.llm.quality import fit_neighbours, quality_scores
from finspark.llm.ranked_search import search_documents
from finspark.llm.sharding import sharded
from finspark.llm.spot_signatures import fingerprint_text, fingerprints, length_class, likeness, with_next
from finspark.llm.token_counts import token_counts
from finspark.llm.toxicity import fit_toxicity, toxicity_scores
from finspark.llm.url_filter import judge_urls
from finspark.session import ship_package

#: Host, path and verdict of the listed URL prefixes.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Most labelled documents that the classifiers learn from.
TOXICITY_SAMPLE, LANGUAGE_SAMPLE, QUALITY_SAMPLE = 12_000, 4_000, 4_096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def context_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of up to 4096 tokens; one row
    per piece, with the CRC-32 of its token ids."""
    ship_package(spark)
    packed = pack_documents(table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one in four takes no part in the fit."""
    ship_package(spark)
    docs, held_out = table(spark, data_dir, "documents"), is_held_out(4, 2)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    machine = fit_toxicity(labelled_sample(docs.select("doc_id", "text"), labels, TOXICITY_SAMPLE))
    return toxicity_scores(spark, docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be kept, under the listed prefixes."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), listed)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known forms'
    spans, and all spans."""
    found = personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("identifier"))
    count = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])]
    return found.select("kept.doc_id", *count, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str, least: float = 0.2) -> DataFrame:
    """Fingerprint of every document, and its likeness to the next document and to an
    edited copy whose last quarter is the start of the next document."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    found = fingerprints(with_next(docs).withColumn("edited", edited), {"own": "text", "changed": "edited", "following": "next_text"})
    return found.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text("own").alias("fingerprint"), fingerprint_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed", least).alias("near_edited"), likeness("own", "following", least).alias("near_next"),
        length_class("own", least).alias("length_class"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the item."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one in three takes no part in the fit."""
    ship_package(spark)
    docs, held_out = table(spark, data_dir, "documents"), is_held_out(3, 1)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    neighbours = fit_neighbours(labelled_sample(docs.select("doc_id", "text"), labels, QUALITY_SAMPLE))
    return quality_scores(spark, docs, neighbours).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in three takes no part in the training."""
    ship_package(spark)
    docs, held_out = table(spark, data_dir, "documents"), is_held_out(3, 1)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    network = fit_language(labelled_sample(docs.select("doc_id", "text"), labels, LANGUAGE_SAMPLE))
    return predict_language(spark, docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and exact byte-level BPE tokens of every document, with those over 1024 tokens flagged."""
    ship_package(spark)
    return token_counts(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies that each document belongs to."""
    ship_package(spark)
    return near_duplicates(table(spark, data_dir, "documents"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item by their common terms."""
    ship_package(spark)
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, one of 16 with nearly equal bytes, and its place there."""
    return sharded(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    ship_package(spark)
    return collocations(table(spark, data_dir, "documents"))
