"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from; null ids do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled ids, spread evenly by
    hash. ``docs`` has doc_id and text; ``labels`` doc_id and label. Null labels,
    ids and texts are passed over, and of repeated labels the highest counts."""
    chosen = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
