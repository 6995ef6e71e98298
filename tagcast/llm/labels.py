"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, text: str = "text") -> DataFrame:
    """Text and ``label`` (0 or 1) of at most ``most`` labelled documents, chosen by a hash of their ids.

    A document that has the label both as 0 and 1 counts as 1; null ids and
    labels are left out. Only ids are ordered to choose; the texts of the
    chosen ones are then looked up.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (documents.select("doc_id", F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most ``most`` short rows
            .groupBy("doc_id", "label").agg(F.max("text").alias("text")).select("text", "label"))
