"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.llm.byte_bpe import encode_documents
from tagcast.llm.leaks import find_leaks
from tagcast.llm.near_copies import near_copies
from tagcast.llm.quality import fit_quality, quality_score
from tagcast.llm.queries import GOOD_QUALITY, rank_file, table
from tagcast.llm.secret_scan import redact_secrets
from tagcast.session import stage_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id; groups without ids keep their distinct texts.

    Documents are told apart by id and text, so of repeated rows one stays.
    """
    own = F.xxhash64("doc_id", "text")
    grouped = near_copies(docs.select("doc_id", "text", own.alias("own")), columns=["doc_id", "own"])
    first = F.col("component_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    # Only the hashes pass through the joins; whole documents are read once more to keep or drop them.
    kept = stage_table(grouped.where(first).groupBy("own").agg(F.count("*").alias("rows")), "kept-copies")
    chosen = docs.select(F.struct(*docs.columns).alias("document"), own.alias("own")).join(kept, "own")
    repeated = chosen.where("rows > 1").withColumn("number", F.row_number().over(Window.partitionBy("own").orderBy("rows"))).where("number = 1")
    return chosen.where("rows = 1").select("document").unionByName(repeated.select("document")).select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    found = find_leaks(docs.select(F.struct(*docs.columns).alias("document"), "text"), table(spark, data_dir, "benchmark"), columns=["document"])
    return found.where("n_hit = 0").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, rank_file()).drop("text", "decoded")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each result stored and read back."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name)
    return docs
