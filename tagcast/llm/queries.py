"""Named jobs over a data folder, each ``(spark, data_dir) -> DataFrame`` with one row per input row or query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm.byte_bpe import encode_documents
from tagcast.llm.chat import count_turns, fold_events, formatted_text, learned_text, read_turns, render
from tagcast.llm.language_model import score_texts
from tagcast.llm.leaks import find_leaks
from tagcast.llm.main_text import fit_page_weights, main_text_column
from tagcast.llm.near_copies import near_copies
from tagcast.llm.quality import fit_quality, quality_score
from tagcast.llm.repeats import remove_repeats
from tagcast.llm.secret_scan import secret_spans
from tagcast.llm.token_links import link_tokens
from tagcast.llm.top_matches import scaled_vector, top_matches
from tagcast.llm.toxicity import fit_toxicity, toxicity_score
from tagcast.llm.whitening import grid_vector, whiten
from tagcast.session import apply_settings

# A document counts as good from this score on.
GOOD_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row by its key's checksum; null keys have none."""
    return F.crc32(F.col(key).cast("string")) % folds


def in_fold(key: str, folds: int, number: int) -> Column:
    return F.coalesce(fold(key, folds) == number, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = table(spark, data_dir, "documents")
    model = fit_quality(documents, table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0))
    return (documents.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), rank_file())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digests of the three basic kinds, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    basic = F.filter("found", lambda span: span["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"), F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product in 1/256 steps, of every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", scaled_vector(F.col("embedding"), 256).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0, 5)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, and read turns and loss mask back from the result. Every row is a message."""
    events = conversations.select(F.col("conv_id").alias("conversation"), F.monotonically_increasing_id().alias("message"),
                                  F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    shown = render(fold_events(events)).withColumn("formatted", formatted_text(F.col("segments")))
    learned = learned_text(F.col("segments"))
    return shown.select(F.col("conversation").alias("conv_id"), count_turns(F.col("formatted")).alias("n_turns"),
                        F.sha2(read_turns(F.col("formatted")).cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0))
    return (documents.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    text = main_text_column(F.col("html"), fit_page_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(table(spark, data_dir, "documents"), columns=["doc_id"])


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chance of every document under word counts and under the language model; a seventh is held out."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out, columns=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual these links are in the corpus."""
    linked = link_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), columns=["doc_id"])
    groups = F.col("links.groups")
    return linked.select("doc_id", *(f"links.{name}" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                         F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)).alias("groups_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, in 1/64 steps."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", grid_vector(F.col("embedding"), 64, 1_000_000).alias("vector"))
    components = F.arrays_zip(F.col("white.parts").alias("whitened"), F.col("white.explained").alias("explained"))
    return (whiten(vectors, 32).select("vec_id", "white.n", "white.deviation", "white.identity_error", F.posexplode(components).alias("place", "part"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stood earlier in the corpus."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    documents = table(spark, data_dir, "documents").select("doc_id", "text", size.alias("n_bytes"))
    left = remove_repeats(documents, columns=["doc_id", "n_bytes"])
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
