"""Runnable jobs: each reads the tables of an export folder, applies one
operation with production parameters and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.chat_format import best_branches
from ledgerlens.llm.decontamination import tag_benchmark_items
from ledgerlens.llm.exact_duplicates import exact_duplicates
from ledgerlens.llm.importance import draw_documents
from ledgerlens.llm.language_model import score_texts
from ledgerlens.llm.lexical_search import best_matches
from ledgerlens.llm.licenses import NOTICES, WORDINGS, find_licenses
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.repeated_text import remove_repeated_text
from ledgerlens.llm.sharding import shard_documents, text_or_empty
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.sources.tables import read_table, table_path

QUALITY_THRESHOLD = 0.3  # documents that score less are rejected
TOXICITY_THRESHOLD = 0.7


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by 85% or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), threshold=0.85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are weighted 1, 2, 3 in turn
    and none is repeated more than three times."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes; equal texts share a shard."""
    placed = shard_documents(read_table(spark, folder, "documents")
                             .select("doc_id", "text", F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts apart from white space, and which of them stays."""
    return exact_duplicates(spark, table_path(folder, "documents")).withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside a fixed fifth of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id) for every benchmark item that occurs in a document."""
    tagged = tag_benchmark_items(read_table(spark, folder, "documents").select("doc_id", "text"),
                                 read_table(spark, folder, "benchmark"))
    return tagged.select("doc_id", F.explode("benchmark_items").alias("item_id"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated 200-byte string takes from each document."""
    cut = remove_repeated_text(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from all but a fixed tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry the notice of which license."""
    templates = spark.createDataFrame([*NOTICES.items(), *WORDINGS], "license string, text string")
    return find_licenses(read_table(spark, folder, "documents"), templates)


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item by weighted words."""
    return best_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the twentieth of all longer documents that is distributed most like the benchmark."""
    drawn = draw_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside a fixed third of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def reply_tree_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript of the best branch of every reply tree."""
    return best_branches(read_table(spark, folder, "reply_messages"))
