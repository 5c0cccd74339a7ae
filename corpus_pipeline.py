"""From raw documents to training shards.

Each stage takes (spark, docs, folder), works on everything its predecessor kept and
returns a DataFrame that is written before the next stage reads it. All stages but the
last return the columns of the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import tag_benchmark_items
from ledgerlens.llm.jobs import QUALITY_THRESHOLD
from ledgerlens.llm.mixing import flattened_weights, mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.sharding import shard_documents
from ledgerlens.llm.tables import stored
from ledgerlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).where(F.col("score") >= QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates.

    Rows that repeat an id stay or go together; rows without an id stay."""
    dropped = stored(near_duplicate_groups(docs).where("not kept and doc_id is not null").select("doc_id"), "near_duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    tagged = tag_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return tagged.where(F.size("benchmark_items") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or samples documents so that large sources give way to small ones."""
    mixed = mix_sources(docs, weigh=flattened_weights)
    return (mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every row in one of 40 shards of near-equal size."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of an export folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
