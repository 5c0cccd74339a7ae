"""Exact duplicates found by a stateful stream of arriving documents.

The stream keeps one entry per distinct text in a disk-backed state store and
never expires it: the text's digest, the identifier of the document to keep, its
content locator (file and row) and the number of copies. Digests seen more than
once are hits; their full texts are compared before they count as equal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.session import fresh_dir
from ledgerlens.streaming.ingest import file_stream

#: State on local disk, without reserving disk space ahead for each of its many small parts.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _entries(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: the row to keep and the number of rows. The longest original text
    wins, then the smallest id; the locator settles rows repeated in both."""
    return rows.groupBy(*keys).agg(F.max(F.struct("chars", F.negative("id").alias("least"), "file", "row")).alias("best"),
                                   F.count("*").alias("copies"))


def _located(files: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.col(text_column)
    return files.select(F.col(id_column).cast("long").alias("id"), without_white_space(text).alias("body"),
                        F.coalesce(F.length(text), F.lit(0)).alias("chars"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
                        ).withColumn("digest", digest(F.col("body")))


def register_texts(stream: DataFrame, registry: str, checkpoint: str, id_column: str = "doc_id",
                   text_column: str = "text", digest: Callable[[Column], Column] = sha256) -> None:
    """Adds all files that have arrived to the registry of distinct texts.

    ``stream`` reads Parquet files. Every micro-batch writes the entries it changed
    under ``registry``; a batch that runs again after a failure replaces its own. A
    later call with the same checkpoint goes on from the stored state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{registry}/batch={batch_id}")

    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        changed = _entries(_located(stream, id_column, text_column, digest).drop("body"), "digest")
        query = (changed.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def resolve_duplicates(files: DataFrame, entries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``files``.

    ``entries`` are the registry's latest (digest, best, copies). Where texts with
    one digest turn out to differ, those texts are grouped by their full content."""
    rows = _located(files, id_column, text_column, digest)
    hits = entries.where("copies > 1").select("digest")
    mixed = stored(rows.join(hits, "digest", "left_semi").groupBy("digest")
                   .agg(F.min("body").alias("low"), F.max("body").alias("high"))
                   .where("low <> high").select("digest"), "digest_collisions")
    if mixed.isEmpty():
        matched = rows.drop("body").join(entries, "digest")
    else:
        alike = rows.join(mixed, "digest", "left_semi")
        matched = (rows.join(mixed, "digest", "left_anti").join(entries, "digest")
                   .unionByName(alike.join(_entries(alike, "digest", "body"), ["digest", "body"])))
    kept = (F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row"))
    return matched.select(F.col("id").alias("doc_id"), F.negative("best.least").alias("keep_id"),
                          F.col("copies").alias("group_size"), kept.alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, path: str, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """Streams the Parquet files at ``path`` through the registry and returns one row
    per document: doc_id, keep_id, group_size, kept and digest.

    Texts are equal when they agree after all ASCII white space is deleted. The
    document with the longest original text stays, then the smallest id. Null and
    blank texts are equal to each other. Of rows repeated in every column one is
    kept; a row without id is kept only if its whole group has none longer or with
    an id. Other columns are ignored; a table without rows gives an empty result."""
    schema = spark.read.parquet(path).schema
    base = fresh_dir(spark, "llm", "text_registry")
    register_texts(file_stream(spark, path, schema, files_per_batch), f"{base}/entries", f"{base}/checkpoint",
                   id_column, text_column, digest)
    entry = "digest string, best struct<chars:int,least:long,file:string,row:long>, copies long"
    entries = (spark.read.schema(entry).option("recursiveFileLookup", True).parquet(f"{base}/entries")
               .groupBy("digest").agg(F.max("best").alias("best"), F.max("copies").alias("copies")))
    return resolve_duplicates(spark.read.parquet(path), entries, id_column, text_column, digest)
