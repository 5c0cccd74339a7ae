"""Drawing the documents that resemble a target corpus most, by importance resampling.

A document is a bag of hashed runs of one to three words. Every bucket has a gain: how
much more often it occurs in the target than in all documents. A document's weight is
the sum of its gains; with Gumbel noise added, taking the highest scores draws
documents without replacement in proportion to their importance.

Buckets are CRC-32 checksums of the runs. Apart from a constant for the length, a
checksum is the XOR of what every byte adds, which depends only on the byte and its
distance from the end. So one table and one grouped XOR give the checksums of all
runs at once."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.sharding import free_name
from ledgerlens.llm.tables import stored
from ledgerlens.llm.text_hashing import IS_SYMBOL, joined_words, text_pieces

BUCKETS = 10_000
RUN = 3  # words in the longest run
NEAR = 128  # distances from the end that the table covers; longer runs are folded
_BLOCK_BYTES = 1 << 18
_BIN = 8  # scores counted together when the draw is ranked


def _one_byte_on(state: np.ndarray) -> np.ndarray:
    """The checksum register after one more zero byte."""
    for _ in range(8):
        state = (state >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (state & np.uint32(1)))
    return state


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What byte b adds at distance d from the end, at d * 256 + b; and what every byte of
    the register becomes after ``NEAR`` more bytes."""
    rows = [_one_byte_on(np.arange(256, dtype=np.uint32))]
    while len(rows) < NEAR:
        rows.append(_one_byte_on(rows[-1]))
    register = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(NEAR):
        register = _one_byte_on(register)
    return np.concatenate(rows), register


_ADDS, _BLOCK_ON = _tables()
_OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(NEAR + 1)], np.uint32)


def _move(state: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The register after the number of zero bytes that ``step`` stands for."""
    return (step[0][state & 255] ^ step[1][(state >> 8) & 255] ^ step[2][(state >> 16) & 255] ^ step[3][state >> 24])


def checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``data[begin:end]``; none is empty.

    Runs longer than the table are cut into blocks counted from their end. Neighbouring
    blocks are joined until one is left: the earlier is moved on by the later's length."""
    sizes = ends - begins
    if not len(sizes):
        return np.zeros(0, np.uint32)
    if sizes.max() > NEAR:
        long = sizes > NEAR
        out = np.empty(len(sizes), np.uint32)
        out[~long] = checksums(data, begins[~long], ends[~long])
        out[long] = _long_checksums(data, begins[long], ends[long])
        return out
    starts = np.cumsum(sizes) - sizes
    place = np.arange(starts[-1] + sizes[-1])
    from_end = np.repeat(starts + sizes - 1, sizes) - place
    source = place + np.repeat(begins - starts, sizes)
    return np.bitwise_xor.reduceat(_ADDS[from_end * 256 + data[source]], starts) ^ _OF_LENGTH[sizes]


def _long_checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - begins
    blocks = -(-sizes // NEAR)
    run = np.repeat(np.arange(len(sizes)), blocks)
    number = np.repeat(np.cumsum(blocks), blocks) - np.arange(blocks.sum()) - 1  # from the run's end
    stop = ends[run] - number * NEAR
    start = np.maximum(stop - NEAR, begins[run])
    state = checksums(data, start, stop) ^ _OF_LENGTH[stop - start]
    step = _BLOCK_ON
    while number.max():
        state = np.where(number % 2 == 1, _move(state, step), state)
        number //= 2
        first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (number[1:] != number[:-1])]))
        state, run, number = np.bitwise_xor.reduceat(state, first), run[first], number[first]
        step = _move(step, step)
    lengths, which = np.unique(sizes, return_inverse=True)
    return state ^ np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def run_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, buckets, row after the first of each bucket) of all word runs, block by block.

    Of a text that comes in several pieces, the last words of one are put before the
    next, so runs across the cut are found, and once."""
    at, kept = -1, np.zeros(0, np.uint8)
    for block in text_pieces(texts, IS_SYMBOL, _BLOCK_BYTES):
        if block.first != at:
            at, kept = block.first, np.zeros(0, np.uint8)
        before = np.count_nonzero(kept == 32)  # words already counted
        if before:
            data = np.concatenate([kept, block.data])
            block = block._replace(data=data, starts=np.array([0, len(data)]))
        data, begins, ends, first = joined_words(block, IS_SYMBOL)
        counts = np.diff(first)
        text_of = np.repeat(np.arange(len(counts)), counts)
        found, rows = [], []
        for n in range(1, RUN + 1):
            same = np.flatnonzero(text_of[n - 1:] == text_of[:len(text_of) - n + 1])[max(before - n + 1, 0):]
            found.append(checksums(data, begins[same], ends[same + n - 1]) % BUCKETS)
            rows.append(text_of[same])
        if len(counts) == 1:
            kept = data[begins[-min(RUN - 1, len(begins)):][0]:] if len(begins) else kept
        yield at, np.concatenate(found).astype(np.int64), np.concatenate(rows)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often every bucket occurs in the column text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in run_buckets(batch.column("text")):
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much more likely a bucket is in the target, in thousandths, rounded down."""
    s_all, t_all = int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with n_features (word runs) and weight (sum of their gains)."""
    def texts(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).cast("string").alias("text"))

    gains = bucket_gains(bucket_counts(texts(documents, text_column)), bucket_counts(texts(target, "text")))
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for first, buckets, rows in run_buckets(batch.column("text")):
                count = np.bincount(rows)
                sums[0, first:first + len(count)] += count
                # exact: the sums are whole numbers far below 2^53
                sums[1, first:first + len(count)] += np.bincount(rows, shared.value[buckets]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], ["row", "n_features", "weight"])

    others = [c for c in documents.columns if c not in ("n_features", "weight")]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"row {kind}, n_features long, weight long").select("row.*", "n_features", "weight")


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their text, with n_features, weight, score and rank.

    ``target`` has a column text. Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred with the highest scores are drawn and ranked from 1, equal
    scores by ascending id; all others have no rank. The noise in a score comes from the
    seed and the id alone, so reruns agree.

    Null and empty texts have no features and weight 0. A repeated row is a document of
    its own; a null id counts as the word null in the noise and ranks last among equals.
    Columns named n_features, weight, score or rank are replaced, all others are kept; an
    empty table stays empty and an empty target is allowed. Long texts are read piece by
    piece."""
    kept = [c for c in documents.columns if c not in ("n_features", "weight", "score", "rank", text_column)]
    weighed = weigh_documents(documents.select(*kept, text_column), target, text_column).select(*kept, "n_features", "weight")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("null")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance")

    few = sum(max(min_words - n, 0) for n in range(RUN))  # features of a text with min_words words
    eligible = F.col("n_features") >= few
    cell, before = free_name(documents, "cell"), free_name(documents, "before")
    binned = scored.withColumn(cell, F.when(eligible, F.floor(F.col("score") / _BIN)))
    bins = binned.where(eligible).groupBy(cell).count()  # a row per distinct score / _BIN
    higher = F.sum("count").over(Window.orderBy(F.desc(cell))) - F.col("count")
    drawn = bins.agg(F.floor(F.sum("count") * percent / 100)).first()[0] or 0
    reached = stored(bins.withColumn(before, higher).where(F.col(before) < drawn).select(cell, before), "importance_bins")
    lowest = reached.agg(F.min(cell)).first()[0]
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    in_bin = Window.partitionBy(cell).orderBy(F.desc("score"), F.asc_nulls_last(id_column))
    place = F.row_number().over(in_bin) + F.col(before)
    ranked = (binned.where(F.col(cell) >= lowest).join(reached, cell)
              .withColumn("rank", F.when(place <= drawn, place).cast("long")))
    rest = binned.where(F.col(cell).isNull() | (F.col(cell) < lowest)).withColumn("rank", F.lit(None).cast("long"))
    columns = [*kept, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
