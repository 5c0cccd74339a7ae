"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
pruning and exact verification.

Documents with the same set of word shingles are one node. Nodes whose MinHash
signatures agree in a whole band meet in a bucket. Inside a bucket, signatures
are compared a batch of hashes at a time; a pair is dropped as soon as the
posterior probability that it reaches the threshold falls under the chosen miss
probability. The pairs left are checked on their full shingle sets.

A bucket of any size is split into blocks that are compared pairwise, so no task
holds more than two blocks, and each task returns a spanning set of its links
rather than every pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import sorted_runs, stored
from ledgerlens.llm.text_hashing import distinct_shingles, mix, text_blocks, word_hashes

BANDS, ROWS = 25, 4  # a pair at similarity 0.8 shares no band with probability 2e-6
COMPARE_AT = (20, 40, 60, 80, 100)  # hashes compared when a pair may be dropped
BLOCK_MEMBERS = 512
_SEED = np.random.default_rng(20)
_FACTORS = _SEED.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEED.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)


def fewest_matches(threshold: float, miss_probability: float) -> dict[int, int]:
    """For each number of compared hashes, the fewest agreeing ones a pair needs to stay.

    With a uniform prior, m agreements of n give a posterior probability of
    P(Binomial(n + 1, threshold) <= m) that the similarity reaches the threshold."""
    out = {}
    for n in COMPARE_AT:
        below, m = 0.0, -1
        while below < miss_probability:
            m += 1
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signature of each text's shingles; texts without shingles get zeros."""
    out = np.zeros((len(first) - 1, BANDS * ROWS), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(BANDS * ROWS):
            out[full, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], first[:-1][full])
    return out


def _band_keys(sigs: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(sigs), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys + sigs[:, r::ROWS].astype(np.uint64) + np.uint64(r + 1))
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: number of distinct shingles, a 128-bit hash of the set, band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = distinct_shingles(*word_hashes(block), width)
                rows = len(first) - 1
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
                        for x in (hashes, mix(hashes + np.uint64(7)))]
                keys = _band_keys(signatures(hashes, first))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first, rows),
                    pa.array(np.diff(first).astype(np.int64)),
                    *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                    pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its signature and its whole sorted shingle set, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = distinct_shingles(*word_hashes(block), width)
                sigs = signatures(hashes, first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first, len(sigs)),
                    pa.array([s.tobytes() for s in sigs], pa.binary()),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["id", "signature", "shingles"])
    return run


def candidate_pairs(sigs: np.ndarray, allowed: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """Boolean matrix of the pairs i < j that survive every comparison step."""
    keep = np.zeros((len(sigs), len(sigs)), bool)
    for i in range(len(sigs) - 1):
        others = i + 1 + np.flatnonzero(allowed[i, i + 1:])
        matches = np.zeros(len(others), np.int64)
        done = 0
        for n in COMPARE_AT:
            matches += (sigs[others, done:n] == sigs[i, done:n]).sum(axis=1)
            ok = matches >= fewest[n]
            others, matches, done = others[ok], matches[ok], n
            if not len(others):
                break
        keep[i, others] = True
    return keep


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all pairwise intersections, from shingles found in more than one set."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    out = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        there = np.zeros((len(sets), width), np.float32)
        there[row[a:b], column[a:b] - at] = 1
        out += (there @ there.T).astype(np.int64)
    return out


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (first member, member) that connect what the matrix connects."""
    linked = linked | linked.T
    left = linked.any(axis=1)
    out = []
    for i in range(len(linked)):
        if not left[i]:
            continue
        left[i] = False
        edge = np.array([i])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
            out += [(i, int(j)) for j in edge]
    return out


def _verify(threshold: float, miss_probability: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fewest = fewest_matches(threshold, miss_probability)
    limit = Fraction(str(threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, ["bucket", "left", "right"]):
            if group.num_rows < 2:
                continue
            ids = group["id"].to_numpy()
            block = group["block"].to_numpy()
            sigs = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
            across = group["left"][0].as_py() != group["right"][0].as_py()
            allowed = block[:, None] != block[None, :] if across else np.ones((len(ids), len(ids)), bool)
            keep = candidate_pairs(sigs, allowed, fewest)
            rows = np.flatnonzero(keep.any(axis=0) | keep.any(axis=1))
            if not len(rows):
                continue
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].take(pa.array(rows)).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            both = common_shingles(sets)
            union = sizes[:, None] + sizes[None, :] - both
            linked = keep[np.ix_(rows, rows)] & (both * limit.denominator >= union * limit.numerator)
            links = _spanning_links(linked)
            if links:
                a, b = (ids[rows[list(x)]] for x in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def near_duplicate_links(docs: DataFrame, sketches: DataFrame, width: int, threshold: float,
                         miss_probability: float) -> DataFrame:
    """Links (a, b) between representatives of different shingle sets that
    connect all pairs of sets with at least the threshold's Jaccard similarity."""
    full = sketches.where("n_shingles > 0")
    first = full.groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    bands = (full.join(first, ["set_a", "set_b", "id"], "left_semi")
             .select("id", F.explode("bands").alias("bucket")))
    # Close copies share many buckets; of buckets with the same members one is enough.
    buckets = (bands.groupBy("bucket")
               .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
                    F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
               .where("members > 1")
               .groupBy("members", "x", "y").agg(F.min("bucket").alias("bucket")))
    members = stored(bands.join(buckets.select("bucket", "members"), "bucket"), "bucket_members")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    placed = (members.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("id", "bucket", "block", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right")))
    wanted = stored(members.select("id").distinct(), "bucket_ids")
    sets = (docs.join(wanted, "id", "left_semi")
            .mapInArrow(_full_sets(width), "id long, signature binary, shingles binary"))
    return (placed.join(sets, "id").repartition("bucket", "left", "right")
            .sortWithinPartitions("bucket", "left", "right")
            .mapInArrow(_verify(threshold, miss_probability), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8, width: int = 5,
                          miss_probability: float = 1e-6, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id
    reachable over links of at least ``threshold`` Jaccard similarity, its own
    included) and kept (it is that smallest id).

    Words are runs without ASCII white space, A-Z lower-cased; a document with
    fewer words than ``width`` has its whole word sequence as its one shingle.
    Null and blank texts have no shingles, link with nothing and are kept. Rows
    that repeat an id count as one document. A row without id joins the group of
    documents with its exact shingle set and is kept only if there is none.
    Other columns are ignored; an empty table gives an empty result."""
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(docs.mapInArrow(_sketch(width), "id long, n_shingles long, set_a long, set_b long, "
                                                      "bands array<long>"), "sketches")
    links = near_duplicate_links(docs, sketches, width, threshold, miss_probability)
    found = connected_components(links)
    first = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
             .join(found, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("group_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("id"))
    return (sketches.drop("bands").join(first, ["set_a", "set_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))
