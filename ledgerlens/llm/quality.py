"""Document quality by a vote of the nearest labelled documents.

A document is a TF-IDF vector over character pairs and word repetitions, mapped
into a latent semantic space by a truncated SVD. The labelled vectors have a
bounded number and are broadcast; every document is compared with all of them by
blocked matrix products, and its nearest ones vote with their cosine similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.text_hashing import IS_SPACE, Block, text_pieces, word_hashes

MAX_LABELLED = 4096  # labelled documents the model keeps; bounds what is collected and broadcast
LATENT = 64
_BLOCK_ROWS = 256
_BLOCK_BYTES = 1 << 18

#: Character classes: a-z; all of A-Z; digits; space; other control characters;
#: every other ASCII character; bytes that begin, and that continue, other characters.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = np.arange(26)
_CLASS[65:91] = 26
_CLASS[48:58] = 27
_CLASS[32] = 28
_CLASS[:32] = 29
_SYMBOLS = [c for c in range(33, 128) if not chr(c).isalnum()]
_CLASS[_SYMBOLS] = 30 + np.arange(len(_SYMBOLS))
_CLASS[192:] = 30 + len(_SYMBOLS)
_CLASS[128:192] = 31 + len(_SYMBOLS)
_CLASSES = 32 + len(_SYMBOLS)
_REPEATED = _CLASSES ** 2
TERMS = _CLASSES ** 2 + 1
_REPEATED_WEIGHT = 6  # one term against hundreds of character pairs


class Model(NamedTuple):
    idf: np.ndarray
    axes: np.ndarray  # TERMS x LATENT
    vectors: np.ndarray  # labelled documents x LATENT, unit length
    labels: np.ndarray


def _pair_and_word_counts(block: Block, last_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts x terms: pairs of neighbouring character classes, and words that repeat the
    word before them; number of words of each text; last word). ``last_word`` stands
    before a block that goes on with a text."""
    n = len(block.starts) - 1
    text_of = np.repeat(np.arange(n, dtype=np.int32), np.diff(block.starts))
    cls = _CLASS[block.data]
    pairs = text_of[1:] * TERMS + cls[:-1] * _CLASSES + cls[1:]
    out = np.bincount(pairs[text_of[1:] == text_of[:-1]], minlength=n * TERMS).reshape(n, TERMS)
    words, first = word_hashes(block)
    word_of = np.repeat(np.arange(n), np.diff(first))
    before = np.concatenate([last_word, words])[-len(words) - 1:]
    repeated = np.zeros(len(words), bool)
    repeated[len(words) + 1 - len(before):] = before[1:] == before[:-1]
    repeated[1:] &= word_of[1:] == word_of[:-1]
    out[:, _REPEATED] = np.bincount(word_of[repeated], minlength=n)
    return out, np.diff(first), before[-1:]


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, texts x terms) block by block: pairs of neighbouring character classes,
    and the percentage of words that repeat the word before them, lower where words are
    few. A text longer than a block is counted in pieces that add up to the same."""
    for first, pieces in groupby(text_pieces(texts, IS_SPACE, _BLOCK_BYTES, _BLOCK_ROWS), lambda block: block.first):
        counts, words, last_word, last_byte = 0, 0, np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        for block in pieces:
            data = np.concatenate([last_byte, block.data]) if len(last_byte) else block.data
            more, more_words, last_word = _pair_and_word_counts(
                block._replace(data=data, starts=np.array([0, len(data)])) if len(last_byte) else block, last_word)
            counts, words, last_byte = counts + more, words + more_words, block.data[-1:]
        out = counts.astype(np.float32)
        out[:, _REPEATED] = 100 * counts[:, _REPEATED] / (words + 10)
        yield first, out


def _unit_rows(x: np.ndarray) -> np.ndarray:
    length = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return x / np.where(length > 0, length, 1)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    x[:, _REPEATED] *= _REPEATED_WEIGHT
    return _unit_rows(x)


def fit(counts: np.ndarray, labels: np.ndarray) -> Model:
    """Latent space and labelled vectors from the term counts of the labelled sample.

    The range of the TF-IDF matrix is found by a seeded random projection with
    power iterations, then decomposed exactly."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = _weigh(counts, idf)
    basis = np.random.default_rng(4).standard_normal((TERMS, min(LATENT + 16, len(x)))).astype(np.float32)
    for _ in range(3):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, turned = np.linalg.svd(x @ basis, full_matrices=False)
    axes = basis @ turned.T[:, :LATENT]
    return Model(idf, axes, _unit_rows(x @ axes), labels.astype(np.float32))


def vote(model: Model, counts: np.ndarray, neighbours: int) -> np.ndarray:
    """Share of label 1 among the most similar labelled vectors, weighted by similarity."""
    likeness = _unit_rows(_weigh(counts, model.idf) @ model.axes) @ model.vectors.T
    k = min(neighbours, likeness.shape[1])
    near = np.argpartition(likeness, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(likeness, near, axis=1), 0).astype(np.float64) ** 4
    total = weight.sum(axis=1)
    share = (weight * model.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
    return np.where(total > 0, share, model.labels.mean())


def _packed(counts: np.ndarray) -> bytes:
    """Places and values of the terms that occur, which few of all do."""
    some = np.flatnonzero(counts)
    return some.astype(np.uint16).tobytes() + counts[some].astype(np.float32).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    counts = np.zeros(TERMS, np.float32)
    counts[np.frombuffer(packed[:2 * n], np.uint16)] = np.frombuffer(packed[2 * n:], np.float32)
    return counts


def _counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, counts in term_counts(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, len(counts)), pa.array([_packed(c) for c in counts], pa.binary())], ["label", "counts"])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model | None:
    """The model of ``labels`` (id, label) over ``documents`` (id, text), or None
    without a labelled document. Beyond ``max_labelled`` labels, a seeded random
    sample of that many is used."""
    chosen = stored(labels.where("id is not null and label is not null").dropDuplicates(["id"])
                    .orderBy(F.xxhash64(F.lit(9), "id"), "id").limit(max_labelled), "quality_labels")
    rows = (documents.join(F.broadcast(chosen), "id").select("label", "text")
            .mapInArrow(_counts_of, "label int, counts binary").toArrow())
    if not rows.num_rows:
        return None
    return fit(np.stack([_unpacked(c.as_py()) for c in rows["counts"]]), rows["label"].to_numpy())


def _scorer(shared, neighbours: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for first, counts in term_counts(batch.column("text")) if model else ():
                scores[first:first + len(counts)] = vote(model, counts, neighbours)
            yield batch.append_column("score", pa.array(scores))
    return run


def score_quality(documents: DataFrame, labels: DataFrame, neighbours: int = 15, max_labelled: int = MAX_LABELLED,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with a score from 0 to 1: the likelihood of label 1.

    ``labels`` has the id column and label. Scores depend on the text alone. A
    text that resembles no labelled one, such as an empty or null text, gets the
    share of label 1 among all labels; without any usable label every score is
    0.5. Labels that are null, repeated or without a document are ignored. A column
    named score is replaced, all others are kept; an empty table stays empty."""
    known = labels.select(F.col(id_column).alias("id"), F.col("label").cast("int").alias("label"))
    model = train(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), known, max_labelled)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c not in ("score", text_column)] or [F.lit(None).alias("none")]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text_column).cast("string").alias("text"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    scored = rows.mapInArrow(_scorer(shared, neighbours), f"row {types['row']}, text string, score double")
    return scored.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`")
                           for c in documents.columns if c != "score"], "score")
