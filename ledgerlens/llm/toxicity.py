"""Toxicity of documents by embeddings of word parts.

A word is the mean of the embeddings of its parts: the word itself and its runs of five
bytes, hashed into buckets. So a spelling never seen shares the vectors of the parts
it has in common with known words. A stretch of words is the mean of its words, and a
linear softmax on it gives its class; embeddings and softmax are trained together. A
document is as toxic as its worst stretch, however long it is.

Labels say only that some stretch of a toxic document is toxic, not which. Training
therefore takes turns: it picks each labelled document's worst stretch, at first by how
often the word parts occur in toxic and in clean documents, then by the model so far,
and trains on all stretches picked."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.text_hashing import IS_SYMBOL, Block, joined_words, mix, running_hash, text_pieces

MAX_LABELLED = 1536  # labelled documents per class that the model learns from
MAX_LEARNT_BYTES = 1 << 16  # longer labelled texts are not learnt from
BUCKETS = 1 << 18
PART_BYTES = 5
STRETCH = 4  # words
SIZE = 8  # numbers in an embedding
ROUNDS = 10
STEPS = 10  # training steps in a round
DECAY = 1e-4  # pull of the embeddings towards 0
_BLOCK_BYTES = 1 << 18


class Model(NamedTuple):
    gains: np.ndarray  # per bucket: what its embedding adds to the toxic class over the clean one
    offset: float
    slope: float


class Words(NamedTuple):
    """Words with their parts: word i has parts[starts[i]:starts[i + 1]]."""
    parts: np.ndarray
    starts: np.ndarray
    first: np.ndarray  # first word of each text


def word_parts(block: Block) -> Words:
    data, begins, ends, first = joined_words(block, IS_SYMBOL)
    sums, inverse = running_hash(data)
    runs = np.maximum(ends - begins + 3 - PART_BYTES, 0)  # with a space on either side
    starts = np.concatenate([[0], np.cumsum(runs + 1)])
    step = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    at = step + np.repeat(begins - 1, runs)
    parts = np.empty(starts[-1], np.int64)
    parts[starts[:-1]] = mix((sums[ends] - sums[begins]) * inverse[begins]) % np.uint64(BUCKETS)
    parts[step + np.repeat(starts[:-1] + 1, runs)] = mix((sums[at + PART_BYTES] - sums[at]) * inverse[at] + np.uint64(1)) % np.uint64(BUCKETS)
    return Words(parts, starts, first)


def _word_means(words: Words, values: np.ndarray) -> np.ndarray:
    """Mean of the parts' values for every word."""
    if not len(words.parts):
        return np.zeros(0)
    return np.add.reduceat(values[words.parts], words.starts[:-1]) / np.diff(words.starts)


def worst_stretches(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, mean score) of the ``STRETCH`` words in a row with the highest
    mean, for every text with words; a shorter text is one stretch."""
    counts = np.diff(first)
    texts = np.flatnonzero(counts)
    begin = np.arange(len(scores))
    end = np.minimum(begin + STRETCH, np.repeat(first[1:], counts))
    whole = (end - begin == STRETCH) | (begin == np.repeat(first[:-1], counts))
    total, ahead = np.zeros(len(scores)), np.concatenate([scores, np.zeros(STRETCH)])
    for i in range(STRETCH):  # no running sum: equal texts must score alike wherever they lie
        total += np.where(begin + i < end, ahead[i:i + len(scores)], 0)
    means = np.where(whole, total / (end - begin), -np.inf)
    best = np.maximum.reduceat(means, first[texts]) if len(texts) else np.zeros(0)
    hits = np.flatnonzero(means == np.repeat(best, counts[texts]))
    place = hits[np.searchsorted(hits, first[texts])]
    return texts, place, best


def _part_evidence(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Log of how much more often each part occurs in toxic documents than expected from clean ones."""
    text_of = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    seen = np.zeros((2, BUCKETS))
    names = words.parts[words.starts[:-1]]  # whole words; each counts once a document
    _, once = np.unique(text_of * BUCKETS + names, return_index=True)
    sizes = np.diff(words.starts)[once]
    parts = words.parts[np.arange(sizes.sum()) + np.repeat(words.starts[once] - np.cumsum(sizes) + sizes, sizes)]
    label = np.repeat(toxic[text_of[once]], sizes)
    for c in (0, 1):
        seen[c] = np.bincount(parts[label == c], minlength=BUCKETS)
    ratio = np.count_nonzero(toxic == 1) / max(np.count_nonzero(toxic == 0), 1)
    return np.log((seen[1] + 2) / (seen[0] * ratio + 2))


def _train(words: Words, picked: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, embeddings: np.ndarray,
           softmax: np.ndarray, pace: list[np.ndarray]) -> None:
    """Steps of the embeddings and the softmax (its last row is the constant) down the
    class-balanced log loss of the stretches that begin at the words ``picked``."""
    token = np.arange(sizes.sum()) + np.repeat(picked - np.cumsum(sizes) + sizes, sizes)
    counts = np.diff(words.starts)[token]
    parts = words.parts[np.arange(counts.sum()) + np.repeat(words.starts[token] - np.cumsum(counts) + counts, counts)]
    buckets, parts = np.unique(parts, return_inverse=True)
    share = np.repeat(1 / (np.repeat(sizes, sizes) * counts), counts).astype(np.float32)
    stretch = np.repeat(np.repeat(np.arange(len(picked)), sizes), counts)
    starts = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1]]))
    weight = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))[:, None]
    target = np.stack([1 - toxic, toxic], axis=1)
    table, table_pace = embeddings[buckets], pace[0][buckets]
    for _ in range(STEPS):
        # the softmax is linear, so parts pass their two logits on instead of their embeddings
        passed = table @ softmax[:-1]
        logits = softmax[-1] + np.stack([np.add.reduceat(passed[parts, c] * share, starts) for c in (0, 1)], axis=1)
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = (p / p.sum(axis=1, keepdims=True) - target) * weight
        back = np.stack([np.bincount(parts, slope[stretch, c] * share, minlength=len(buckets)) for c in (0, 1)], axis=1)
        change = back @ softmax[:-1].T + DECAY * table
        head = np.concatenate([table.T @ back, slope.sum(axis=0, keepdims=True)])
        table_pace += change * change
        pace[1] += head * head
        table -= 0.5 * change / np.sqrt(table_pace)
        softmax -= 0.5 * head / np.sqrt(pace[1])
    embeddings[buckets], pace[0][buckets] = table, table_pace


def _slope_and_offset(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels to scores, kept from running off where the scores separate them."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    aim = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - aim) + 1e-3 * w
        w -= np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), slope), -1, 1)
    return float(max(w[0], 0.1)), float(w[1])


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """The model of labelled texts. Every fifth text is kept from training and sets how
    sure the scores are."""
    size = max(sum(len(b.data) for b in text_pieces(texts, IS_SYMBOL)), 1)
    blocks = list(text_pieces(texts, IS_SYMBOL, size))
    each = [word_parts(b) for b in blocks]
    parts, word_sizes = np.concatenate([w.parts for w in each]), np.concatenate([np.diff(w.starts) for w in each])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w.first) for w in each]))])
    words = Words(parts, np.concatenate([[0], np.cumsum(word_sizes)]), first)
    learnt = np.arange(len(toxic)) % 5 > 0
    rng = np.random.default_rng(1)
    embeddings = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    softmax = np.concatenate([rng.normal(0, 0.5, (SIZE, 2)), np.zeros((1, 2))])
    pace = [np.full((BUCKETS, SIZE), 1e-6, np.float32), np.full((SIZE + 1, 2), 1e-6)]
    gains = _part_evidence(words, np.where(learnt, toxic, 2))
    picked, kinds = np.zeros(0, np.int64), np.zeros(0, np.int64)
    slope, shift, offset = 1.0, 0.0, 0.0
    for turn in range(ROUNDS + 1):
        text, place, best = worst_stretches(_word_means(words, gains), first)
        if turn == ROUNDS:  # set how sure the scores are, then learn from all texts
            kept = ~learnt[text]
            if len(set(toxic[text[kept]].tolist())) > 1:
                slope, shift = _slope_and_offset(best[kept] + offset, toxic[text[kept]])
            learnt[:] = True
        text, place = text[learnt[text]], place[learnt[text]]
        clean = kinds == 0  # a clean document has no toxic stretch, so all picked so far still count
        picked, kinds = np.concatenate([picked[clean], place]), np.concatenate([kinds[clean], toxic[text]])
        if not len(picked):
            break
        end = first[np.searchsorted(first, picked, side="right")]
        _train(words, picked, np.minimum(end - picked, STRETCH), kinds, embeddings, softmax, pace)
        gains = embeddings @ (softmax[:-1, 1] - softmax[:-1, 0]).astype(np.float32)
        offset = float(softmax[-1, 1] - softmax[-1, 0])
    return Model(gains, offset + shift / slope, slope)


def toxicity(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic."""
    worst = np.full(len(texts), -np.inf)
    at, before = -1, np.zeros(0)
    for block in text_pieces(texts, IS_SYMBOL, _BLOCK_BYTES):
        words = word_parts(block)
        scores, first = _word_means(words, model.gains), words.first
        further = block.first == at
        if further:  # of a text in several pieces; stretches may begin in the last one
            if not len(scores):
                continue
            scores, first = np.concatenate([before, scores]), np.array([0, len(before) + len(scores)])
        at, before = block.first, scores[-(STRETCH - 1):]
        text, _, best = worst_stretches(scores, first)
        if not further or len(scores) < STRETCH:
            worst[at + text] = best
        else:
            worst[at] = max(worst[at], best[0])
    score = model.slope * (np.where(np.isfinite(worst), worst, 0) + model.offset)
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model | None:
    """The model of ``labels`` (id, label) over ``documents`` (id, text); None without
    labelled documents of both classes. Of each class at most ``max_labelled`` labels
    count, a seeded random sample, and only texts of at most ``MAX_LEARNT_BYTES``."""
    known = labels.where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    order = (F.xxhash64(F.lit(13), "id"), "id")
    chosen = stored(known.where("label = 0").orderBy(*order).limit(max_labelled)
                    .union(known.where("label = 1").orderBy(*order).limit(max_labelled)), "toxicity_labels")
    rows = (documents.where(F.octet_length("text") <= MAX_LEARNT_BYTES).join(F.broadcast(chosen), "id")
            .dropDuplicates(["id"]).orderBy(*order).select("label", "text").toArrow())
    toxic = rows["label"].to_numpy().astype(np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    return fit(rows["text"].combine_chunks(), toxic)


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The documents with a score from 0 to 1: the likelihood of being toxic.

    ``labels`` has the id column and label, 1 for toxic. Scores depend on the text alone
    and read all of it, piece by piece. A text without words, null or empty, gets the
    score of an average word's; without labelled documents of both classes every score is
    0.5. Labels that are null, repeated or without a document are ignored, repeated
    documents score alike. A column named score is replaced, all others are kept; an
    empty table stays empty."""
    known = labels.select(F.col(id_column).alias("id"), F.col("label").cast("int").alias("label"))
    model = train(documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")), known, max_labelled)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5) if shared.value is None else toxicity(shared.value, batch.column("text"))
            yield batch.append_column("score", pa.array(scores))

    others = [c for c in documents.columns if c not in ("score", text_column)] or [F.lit(None).alias("none")]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"row {kind}, text string, score double")
    return scored.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`")
                           for c in documents.columns if c != "score"], "score")
