"""Log probabilities of texts under a language model learnt from the corpus.

A causal self-attention model over subword ids predicts the class of the next subword
from those before it. Every word is predicted in two ways that are mixed: spelled
subword by subword, or, if training counted it, whole among the words that begin with
the predicted class. The share of spelling is the chance of a new word, estimated from
the words that occur once.

Word counts cover all training texts. Counts of frequent words, a bounded number, are
broadcast; every other word is looked up by a join on the word, which no frequent word
can make uneven. The attention model is trained in numpy where the data lie: each task
trains on its own texts, and the weights are averaged after every round."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.text_hashing import LOWER, Block, mix, running_hash, text_blocks, word_bounds, word_hashes

FREQUENT_WORDS = 1 << 17  # most word counts that are broadcast
CONTEXT, STRIDE = 16, 14  # a window's inputs, and how many new ones each further window scores
WIDTH = 16
SINGLE = 112  # frequent subwords, of each kind, with a class of their own
SHARED = 16  # classes, of each kind, that the other subwords share by frequency
HALF = SINGLE + SHARED  # classes from here on begin a word
CLASSES = 2 * HALF
START = CLASSES  # input before a text's first subword
ROUNDS, BATCH, RATE = 3, 128, 0.03
UNSEEN = 0.5  # occurrences allowed for a subword that training never met
_BLOCK_BYTES = 1 << 20
_BLOCK_SUBWORDS = 1 << 18
#: The split pattern that belongs to the vocabulary's merge ranks.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHAPES = {"embed": (CLASSES + 1, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
           "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,), "side": (WIDTH,), "odds": (1,)}
_ENDS = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()]).tolist()
_SIZE = _ENDS[-1]
_VIEWS = [(name, a, b, shape) for (name, shape), a, b in zip(_SHAPES.items(), [0, *_ENDS], _ENDS)]
_LARGEST = np.float32(60)  # of a logit: its exponential and their sum stay finite
_HIDDEN = np.triu(np.full((CONTEXT, CONTEXT), -1e9, np.float32), 1)

_encodings: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def encoding(path: str, ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary's encoder, built once per process, and which ids begin a word."""
    if path not in _encodings:
        merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line.strip())}
        begins = np.zeros(max(merges.values()) + 1, bool)
        begins[[i for piece, i in merges.items() if piece.startswith(b" ")]] = True
        _encodings[path] = (tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens={}), begins)
    return _encodings[path]


def spell(block: Block, encoder: tiktoken.Encoding, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word hashes, first word of each text, subword ids, first subword of each word).

    Each distinct word of the block is encoded once, after a space."""
    hashes, first = word_hashes(block)
    starts, ends, _ = word_bounds(block)
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    data = LOWER[block.data].tobytes()
    distinct = [data[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
    ids = encoder.encode_to_numpy((b" " + b" ".join(distinct)).decode() if distinct else "").astype(np.int64)
    at = np.flatnonzero(begins[ids]) if len(ids) else np.zeros(0, np.int64)
    if len(at) != len(distinct):  # a word that itself holds a rarer kind of space
        parts = [encoder.encode_to_numpy(" " + w.decode()).astype(np.int64) for w in distinct]
        ids, at = np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])[:-1]
    lengths = np.diff(np.append(at, len(ids)))[word]
    begin = np.cumsum(lengths) - lengths
    return hashes, first, ids[np.repeat(at[word] - begin, lengths) + np.arange(lengths.sum())], begin


class Subwords(NamedTuple):
    """Classes of subwords; word beginnings and continuations never share one."""
    class_of: np.ndarray
    within: np.ndarray  # log10 probability of a subword in its class
    class_count: np.ndarray
    class_seen: np.ndarray  # the same without the allowance for subwords never seen


def subword_classes(counts: np.ndarray, begins: np.ndarray) -> Subwords:
    weight = counts + UNSEEN
    class_of = np.zeros(len(counts), np.int64)
    for kind in (0, 1):
        ids = np.flatnonzero(begins == bool(kind))
        ids = ids[np.argsort(-weight[ids], kind="stable")]
        rest = np.cumsum(weight[ids[SINGLE:]])
        place = np.arange(len(ids))
        place[SINGLE:] = SINGLE + np.minimum(rest / max(rest[-1], 1) * SHARED, SHARED - 1).astype(np.int64) if len(rest) else 0
        class_of[ids] = place + kind * (SINGLE + SHARED)
    share = np.bincount(class_of, weight, CLASSES)
    return Subwords(class_of, np.log10(weight / share[class_of]), share, np.bincount(class_of, counts, CLASSES))


def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of the weights, which are kept as one flat array."""
    return {name: flat[a:b].reshape(shape) for name, a, b, shape in _VIEWS}


def first_weights(subwords: Subwords) -> np.ndarray:
    flat = (np.random.default_rng(8).standard_normal(_SIZE) * 0.1).astype(np.float32)
    p, count = parts(flat), subwords.class_count
    p["bias"][:] = np.log(subwords.class_seen + 0.1) - np.log(count.sum() + 1)
    p["odds"][:] = np.log((count[HALF:].sum() + 1) / (count[:HALF].sum() + 1))
    return flat


def attend(p: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Masked attention over windows of input classes; the last item is the state after each input."""
    x = np.take(p["embed"], inputs, axis=0) + p["place"]
    q, k, v = x @ p["query"], x @ p["key"], x @ p["value"]
    a = q @ k.transpose(0, 2, 1)
    a *= np.float32(WIDTH ** -0.5)
    a += _HIDDEN
    np.minimum(a, _LARGEST, out=a)
    np.exp(a, out=a)
    a /= a.sum(axis=2, keepdims=True)
    return x, q, k, v, a, x + a @ v


def gradient(p: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy (nats) of the targets and its gradient; targets under 0 are padding.

    A target's probability is that of its side, a word's beginning or not, times that
    of its class on this side."""
    x, q, k, v, a, h = attend(p, inputs)
    goal = targets.reshape(-1)
    count = np.count_nonzero(goal >= 0)
    begins = goal >= HALF
    state = h.reshape(-1, WIDTH)
    side = 1 / (1 + np.exp(-np.clip(state @ p["side"] + p["odds"], -50, 50)))
    flat = np.zeros(_SIZE, x.dtype)
    g = parts(flat)
    dside = np.where(goal >= 0, side - begins, 0).astype(x.dtype) / x.dtype.type(count)
    g["side"][:] = state.T @ dside
    g["odds"][:] = dside.sum()
    dh = dside[:, None] * p["side"]
    loss = 0.0
    for kind, half in enumerate((slice(0, HALF), slice(HALF, CLASSES))):
        rows = np.flatnonzero(begins if kind else (goal >= 0) & ~begins)
        at, own = (np.arange(len(rows)), goal[rows] - kind * HALF), state[rows]
        z = own @ p["out"][:, half]
        z += p["bias"][half]
        np.minimum(z, _LARGEST, out=z)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        loss -= float(np.log(np.maximum(z[at] * (side if kind else 1 - side)[rows], 1e-12)).sum()) / count
        z[at] -= 1
        z /= x.dtype.type(count)
        g["out"][:, half] = own.T @ z
        g["bias"][half] = z.sum(axis=0)
        dh[rows] += z @ np.ascontiguousarray(p["out"][:, half].T)
    dh = dh.reshape(h.shape)
    da = dh @ v.transpose(0, 2, 1)
    dv = a.transpose(0, 2, 1) @ dh
    ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * np.float32(WIDTH ** -0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    dx = dh.copy().reshape(-1, WIDTH)
    for name, d in (("query", dq), ("key", dk), ("value", dv)):
        d = d.reshape(-1, WIDTH)
        g[name][:] = x.reshape(-1, WIDTH).T @ d
        dx += d @ np.ascontiguousarray(p[name].T)
    g["place"][:] = dx.reshape(dh.shape).sum(axis=0)
    for i in range(WIDTH):
        g["embed"][:, i] = np.bincount(inputs.reshape(-1), dx[:, i], CLASSES + 1)
    return loss, flat


def train_on(flat: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """One pass of Adam over rows of classes (CONTEXT targets each, padded with -1)."""
    flat = flat.copy()
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for step, at in enumerate(range(0, len(sequences), BATCH), 1):
        targets = sequences[at:at + BATCH]
        inputs = np.hstack([np.full((len(targets), 1), START), np.where(targets[:, :-1] < 0, START, targets[:, :-1])])
        _, g = gradient(parts(flat), inputs, targets)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        flat -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return flat


def follow(p: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For subword classes of texts laid end to end: log10 probability of each class after
    those before it, and of a word beginning at each place (one more place per text).

    Windows overlap; the first scores all its inputs, each further one its last STRIDE."""
    lengths = np.diff(first) + 1  # inputs: the start, then every subword
    windows = 1 + np.maximum(0, -(-(lengths - CONTEXT) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), windows)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
    out_first = first[:-1] + np.arange(len(lengths))
    known, word = np.zeros(len(classes)), np.zeros(len(classes) + len(lengths))
    out_layer = np.vstack([p["out"], p["bias"]])
    halves = [np.ascontiguousarray(out_layer[:, :HALF]), np.ascontiguousarray(out_layer[:, HALF:])]
    side = np.append(p["side"], p["odds"])
    padded = np.append(classes, START)
    for at in range(0, len(text), 256):
        t, b = text[at:at + 256, None], begin[at:at + 256, None]
        place = b + np.arange(CONTEXT)
        inside = place < lengths[t]
        inputs = np.where(inside & (place > 0), padded[np.where(inside, first[t] + place - 1, -1)], START)
        state = np.ones((len(t), CONTEXT, WIDTH + 1), np.float32)
        state[:, :, :WIDTH] = attend(p, inputs)[-1]
        use = inside & ((np.arange(CONTEXT) >= CONTEXT - STRIDE) | (b == 0))
        state = state[use]
        target, out = (first[t] + place)[use], (out_first[t] + place)[use]
        odds = np.clip(state @ side, -50, 50)
        word[out] = -np.log1p(np.exp(-odds)) / np.log(10)
        real = np.flatnonzero((place < lengths[t] - 1)[use])
        goal = classes[target[real]]
        for kind, layer in enumerate(halves):
            mine = (goal >= HALF) == bool(kind)
            rows, column = real[mine], goal[mine] - kind * HALF
            z = state[rows] @ layer
            np.minimum(z, _LARGEST, out=z)
            chosen = z[np.arange(len(rows)), column]
            np.exp(z, out=z)
            log = chosen - np.log(z.sum(axis=1)) - np.log1p(np.exp(odds[rows] * (1 - 2 * kind)))
            known[target[rows]] = log / np.log(10)
    return known, word


class Model(NamedTuple):
    subwords: Subwords
    weights: np.ndarray
    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    total: int  # training tokens, ends included
    distinct: int
    ends: int
    new_word: float
    end: float  # probability that a text ends rather than goes on


def spelled_words(model: Model, ids: np.ndarray, begin: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, log10 of its probability as the attention model spells it, and of the
    probability it gives one training occurrence of a word with that first subword class."""
    if not len(begin):
        return np.zeros(0), np.zeros(0)
    classes = model.subwords.class_of[ids]
    of_text = np.append(begin, len(ids))[first]
    known, word = follow(parts(model.weights), classes, of_text)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = np.append(begin[1:], len(ids))
    spelled = np.add.reduceat(known + model.subwords.within[ids], begin) - word[begin + text] + word[stop + text]
    return spelled, known[begin] - word[begin + text] - np.log10(np.maximum(model.subwords.class_seen[classes[begin]], 1))


class Texts(NamedTuple):
    """Encoded texts laid end to end, with their words."""
    first_row: int
    ids: np.ndarray
    cuts: np.ndarray  # first subword of each text, and the end
    begin: np.ndarray  # first subword of each word
    first: np.ndarray  # first word of each text, and the end


def _encode(path: str, ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every text's subword ids, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, begins = encoding(path, ranks.value)
        kind = _id_type(begins)
        for batch in batches:
            for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                _, first, ids, begin = spell(block, encoder, begins)
                data, cuts = ids.astype(kind).tobytes(), (np.append(begin, len(ids))[first] * kind.itemsize).tolist()
                others = [batch.column(c).slice(block.first, len(first) - 1) for c in ("id", "learn")]
                yield pa.RecordBatch.from_arrays([*others, pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                                 ["id", "learn", "ids"])
    return run


def _id_type(begins: np.ndarray) -> np.dtype:
    return np.dtype(np.uint16 if len(begins) <= 1 << 16 else np.uint32)


def encoded_texts(column: pa.Array, begins: np.ndarray) -> Iterator[Texts]:
    """The texts of an ids column in blocks of bounded size; a longer text is one of its own."""
    kind = _id_type(begins)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    ids = np.frombuffer(data, kind) if data is not None and data.size else np.zeros(0, kind)
    at = 0
    while at < len(column):
        stop = max(int(np.searchsorted(ends, ends[at] + _BLOCK_SUBWORDS, side="right")) - 1, at + 1)
        part, cuts = ids[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at]
        begin = np.flatnonzero(begins[part])
        yield Texts(at, part, cuts, begin, np.searchsorted(begin, cuts))
        at = stop


def word_keys(texts: Texts) -> np.ndarray:
    """A hash of every word. Words differ exactly where their subwords do."""
    sums, inverse = running_hash(texts.ids)
    stop = np.append(texts.begin[1:], len(texts.ids))
    return mix((sums[stop] - sums[texts.begin]) * inverse[texts.begin]) if len(texts.begin) else np.zeros(0, np.uint64)


def _count(begins) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of words (by hash) and subwords (by id) in one part of the training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = np.zeros(len(begins.value), np.int64)
        for batch in batches:
            for texts in encoded_texts(batch.column("ids"), begins.value):
                subwords += np.bincount(texts.ids, minlength=len(subwords))
                words, counts = np.unique(word_keys(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(words), bool)), pa.array(words.view(np.int64)),
                                                  pa.array(counts)], ["whole", "key", "n"])
        used = np.flatnonzero(subwords)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(used), bool)), pa.array(used), pa.array(subwords[used])],
                                         ["whole", "key", "n"])
    return run


def sequences(classes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Rows of CONTEXT classes that hold every text from its start to its end, the last row padded with -1."""
    lengths = np.diff(cuts)
    rows = -(-lengths // CONTEXT)
    before = np.cumsum(rows) - rows
    out = np.full(int(rows.sum()) * CONTEXT, -1, np.int16)
    out[np.arange(len(classes)) + np.repeat(before * CONTEXT - cuts[:-1], lengths)] = classes
    return out.reshape(-1, CONTEXT)


def _train(shared, begins, class_of, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = shared.value
        seen = passed = 0
        for batch in batches:
            for texts in encoded_texts(batch.column("ids"), begins.value):
                rows = sequences(class_of.value[texts.ids], texts.cuts)
                mine = rows[(turn - passed) % ROUNDS::ROUNDS]
                passed += len(rows)
                if len(mine):
                    flat = train_on(flat, mine)
                    seen += len(mine)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_SIZE)), pa.array(flat.astype(np.float64) * seen),
                                              pa.array(np.full(_SIZE, float(seen)))], ["i", "value", "seen"])
    return run


def train_attention(texts: DataFrame, begins, subwords: Subwords) -> np.ndarray:
    """Weights after one pass over all ``texts`` (ids).

    The texts' sequences are dealt to ``ROUNDS`` rounds. In each, every task trains on
    its own, and the weights are averaged."""
    context, flat = texts.sparkSession.sparkContext, first_weights(subwords)
    class_of = context.broadcast(subwords.class_of)
    for turn in range(ROUNDS):
        rows = (texts.mapInArrow(_train(context.broadcast(flat), begins, class_of, turn), "i long, value double, seen double")
                .groupBy("i").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        if rows.num_rows:
            flat = flat.copy()
            flat[rows["i"].to_numpy()] = rows["value"].to_numpy()
    return flat


def _log_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log10 of the sum of two numbers given by their log10."""
    return np.logaddexp(a * np.log(10), b * np.log(10)) / np.log(10)


def _score(begins, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per text with the sums over its frequent words, and a row per other word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        base_of = model.total + 0.1 * (model.distinct + 1)
        base_end = np.log10((model.ends + 0.1) / base_of)
        whole, new = np.log10(max(1 - model.new_word, 1e-12)), np.log10(model.new_word)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in encoded_texts(batch.column("ids"), begins.value):
                hashes, first = word_keys(block), block.first
                spelled, each = spelled_words(model, block.ids, block.begin, first)
                texts = len(first) - 1
                text = np.repeat(np.arange(texts), np.diff(first))
                at = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
                frequent = model.words[at] == hashes if len(model.words) else np.zeros(len(hashes), bool)
                count = model.counts[at[frequent]]
                base = np.log10((count + 0.1) / base_of)
                score = _log_sum(whole + np.log10(count) + each[frequent], new + spelled[frequent])
                sums = [np.bincount(text[frequent], v, texts) for v in (np.ones(len(count)), base, score)]
                # every word comes after the decision that the text goes on
                length = np.log10(1 - model.end) * np.diff(first) + np.log10(model.end)
                keys = row + np.arange(texts)
                row += texts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column("id").slice(block.first_row, texts), pa.array(keys), pa.array(np.diff(first) + 1),
                     pa.array(sums[0].astype(np.int64) + int(model.ends > 0)), pa.array(sums[1] + base_end), pa.array(sums[2] + length)],
                    _ROW)
                rare = np.flatnonzero(~frequent)
                none = pa.nulls(len(rare), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text[rare]]), none, pa.array(hashes[rare].view(np.int64)), none, none,
                     pa.array(whole + each[rare]), pa.array(new + spelled[rare])], _ROW)
    return run


_ROW = ["row", "id", "word", "n_tokens", "n_known", "base_score", "score"]


def score_texts(documents: DataFrame, training: Column, vocabulary: str | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``training`` tells which documents the model learns from; ``vocabulary`` is a file
    of byte-pair merge ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names. Tokens are the words, runs without ASCII white space with A-Z
    lower-cased, and one end. ``score`` is the model's log10 probability of the words,
    ``base_score`` that of independent words by smoothed counts. Null and blank texts
    consist of their end. Repeated rows are scored, and learnt from, one by one. Without
    training texts every word is new. An empty table gives an empty result."""
    spark = documents.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                            F.coalesce(training, F.lit(False)).alias("learn"))
    _, begins = encoding(path, ranks.value)
    starts = spark.sparkContext.broadcast(begins)
    encoded = stored(docs.mapInArrow(_encode(path, ranks), "id long, learn boolean, ids binary"), "subwords")
    learn = encoded.where("learn").select("ids")
    counts = stored(learn.mapInArrow(_count(starts), "whole boolean, key long, n long")
                    .groupBy("whole", "key").agg(F.sum("n").alias("n")), "word_counts")
    pieces = counts.where("not whole").toArrow()  # as many rows as the vocabulary has ids at most
    per_id = np.zeros(len(begins))
    per_id[pieces["key"].to_numpy()] = pieces["n"].to_numpy()
    subwords = subword_classes(per_id, begins)
    weights = train_attention(learn, starts, subwords)

    words = counts.where("whole")
    ends = learn.count()
    total, distinct, once = (x or 0 for x in words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    rank = F.floor(F.log2("n") * 8)
    sizes = sorted(((r[0], r[1]) for r in words.groupBy(rank).count().collect()), reverse=True)  # a few hundred at most
    least, held = None, 0
    for level, size in sizes:
        held += size
        if held > FREQUENT_WORDS:
            break
        least = level
    frequent = rank >= (least if least is not None else 1 << 20)
    top = words.where(frequent).orderBy("key").toArrow()
    hashes = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    total, distinct = total + ends, distinct + (ends > 0)
    model = Model(subwords, weights, hashes[order], top["n"].to_numpy()[order], total, distinct, ends,
                  min(max(once / total, 1e-3), 0.5) if total else 1.0, (ends + 0.5) / (total + 1))

    rows = encoded.select("id", "ids").mapInArrow(
        _score(starts, spark.sparkContext.broadcast(model)),
        "row long, id long, word long, n_tokens long, n_known long, base_score double, score double")
    n = F.coalesce("n", F.lit(0))
    other = F.col("n_tokens").isNull()
    counted = F.log10(n.cast("double")) + F.col("base_score")  # NULL for a word never counted
    mixed = F.when(n > 0, F.greatest(counted, "score") + F.log10(1 + F.pow(F.lit(10.0), -F.abs(counted - F.col("score"))))).otherwise(F.col("score"))
    return (rows.join(words.where(~frequent).select(F.col("key").alias("word"), "n"), "word", "left")
            .select("row", "id", "n_tokens", F.when(other, (n > 0).cast("long")).otherwise(F.col("n_known")).alias("n_known"),
                    F.when(other, F.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))).otherwise(F.col("base_score")).alias("base_score"),
                    F.when(other, mixed).otherwise(F.col("score")).alias("score"))
            .groupBy("row").agg(F.max("id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
