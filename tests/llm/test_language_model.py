import math
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model as lm


@pytest.fixture(scope="module")
def weights():
    counts = np.random.default_rng(0).integers(0, 50, 900).astype(float)
    return lm.first_weights(lm.subword_classes(counts, np.arange(900) % 3 == 0))


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    flat = (weights + 0.3 * rng.standard_normal(len(weights))).astype(np.float64)
    inputs = rng.integers(0, lm.CLASSES + 1, (3, lm.CONTEXT))
    targets = rng.integers(-1, lm.CLASSES, (3, lm.CONTEXT))
    _, g = lm.gradient(lm.parts(flat), inputs, targets)
    for i in rng.choice(np.flatnonzero(np.abs(g) > 1e-4), 40):
        step = np.zeros_like(flat)
        step[i] = 1e-5
        slope = (lm.gradient(lm.parts(flat + step), inputs, targets)[0] - lm.gradient(lm.parts(flat - step), inputs, targets)[0]) / 2e-5
        assert g[i] == pytest.approx(slope, rel=0.02, abs=1e-6)


def test_windows_score_every_token_once_without_looking_ahead(weights):
    rng = np.random.default_rng(3)
    classes = rng.integers(0, lm.CLASSES, 200)
    p = lm.parts(weights)
    first = np.array([0, 0, 5, 40, 200])
    known, word = lm.follow(p, classes, first)
    assert (known < 0).all() and (word < 0).all() and len(word) == len(classes) + 4
    alone, _ = lm.follow(p, classes[40:], np.array([0, 160]))
    assert known[40:] == pytest.approx(alone, abs=1e-4)
    changed = classes.copy()
    changed[120:] = 0
    assert lm.follow(p, changed, first)[0][:120] == pytest.approx(known[:120], abs=1e-4)


def test_training_uses_every_subword_of_every_text_once(monkeypatch, weights):
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, lm.CLASSES, n).astype(np.uint16) for n in (1, 31, 32, 33, 5000, 64, 700)]
    column = pa.array([b"left out", *[t.tobytes() for t in texts]], pa.binary())[1:]
    batches = [pa.RecordBatch.from_arrays([part], ["ids"]) for part in (column[:4], column[4:])]
    seen = []
    monkeypatch.setattr(lm, "train_on", lambda flat, rows: seen.extend(map(tuple, rows.tolist())) or flat)
    shared = [SimpleNamespace(value=v) for v in (weights, np.zeros(lm.CLASSES, bool), np.arange(lm.CLASSES))]
    for turn in range(lm.ROUNDS):
        list(lm._train(*shared, turn)(iter(batches)))
    want = [t[i:i + lm.CONTEXT].tolist() for t in texts for i in range(0, len(t), lm.CONTEXT)]
    assert sorted(seen) == sorted(tuple(w + [-1] * (lm.CONTEXT - len(w))) for w in want)


def test_scores(spark, documents):
    """Made-up texts in two vocabularies, so that the words before tell which one comes next."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    kinds = [[f"{a}{b}" for a in letters for b in ("an", "or", "ist", "ed")] for letters in ("bcdfg", "klmnp")]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=rng.randrange(30, 90)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "ban new Ban"), (603, "unseenword " * 3), (604, "y" * 3000)]
    held = F.col("doc_id") % 10 == 0
    got = {r.doc_id: r for r in lm.score_texts(documents(rows), ~held | (F.col("doc_id") >= 600) & F.lit(False)).collect()}
    tokens = {i: (t or "").lower().split(" ") if t else [] for i, t in rows}
    tokens = {i: [w for w in ws if w] + ["\n"] for i, ws in tokens.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 10 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    held_out = [r for i, r in got.items() if i < 600 and i % 10 == 0]
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
    assert got[600].score == got[601].score
    assert lm.score_texts(documents(rows[:5]), F.lit(False)).count() == 5
    assert lm.score_texts(documents([]), F.lit(True)).count() == 0


def test_next_tokens_share_one(spark, documents):
    """A text of one word, less its end, has the word's probability; with the end's, all counted words add up to less than 1."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    words = [f"{a}{b}" for a in "bcdfg" for b in ("an", "or", "ist", "ed")]
    rows = [(i, " ".join(random.Random(i).choices(words, k=4))) for i in range(100)] + [(500 + i, w) for i, w in enumerate(words)]
    rows += [(900, ""), (901, words[0]), (902, "an nbsp\u00a0 \u00a0inside"), (903, "zq" * 3000)]
    got = {r.doc_id: r.score for r in lm.score_texts(documents(rows).withColumn("ids", F.lit(1)), F.col("doc_id") < 100).collect()}
    assert got[901] == got[500] and got[903] < -1000
    total = 10 ** got[900] + sum(10 ** (got[500 + i] - got[900]) for i in range(len(words)))
    assert 0.8 < total <= 1
