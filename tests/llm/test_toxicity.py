import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity
from ledgerlens.llm.text_hashing import Block
from ledgerlens.llm.toxicity import Model, score_toxicity, word_parts, worst_stretches


def test_held_out_accuracy_and_odd_rows(spark, documents, words):
    """Made-up insults share a stem; some endings occur in held-out documents only."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(900):
        w, bad = words(rng.randrange(1, 120)), i % 4 == 0
        if bad:
            endings = "xyz" if i % 5 else "qrs"
            for _ in range(1 + len(w) // 60):
                w[rng.randrange(len(w))] = "grumbf" + rng.choice(endings)
        rows.append((i, " ".join(w)))
        labels.append((i, int(bad)))
    odd = [(1900, None), (1901, ""), (1902, "\n!"), (1903, "word " * 90000 + "grumbfx GRUMBFX " + "word " * 90000), (1904, "word " * 180000), (None, "w1")]
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(1, 0), (None, 0), (7777, 0), (3, None)], "doc_id long, label int")
    docs = documents(rows + odd + [rows[5]]).withColumns({"score": F.lit("old"), "row": F.lit(1), "label": F.lit(2)})
    got = score_toxicity(docs, known).collect()
    assert len(got) == len(rows) + len(odd) + 1 and set(got[0].asDict()) == set(docs.columns)
    score = {r.doc_id: r.score for r in got}
    assert len({r.score for r in got if r.doc_id == 5}) == 1 and all(0 <= r.score <= 1 for r in got)
    held = [i for i, _ in labels if i % 5 == 0]
    assert sum((score[i] >= 0.5) == dict(labels)[i] for i in held) >= 0.97 * len(held)
    assert score[1900] == score[1901] == score[1902] < 0.5 and score[1904] < 0.5 < score[1903]
    assert {r.score for r in score_toxicity(docs, known.where("label = 1")).collect()} == {0.5}
    assert score_toxicity(documents([]), known).count() == 0


def test_worst_stretch_of_a_text_in_pieces(monkeypatch):
    rng = np.random.default_rng(5)
    model = Model(rng.normal(0, 1, toxicity.BUCKETS), -0.5, 0.3)
    texts = [" ".join(f"w{rng.integers(0, 50)}" for _ in range(n)) for n in (0, 1, 2, 3, 4, 5, 9, 60, 200)] + ["a" * 90 + " " + "b" * 90 + " c", "x " + " " * 200]
    whole = [toxicity.toxicity(model, pa.array([t]))[0] for t in texts]
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 16)
    assert np.allclose(toxicity.toxicity(model, pa.array(texts)), whole)
    for text, score in zip(texts, whole):
        data = np.frombuffer(text.encode(), np.uint8)
        w = word_parts(Block(0, data, np.array([0, len(data)])))
        each = [model.gains[w.parts[a:b]].mean() for a, b in zip(w.starts, w.starts[1:])]
        n = min(len(each), toxicity.STRETCH)
        best = max((np.mean(each[i:i + n]) for i in range(len(each) - n + 1)), default=0) if n else 0
        assert np.isclose(score, 1 / (1 + np.exp(-0.3 * (best - 0.5))))


def test_worst_stretches_of_several_texts():
    scores = np.array([1., 9., 0, 0, 0, 8, 8, 5., 7.])
    text, place, best = worst_stretches(scores, np.array([0, 0, 7, 7, 9]))
    assert text.tolist() == [1, 3] and place.tolist() == [3, 7] and best.tolist() == [4.0, 6.0]
