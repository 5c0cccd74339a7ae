import random

from pyspark.sql import functions as F

from ledgerlens.llm.quality import score_quality


def test_held_out_accuracy_and_odd_rows(spark, documents, words):
    """Made-up junk: shouting, stuttering and symbols."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(500):
        w = words(rng.randrange(20, 80))
        good = i % 3 > 0
        if not good:
            w = rng.choice([[x.upper() + "!!" for x in w], [w[0]] * len(w), [x + "###" for x in w]])
        rows.append((i, " ".join(w)))
        labels.append((i, int(good)))
    odd = [(900, None), (901, ""), (902, "\n"), (903, "word " * 60000), (None, "some words")]
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(1, 1), (None, 0), (7777, 0), (3, None)], "doc_id long, label int")
    docs = documents(rows + odd).withColumns({"score": F.lit("old"), "row": F.lit(1), "label": F.lit(2)})
    got = {r.doc_id: r for r in score_quality(docs, known).collect()}
    assert len(got) == len(rows) + len(odd) and set(got[0].asDict()) == set(docs.columns)
    held = [i for i, _ in labels if i % 5 == 0]
    assert sum((got[i].score >= 0.5) == dict(labels)[i] for i in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == got[901].score
    assert {r.score for r in score_quality(docs, known.where("false")).collect()} == {0.5}
    assert score_quality(documents([]), known).count() == 0
