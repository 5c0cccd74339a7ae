import random

from ledgerlens.llm.decontamination import ANSWER_WORDS, _bits, common_subsequence, tag_benchmark_items


def slow_common(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(row[j], best[j + 1]))
        best = row
    return best[-1]


def test_common_subsequence():
    import numpy as np
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        assert common_subsequence(_bits(np.array(a)), len(a), b) == slow_common(a, b)


def test_copies_and_paraphrases_are_found(spark, documents, words):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng.randrange(16, 60)))) for i in range(40)]
    rows, want = [], set()
    for i in range(400):
        w = words(rng.randrange(20, 300))
        if i % 4 == 0:
            item, text = rng.choice(items)
            said = text.split()
            if i % 8 == 0:  # a paraphrase that keeps the answer
                for j in rng.sample(range(len(said) - ANSWER_WORDS), len(said) // 8):
                    said[j] = "other"
            at = rng.randrange(len(w))
            w[at:at] = said
            want.add((i, item))
        rows.append((i, " ".join(w)))
    rows += [(900, None), (901, ""), (902, items[5][1].upper()), (None, items[6][1])]
    want |= {(902, 5), (None, 6)}
    bench = spark.createDataFrame(items + [(99, None), (98, " "), items[0]], "item_id long, text string")
    docs = documents(rows).withColumnRenamed("n_chars", "row").withColumnRenamed("lang", "before")
    tagged = tag_benchmark_items(docs, bench).collect()
    assert len(tagged) == len(rows) and set(tagged[0].asDict()) == set(docs.columns) | {"benchmark_items"}
    got = {(r.doc_id, i) for r in tagged for i in r.benchmark_items}
    assert got <= want and len(got) >= 0.97 * len(want)
    assert {w for w in want if w[0] is None or w[0] % 8} <= got  # none of the plain copies is missed
    assert tag_benchmark_items(documents([]), bench).count() == 0
    assert all(not r.benchmark_items for r in tag_benchmark_items(docs, bench.where("false")).collect())


def test_heavy_paraphrases_are_all_found(spark, documents, words):
    """Copies of made-up items with 20 to 40% of the words replaced and the answer kept."""
    rng = random.Random(4)
    items = [(i, " ".join(words(rng.randrange(20, 60)))) for i in range(40)]
    rows, want = [], set()
    for i in range(300):
        item, text = items[i % 40]
        said = text.split()
        for j in rng.sample(range(len(said) - ANSWER_WORDS), int(len(said) * (0.2, 0.3, 0.4)[i % 3])):
            said[j] = words(1)[0]
        rows.append((i, " ".join(words(rng.randrange(60)) + said + words(rng.randrange(60)))))
        want.add((i, item))
    tagged = tag_benchmark_items(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, i) for r in tagged.collect() for i in r.benchmark_items} == want


def test_copies_of_short_and_long_items_are_all_found(spark, documents, words):
    rng = random.Random(8)
    items = [(n, " ".join(words(n))) for n in (5, 6, 7, 9, 12, 60, 170, 256, 355, 600, 1000)]
    rows = [(n * 10 + at, " ".join(words(at + 3 * rng.randrange(9)) + text.split() + words(30))) for n, text in items for at in range(8)]
    tagged = tag_benchmark_items(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, i) for r in tagged.collect() for i in r.benchmark_items} == {(i, i // 10) for i, _ in rows}
