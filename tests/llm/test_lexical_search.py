import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.lexical_search import Best, best_matches, nearest_bounds

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(terms(text)) if c[t]), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0])[:k])]
    return out


@pytest.mark.parametrize("segment_bytes", [2000, 1 << 24])
def test_equals_a_full_scan(spark, documents, words, segment_bytes):
    """Small segments make tasks carry their best documents on; long lists need several stretches."""
    rows = [(i, " ".join(words(5 + i % 90, 120))) for i in range(1500)]
    rows += [(2000 + i, rows[i][1]) for i in range(40)]  # copies tie
    rows += [(3000, None), (3001, ""), (3002, "-- !"), (3003, "W7 É1 " * 5), (3004, "w3," * 400000), (1, rows[1][1])]
    items = [(i, " ".join(words(12, 120)).upper()) for i in range(30)] + [(50, None), (51, "?"), (52, "é1 É1"), (53, "unheard"), (54, "w3 w3")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(rows).withColumns({"rank": F.lit("old"), "id": F.lit("x"), "score": F.lit(1)})
    assert sorted(map(tuple, best_matches(docs, table, segment_bytes=segment_bytes).collect())) == brute(rows, items)


def test_no_documents_or_no_items(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_matches(documents([]), items).count() == 0
    assert best_matches(documents([(1, "a b")]), items.where("false")).count() == 0
    assert best_matches(documents([(1, "a"), (2, "b")]), items.union(items.select("item_id", F.lit("c")))).count() == 2


def test_bounds_settle_members_ties_and_scores():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n, k = int(rng.integers(1, 4000)), int(rng.integers(1, 12))
        ids, total, lists = rng.permutation(n) * 3, np.zeros(n, np.int64), []
        for _ in range(int(rng.integers(0, 9))):
            docs = rng.permutation(n)[:rng.integers(0, n + 1)]
            gains = -np.sort(-rng.integers(1, int(rng.choice([3, 1000])), len(docs)))
            total[docs] += gains
            lists.append((docs, gains))
        held = sorted(((-int(s), int(i)) for s, i in zip(rng.integers(1, 5000, k), range(1, 3 * k, 3))))
        best = Best(np.array([-s for s, _ in held]), np.array([i for _, i in held]))
        got = nearest_bounds(lists, ids, best, k)
        want = sorted(held + [(-int(s), int(i)) for s, i in zip(total, ids) if s > 0])[:k]
        assert [(-s, i) for s, i in zip(got.scores.tolist(), got.ids.tolist())] == want
