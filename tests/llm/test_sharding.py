import random
from collections import defaultdict

import pytest

from ledgerlens.llm.sharding import shard_cuts, shard_documents


def smallest_capacity(sizes, shards):
    """Smallest largest shard over all ways to cut the list, by dynamic programming."""
    run = [0]
    for s in sizes:
        run.append(run[-1] + s)
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], run[j] - run[i]) for i in range(j + 1)) for j in range(len(run))]
    return best[-1]


@pytest.mark.parametrize("sizes,shards", [([1] * 10, 3), ([9, 1, 1, 1, 1, 9, 2], 4), ([100, 1, 1, 1, 1, 1], 3), ([5], 4), ([3, 3], 1),
                                          ([random.Random(1).randrange(1, 99) for _ in range(60)], 7)])
def test_cuts_have_the_smallest_largest_shard(spark, sizes, shards):
    cuts = shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "unit long, size long"), shards)
    ends = [0, *cuts, len(sizes)]
    assert cuts == sorted(cuts) and len(cuts) < shards
    assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) == smallest_capacity(sizes, shards)


def test_shards_keep_equal_texts_together(documents, words):
    texts = [" ".join(words(20)) for _ in range(400)]
    rows = list(enumerate(texts + texts[:50] + ["copy " * 9] * 300 + [None, "", "x" * 20000]))
    rows.append(rows[3])
    got = shard_documents(documents(rows).withColumnRenamed("lang", "cell").withColumnRenamed("n_chars", "slot"), 8).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "cell", "source", "size", "shard", "slot"}
    of_text, slots = defaultdict(set), defaultdict(list)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 16
        of_text[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))


def test_empty_table(documents):
    assert shard_documents(documents([])).count() == 0
