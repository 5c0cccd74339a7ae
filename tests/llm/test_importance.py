import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import importance
from ledgerlens.llm.importance import checksums, draw_documents, run_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def buckets(text):
    return Counter(zlib.crc32(r.encode()) % 10000 for r in runs(text)[0])


def brute(docs, target):
    s, t = sum((buckets(x) for _, x in docs), Counter()), sum((buckets(x) for x in target), Counter())
    S, T = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in s}
    rows = []
    for i, text in docs:
        weight = sum(gain[b] * n for b, n in buckets(text).items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(runs(text)[0]), weight, score, None, runs(text)[1]])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:5 * len(able) // 100]):
        r[4] = rank + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.binary(min_size=1, max_size=300) | st.integers(1, 5000).map(lambda n: bytes(i * 7 % 251 for i in range(n))), max_size=8))
def test_checksums(parts):
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    begins = ends - np.array([len(p) for p in parts], np.int64)
    got = checksums(np.frombuffer(b"".join(parts), np.uint8), begins, ends)
    assert got.tolist() == [zlib.crc32(p) for p in parts]


def test_runs_across_pieces_count_once(monkeypatch):
    monkeypatch.setattr(importance, "_BLOCK_BYTES", 40)
    texts = ["One two, three four five six seven eight nine ten eleven twelve", None, "ab " * 50, "x" * 500, "a " + "y" * 90 + " b c d " + "z" * 90, "--" * 60]
    for i, text in enumerate(texts):
        got = Counter()
        for first, found, rows in run_buckets(pa.array([text], pa.string())):
            assert first == 0 and not rows.any()
            got.update(found.tolist())
        assert got == buckets(text), i


def test_equals_a_full_computation(spark, documents, words):
    rows = [(i, " ".join(words(10 + i % 60, 300))) for i in range(900)]
    rows += [(1000 + i, rows[i][1]) for i in range(50)]
    rows += [(3000, None), (3001, ""), (3002, "-- !"), (3003, "W7 É1 " * 15), (3004, "w3 w4," * 90000), (3005, "q" * 300000)]
    target = [" ".join(words(30, 40)) for _ in range(30)] + [None, ""]
    docs = documents(rows).withColumns({"rank": F.lit("old"), "cell": F.lit("x"), "row": F.lit(1)})
    got = draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert set(got.columns) == set(docs.columns) - {"text"} | {"n_features", "weight", "score", "rank"}
    assert sorted(map(tuple, got.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=repr) == brute(rows, target)


def test_odd_tables(spark, documents, words):
    target = spark.createDataFrame([("a b",)], "text string")
    assert draw_documents(documents([]), target).count() == 0
    text = " ".join(words(25))
    got = draw_documents(documents([(7, text)] * 40 + [(None, text)]), target.where("false")).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
