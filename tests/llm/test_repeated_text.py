import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeated_text as rt


def brute(rows, length):
    """doc_id -> what is left after removing every repeated string byte by byte."""
    seen = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for _, d in data:
        for j in range(len(d) - length + 1):
            seen[d[j:j + length]] = seen.get(d[j:j + length], 0) + 1
    out = []
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for j in range(len(d) - length + 1):
            if seen[d[j:j + length]] > 1:
                gone[j:j + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(d), runs, bytes(np.frombuffer(d, np.uint8)[~gone])))
    return sorted(out)


@pytest.mark.parametrize("task_phrases", [rt.TASK_PHRASES, 3])
def test_removal_matches_comparing_all_strings(documents, words, monkeypatch, task_phrases):
    monkeypatch.setattr(rt, "TASK_PHRASES", task_phrases)
    rng = random.Random(9)
    shared = [" ".join(words(60)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(words(rng.randrange(0, 40))), rng.choice(shared), " ".join(words(rng.randrange(0, 40)))]
        text = "é ".join(parts)
        if i % 5 == 0:  # an edit inside the shared passage
            text = text[:len(text) // 2] + "#" + text[len(text) // 2:]
        rows.append((i, text))
    rows += [(70, None), (71, ""), (72, "ab" * 400), (73, "z" * 199), (74, "z" * 200), (75, "z" * 201), (76, rows[3][1]),
             (77, shared[0][:200]), (78, shared[0][1:200]), (79, "En " * 300), (80, " ".join(words(9000)) + shared[1])]
    rows.append(rows[0])  # a repeated row
    clashing = documents(rows).withColumn("runs", F.lit(1)).withColumn("trigger", F.lit("x")).withColumn("crc", F.lit(2))
    got = rt.remove_repeated_text(clashing).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == brute(rows, 200)
    assert rt.remove_repeated_text(documents([])).count() == 0


def test_phrases_cover_every_string_once_and_pieces_agree(monkeypatch):
    data = np.random.default_rng(1).integers(97, 101, 5000).astype(np.uint8)
    starts = np.array([0, 150, 150, 900, 5000])
    text, first, last, at, trigger, _ = rt.phrases(data, starts, 200)
    covered = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    assert sorted(covered) == [j for a, b in zip(starts, starts[1:]) for j in range(a, b - 199)]
    assert all(starts[t] <= a and b + 200 <= starts[t + 1] for t, a, b in zip(text, first, last))
    monkeypatch.setattr(rt, "PIECE_BYTES", 700)
    begins = [o + j for o, part, s in rt.pieces(data, np.array([0, 5000]), 200) for j in range(len(part) - 199)]
    assert begins == list(range(4801))


def test_texts_are_cut_in_pieces_of_bounded_size():
    runs = pa.array([[{"first": 10, "last": 20}]] * 60, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(["a" * 100_000] * 60), runs], ["doc_id", "text", "runs"])
    parts = list(rt._cut(200)(iter([batch])))
    assert max(part.num_rows for part in parts) <= rt.PIECE_BYTES // 100_000 + 1
    rows = [row for part in parts for row in part.to_pylist()]
    assert [(r["doc_id"], len(r["kept"])) for r in rows] == [(i, 100_000 - 210) for i in range(60)]
