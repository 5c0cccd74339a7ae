"""Credit documents are decoded and parsed a bounded amount at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.sources import credit_files


def _document(states: int, size: int) -> str:
    """A credit file made up for the test, with a comment of ``size`` characters."""
    return f"<r><!--{'x' * size}--><crdeal dlref='1'>" + "<deallife dlflstat='1'/>" * states + "</crdeal></r>"


def test_documents_are_parsed_in_pieces_of_bounded_size():
    sizes = [100_000] * 40 + [1_400_000, 0] + [100_000] * 40
    states = [n % 7 for n in range(len(sizes))]
    contents = pa.array([*map(_document, states, sizes), None, "<r>"])
    parts = [part.to_pylist() for part in credit_files._parsed(iter([contents]))]
    assert max(map(len, parts)) <= credit_files.PIECE_BYTES // 100_000 + 2
    documents = [d for part in parts for d in part]
    assert [len(d["deals"][0]["deallife"]) for d in documents[:-2]] == states
    assert [d["malformed"] for d in documents[-2:]] == [True, True]


def test_files_are_decoded_in_pieces_of_bounded_size():
    text = "д" * 100_000
    raw = pa.array([text.encode("cp1251")] * 50 + [None, b"\xff"])
    charsets = pa.array(["WINDOWS-1251"] * 50 + ["UTF-8", "UTF-8"])
    parts = list(credit_files._decoded(iter([(raw, charsets)])))
    assert max(len(part) for part in parts) <= credit_files.PIECE_BYTES // 100_000 + 2
    assert pa.chunked_array(parts).to_pylist() == [text] * 50 + [None, None]


def test_parsed_documents_stay_with_their_files(spark):
    rows = [(f"{n}.xml", _document(n % 7, 60_000).encode()) for n in range(60)]
    files = credit_files.decode_files(spark.createDataFrame(rows, "file_name string, content binary").coalesce(1))
    found = credit_files.classify(credit_files.parse_documents(files)).select("file_name", F.col("n_states")).collect()
    assert {r.file_name: r.n_states for r in found} == {f"{n}.xml": n % 7 for n in range(60)}
