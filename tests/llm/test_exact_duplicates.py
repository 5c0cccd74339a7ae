import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_duplicates import exact_duplicates, sha256

ROWS = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, "\x0b\r "), (7, "A B"), (8, "ab "),
        (9, "long " * 5000), (10, "long" * 5000), (11, "ab"), (12, "é a"), (13, "éa"), (14, "  a b"), (14, "  a b")]


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_groups_over_several_batches(spark, documents, workdir, digest):
    """The one-letter digest makes different texts collide, which the full comparison must undo."""
    path = f"{workdir}/documents.parquet"
    for part in (ROWS[:7], ROWS[7:]):
        documents(part).coalesce(1).write.mode("append").parquet(path)
    got = exact_duplicates(spark, path, digest=digest, files_per_batch=1).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == brute(ROWS)
    kept = [r.doc_id for r in got if r.kept]
    assert sorted(kept) == sorted({r.keep_id for r in got})


def test_empty_table(spark, documents, workdir):
    documents([]).write.parquet(f"{workdir}/none.parquet")
    assert exact_duplicates(spark, f"{workdir}/none.parquet").count() == 0
