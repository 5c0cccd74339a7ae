import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import cyclic_weights, fill_targets, mix_sources


def refill(sizes, weights, most):
    """Clamps and reshares until no source is above its cap."""
    caps = {s: most * n for s, n in sizes.items()}
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > caps[s]]
        if not over:
            return {**fixed, **share}
        fixed |= {s: caps[s] for s in over}


def test_targets_match_repeated_clamping(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([3, 40, 500, 9000]) for i in range(9)}
        weights = {s: rng.choice([1.0, 2.0, 7.5]) for s in sizes}
        rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
        got = {r.source: r.target for r in fill_targets(rows, 3).collect()}
        assert got == pytest.approx(refill(sizes, weights, 3))


def test_mix_comes_near_the_targets(spark, words):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng.randrange(1, 90))), rng.choice(["a", "a", "a", "a", "b", "B", None, "é"])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "  \n", None), (1002, "x " * 3, "only blank"), (1003, None, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"size": F.lit("old"), "rest": F.lit(1)})
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and got == mix_sources(docs).collect()
    assert {r.size for r in got if r.text is None} == {0} and all(0 <= r.copies <= 3 for r in got)
    for source in {r[2] for r in rows}:
        mine = [r for r in got if r.source == source]
        assert mine[0].source_size == sum(len((r.text or "").split()) for r in mine)
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, abs=3)


def test_weights_follow_code_points_with_null_last(spark):
    rows = spark.createDataFrame([(s, 1) for s in ("b", None, "B", "é", "a")], "source string, source_size long")
    assert {r.source: r.weight for r in cyclic_weights(rows).collect()} == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0
