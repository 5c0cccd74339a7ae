import random
import re

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as nd
from ledgerlens.llm.components import connected_components


def shingle_set(text, width=5):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not w:
        return frozenset()
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1)))


def brute_components(rows, percent):
    """doc_id -> smallest id reachable, by comparing every pair."""
    sets = {i: shingle_set(t) for i, t in rows}
    comp = {i: i for i in sets}
    for i in sorted(sets):
        todo = [i] if comp[i] == i else []
        while todo:
            a = todo.pop()
            for b in sets:
                if comp[b] == b and b > i and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    comp[b] = i
                    todo.append(b)
    return {i: (len(s), comp[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out, base = [], [f"w{rng.randrange(400)}" for _ in range(150)]
    for i in range(120):  # copies with edits: many reach the threshold only with the first text
        w = list(base)
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = f"x{rng.randrange(10**6)}"
        out.append((i, " ".join(w)))
    out += [(200 + i, " ".join(f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 60)))) for i in range(80)]
    out += [(300, None), (301, ""), (302, " \n\t "), (303, "One two"), (304, "one two"), (305, "ONE  TWO"),
            (306, "one two three four"), (307, "a a a a a a a a"), (308, "a a a a a"), (309, "É é")]
    return out


@pytest.mark.parametrize("percent,block", [(85, 512), (80, 512), (85, 16)])
def test_groups_match_comparing_every_pair(documents, rows, monkeypatch, percent, block):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", block)
    got = nd.near_duplicate_groups(documents(rows), threshold=percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_empty_table_and_clashing_columns(spark, documents):
    assert nd.near_duplicate_groups(documents([]).where("false")).count() == 0
    odd = documents([(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "alone here")])
    for name in ("id", "bucket", "component_id", "set_a"):
        odd = odd.withColumn(name, odd.lang)
    got = {(r.doc_id, r.component_id, r.kept) for r in nd.near_duplicate_groups(odd).collect()}
    assert got == {(1, 1, True), (2, 1, False), (None, 1, False), (None, None, True)}


def test_pruning_keeps_pairs_above_the_threshold():
    fewest = nd.fewest_matches(0.8, 1e-6)
    rng = np.random.default_rng(1)
    for n, m in fewest.items():
        assert 0 < m < 0.8 * n
        assert (rng.binomial(n, 0.8, 100_000) >= m).mean() > 0.9999


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, j) for j in range(500, 700)] + [(3, 3), (900, 150)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {900: 100, 7: 7} | {j: 7 for j in range(500, 700)})
