import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with its usual columns from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make


@pytest.fixture
def words():
    """Draws texts of made-up words; the same seed gives the same texts."""
    rng = random.Random(5)

    def draw(n, vocabulary=5000):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return draw
