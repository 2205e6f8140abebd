import random

import pytest

WORDS = [a + b for a in ("ta", "ro", "mi", "sel", "du", "ñe") for b in ("n", "ka", "lo", "st", "ri", "pé")]


@pytest.fixture()
def prose():
    """Invented prose, made up for the test: call with a number of words."""
    source = random.Random(5)
    return lambda n: " ".join(source.choice(WORDS) + source.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame of documents from (id, text) pairs."""

    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
