from __future__ import annotations

import pytest

# Texts made up for the tests, each odd in its own way: null, empty, blank, one word, marks only, repeated, very long.
ODD_TEXTS = [None, "", " \n\t", "word", "!!! ---", "same words again " * 3, "same words again " * 3, "x" * 20_000,
             "caf\u00e9 \U0001f600 na\u00efve  two  spaces\n next", " ".join(f"w{i % 50}" for i in range(5_000))]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a column named like one that an operation makes."""
    rows = [(i, t, None if i % 2 else "en", "keep") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
