"""Small document tables for the corpus operators, with the odd rows that real ones hold."""

from __future__ import annotations

import random

import pytest

# Columns named like results or intermediate columns of the operators.
CLASHING = "kept boolean, score double, n_words long, measured string, node string, chunk string, rows string, size int, part int"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def prose(seed: int, words: int) -> str:
    """Invented text."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", len(r[1]) if r[1] is not None else None,
                 True, 0.5, 7, "m", "n", "c", "r", 1, 2) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """NULL ids and texts, empty and blank texts, ties, repeated rows and a very long text."""
    text = prose(1, 80)
    return documents([(1, text), (1, text), (2, text), (None, text), (None, None), (3, None), (4, ""), (5, " \t\n "),
                      (6, "one"), (7, "é 日本 🎉"), (8, prose(2, 60_000), None), (9, "x" * 50_000)])


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
