import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity

from .conftest import prose

# Made-up insults, so that nothing but the labels can tell what they are.
STEMS = ("zorkel", "blimfa")


def insulting(seed: int, words: int) -> str:
    """Invented prose with two inflected insults in it."""
    parts = prose(seed, words).split()
    for i, place in enumerate((seed % 7 + 1, words // 2)):
        parts[place] = STEMS[(seed + i) % 2] + "aeiou"[seed % 5]
    return " ".join(parts)


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rows = [(i, insulting(i, 40) if i % 5 == 0 else prose(i, 40)) for i in range(600)]
    # One of the toxic texts copied fifty times: its other words must not become telling.
    rows += [(i, insulting(0, 40)) for i in range(600, 650)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0 or i >= 600)) for i, _ in rows] + [(None, 1), (5_000, None), (1, 7)],
                                   "doc_id long, toxic int")
    return documents(rows), labels


def test_held_out_documents(labelled):
    held = toxicity.score_documents(*labelled).where("held_out").collect()
    truth = {r["doc_id"]: r["toxic"] for r in labelled[1].where("toxic in (0, 1)").collect()}
    assert 150 < len(held) < 280
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 == 0 or r["doc_id"] >= 600) for r in held if r["doc_id"] in truth]) > 0.98


def test_clauses_count_not_words():
    key = toxicity._prefixes([b"idiot"])[1]
    grammar = toxicity.Grammar(key, np.array([5.0]), -2.0)
    texts = {
        "You are such an IDIOT, really": "aimed insult",
        "an idiot passed": "insult",
        "He is not an idiot": "denied",
        "They called the man an idiot": "reported",
        "I will kill you": "threat",
        "I will not kill you": "denied",
        "You will kill the lights": None,
        "Kill a process. You will see": None,
        "": None,
    }
    found = {list(texts)[i]: meaning for i, _, meaning, _ in grammar.clauses([t.encode() for t in texts])}
    assert found == {t: m for t, m in texts.items() if m}
    assert [c for _, c, _, _ in grammar.clauses(["Früh. Ein Idiot!\nEnde".encode()])] == ["ein idiot"]


def test_composition_equals_feeding_one_to_the_next():
    machines = (toxicity.THREATS, toxicity.NEGATIONS, toxicity.TARGETS, toxicity.REPORTS)
    rnd = np.random.default_rng(3)
    for symbols in rnd.integers(0, toxicity.FILLER + 1, (200, 12)).tolist():
        want = symbols
        for machine in machines:
            state, out = 0, []
            for symbol in want:
                state, symbol = machine.step(state, symbol)
                out.append(symbol)
            want = out
        state, got = 0, []
        for symbol in symbols:
            state, symbol = toxicity.GRAMMAR.step(state, symbol)
            got.append(symbol)
        assert got == want


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (3, 0), (6, 0)], "doc_id long, toxic int")
    rows = toxicity.score_documents(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    without = toxicity.score_documents(odd_documents, labels.where(F.lit(False))).collect()
    assert {r["predicted"] for r in without} == {0}
    assert toxicity.score_documents(no_documents, labels).count() == 0
