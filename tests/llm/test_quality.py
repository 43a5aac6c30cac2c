import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality_classifier, quality_rules

from .conftest import prose


def poor(seed: int, words: int) -> str:
    """Invented junk: capitals or marks after every word."""
    return " ".join(w.upper() + "!!" if seed % 2 else w + "###" for w in prose(seed, words).split())


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            repeated.update((i, i + 1, i + 2))
    return (len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(documents, odd_documents):
    texts = ["a b c a b c", "a a a a", "x\ny\nx\n\n \n\nx", "#a# $b|", " lead and trail ", "a b c d a b c", "p q r\x0bp q r\x1cs"]
    extra = documents(list(enumerate(texts, 100)))
    rows = quality_rules.measure(odd_documents.unionByName(extra).select("doc_id", "text")).collect()
    for r in rows:
        assert tuple(r["measured"])[:5] == counts(r["text"]), r["doc_id"]


def test_rules_tell_poor_from_good(documents):
    texts = [prose(i, 60 + i) for i in range(200)] + [poor(i, 60 + i) for i in range(20)] + ["too short"]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.document_verdicts(documents(list(enumerate(texts)))).collect()}
    assert [i for i, k in kept.items() if not k] == list(range(200, 221))


def test_an_unreliable_rule_does_not_decide():
    # The first rule objects to a third of all documents at random; the others agree with each other.
    patterns = [("ggg", 600), ("pgg", 300), ("gpp", 60), ("ppp", 30)]
    share, objects = quality_rules.estimate(patterns, 3)
    assert 0.05 < share < 0.15
    assert quality_rules.log_odds("pgg", share, objects) > 0 > quality_rules.log_odds("gpp", share, objects)


def test_rules_on_odd_rows(odd_documents, no_documents):
    rows = quality_rules.document_verdicts(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["doc_id"] for r in rows if r["base_failed"]} == {None, 3, 4, 5, 6, 7, 9}
    assert quality_rules.drop_poor_documents(odd_documents).schema == odd_documents.schema
    assert quality_rules.document_verdicts(no_documents).count() == 0


def test_classifier_on_held_out_documents(spark, documents):
    rows = [(i, poor(i, 40) if i % 4 == 0 else prose(i, 40)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(None, 1), (5_000, None), (1, 7)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(documents(rows), labels)
    held = [r for r in scored.collect() if r["held_out"]]
    assert 150 < len(held) < 250
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 > 0) for r in held]) > 0.98


def test_classifier_on_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (3, 0), (6, 0)], "doc_id long, quality int")
    rows = quality_classifier.score_documents(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    without = quality_classifier.score_documents(odd_documents, labels.where(F.lit(False))).collect()
    assert {r["score"] for r in without} == {0.5}
    assert quality_classifier.score_documents(no_documents, labels).count() == 0
