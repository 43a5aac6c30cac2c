import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.passages import RANGE_BYTES, drop_repeated_passages, ranges_for, remove_repeated_passages

from .conftest import prose


def without_repeats(texts: list[str | None], window: int) -> list[tuple[list[str], int]]:
    """By brute force: words kept and number removed for each text."""
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if runs[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        result.append(([x.decode() for i, x in enumerate(w) if i not in gone], len(gone)))
    return result


def test_equals_brute_force(documents):
    rnd = random.Random(5)
    shared = [prose(100 + i, rnd.randint(3, 12)) for i in range(6)]
    texts = [" ".join(rnd.choice(shared) if rnd.random() < 0.3 else prose(rnd.randint(200, 10**6), 4) for _ in range(rnd.randint(0, 20)))
             for _ in range(120)]
    docs = documents(list(enumerate(texts)))
    for chunk_bytes in (300, 10_000):
        rows = {r["doc_id"]: r for r in remove_repeated_passages(docs, window=5, chunk_bytes=chunk_bytes, hash_ranges=7).select(
            "doc.doc_id", "doc.text", "n_words", "n_removed").collect()}
        for i, (kept, removed) in enumerate(without_repeats(texts, 5)):
            assert (rows[i]["text"].split(), rows[i]["n_removed"]) == (kept, removed)


def test_odd_rows(odd_documents, no_documents):
    result = remove_repeated_passages(odd_documents)
    assert result.count() == odd_documents.count()
    rows = {r["doc_id"]: r for r in result.select("doc.*", F.col("n_removed").alias("gone")).where("doc_id > 1").collect()}
    assert rows[2]["text"] == "" and rows[2]["gone"] == 80
    assert rows[3]["text"] is None and rows[5]["text"] == " \t\n " and rows[7]["text"] == "é 日本 🎉"
    assert len(rows[8]["text"].split()) == 60_000
    assert remove_repeated_passages(no_documents).count() == 0


def test_columns_stay(odd_documents):
    result = drop_repeated_passages(odd_documents)
    assert result.schema == odd_documents.schema
    assert {r["doc_id"]: r["n_chars"] for r in result.where("doc_id IN (2, 6)").collect()} == {2: 0, 6: 3}


def test_groups_do_not_grow_with_the_corpus():
    sizes = [10 ** 6, 10 ** 9, 10 ** 12, 10 ** 14]
    ranges = [ranges_for(size, 200) for size in sizes]
    assert ranges == [200, 200, 62_500, 6_250_000]
    assert all(size / n <= RANGE_BYTES for size, n in zip(sizes, ranges, strict=True))
