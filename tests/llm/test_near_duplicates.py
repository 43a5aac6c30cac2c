import itertools
import random

from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicates

from .conftest import prose


def groups(texts: dict[int, str]) -> dict[int, int]:
    """By brute force: the least id that links of similarity 0.8 reach from each id."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    least = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_equals_all_pairs(documents):
    rnd = random.Random(2)
    texts = {}
    for base in range(12):
        words = prose(base, 100).split()
        for _ in range(12):  # from nearly equal to clearly different
            copy = list(words)
            for _ in range(rnd.randint(0, 9)):
                copy[rnd.randrange(len(copy))] = prose(rnd.randint(100, 10**6), 1)
            texts[len(texts)] = " ".join(copy)
    texts |= {1000: "Only three words", 1001: "only THREE words", 1002: "only three", 1003: ""}
    rows = near_duplicates(documents(texts.items())).collect()
    want = groups(texts)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    copies = [r for r in rows if r["n_shingles"] == 77]
    assert len(copies) == 4 and {r["component_id"] for r in copies} == {1}
    assert all(r["kept"] and r["component_id"] == r["doc_id"] for r in rows if r["n_shingles"] == 0)
    assert near_duplicates(no_documents).count() == 0


def test_one_of_each_group_stays(odd_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.schema == odd_documents.schema
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, None, 3, 4, 5, 6, 7, 8, 9]))
