from collections import defaultdict

from tessera.llm import jobs
from tessera.llm.packing import best_fit, pack_documents

from .conftest import prose


def test_tightest_compatible_bin():
    # The third item would fit the first bin exactly, but its source is there.
    assert best_fit([7, 6, 3, 3], ["a", "b", "a", "c"], [1, 2, 3, 4], 10) == [(0, 0), (1, 0), (1, 6), (0, 7)]
    # Copies are kept apart, unknown sources are not.
    assert best_fit([4, 4, 2], [None, None, None], [1, 1, 2], 10) == [(0, 0), (1, 0), (0, 4)]


def test_every_word_has_one_place(documents):
    texts = {i: prose(i % 90, 1 + i * 7 % 260) for i in range(400)}
    docs = documents([(i, t, f"s{i % 5 if i % 3 else 0}") for i, t in texts.items()])
    rows = pack_documents(docs, capacity=100, shard_docs=150).collect()
    bins, words = defaultdict(list), defaultdict(set)
    for r in rows:
        bins[r["bin_id"]].append(r)
        words[r["doc_id"]].update(range(r["first_word"], r["first_word"] + r["n_words"]))
    assert {i: len(w) for i, w in words.items()} == {i: len(t.split()) for i, t in texts.items()}
    for held in bins.values():
        held.sort(key=lambda r: r["position"])
        assert all(a["position"] + a["n_words"] == b["position"] for a, b in zip(held, held[1:], strict=False))
        assert held[-1]["position"] + held[-1]["n_words"] <= 100
        sources = [r["doc_id"] % 5 if r["doc_id"] % 3 else 0 for r in held]
        assert len(set(sources)) == len(sources)
        assert len({texts[r["doc_id"]] for r in held}) == len(held)


def test_odd_rows(odd_documents, no_documents):
    rows = pack_documents(odd_documents).collect()
    assert [r["bin_id"] for r in rows if r["doc_id"] in (3, 4, 5)] == [None] * 3
    assert sum(r["n_words"] for r in rows if r["doc_id"] == 8) == 60_000
    assert len({r["bin_id"] for r in rows if r["n_words"] == 80}) == 4
    assert pack_documents(no_documents).count() == 0


def test_near_copies_are_kept_apart(spark, documents, tmp_path):
    words = prose(1, 100).split()
    texts = [" ".join([*words[:i * 9], "changed", *words[i * 9 + 1:]]) for i in range(6)]
    docs = documents([(i, t, f"s{i}") for i, t in enumerate([*texts, prose(2, 100), prose(3, 100)])])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r["doc_id"]: r["bin_id"] for r in jobs.pack_documents(spark, str(tmp_path)).collect()}
    assert len({bins[i] for i in range(6)}) == 6
    assert len(set(bins.values())) == 6  # the other documents share
