import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.nearest_vectors import SAMPLE_ROWS, learn_partitions, nearest_of, nearest_vectors, parts_for

SCHEMA = "vec_id long, embedding array<float>, part int, score double"


def brute_force(rows, query):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows}
    score = {i: float((v * vectors[query]).sum() / (np.linalg.norm(v) * np.linalg.norm(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(score, key=lambda i: (-round(score[i], 12), i))[:5]


def answers(frame):
    found = {}
    for r in frame.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_small_table_is_exact(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, rnd.standard_normal(8).tolist(), 1, 0.0) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1, 0.0) for i in range(40)]  # many copies of one vector
    got = answers(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert got == {i: brute_force(rows, i) for i, *_ in rows if i % 50 == 0}


def test_learned_partitions_find_most(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.standard_normal((60, 16)) * 2
    rows = [(i, (centres[i % 60] + rnd.standard_normal(16)).tolist(), 1, 0.0) for i in range(5_000)]
    got = answers(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, sample_rows=1_000))
    found = [len(set(got[i]) & set(brute_force(rows, i))) for i in range(0, 5_000, 100)]
    assert np.mean(found) / 5 >= 0.9


@pytest.mark.parametrize("rows", [600, 2_100, 3_000, 5_000, 20_000])
@pytest.mark.parametrize("seed", range(3))
def test_recall_without_structure(rows, seed):
    """Vectors of independent components are the hardest to partition."""
    vectors = np.random.default_rng(seed).standard_normal((rows, 64))
    learned = learn_partitions(vectors[:SAMPLE_ROWS // 2], parts_for(rows))
    queries = np.arange(0, rows, 20 if rows > 1_000 else 5)
    home = learned.home(vectors)
    true = home[nearest_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), queries, 5)]
    searched = learned.to_search(vectors[queries], 5)
    assert np.mean([np.isin(t, parts).mean() for t, parts in zip(true, searched, strict=True)]) >= 0.9
    assert sum(np.isin(home, parts).mean() for parts in searched) < 0.99 * len(queries)


def test_search_without_structure(spark):
    rows = [(i, v.tolist(), 1, 0.0) for i, v in enumerate(np.random.default_rng(3).standard_normal((3_000, 32)))]
    got = answers(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert np.mean([len(set(got[i]) & set(brute_force(rows, i))) / 5 for i in range(0, 3_000, 50)]) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, 0.0), (1, [2.0, 0.0], 1, 0.0), (2, [1.0, 1.0], 1, 0.0), (3, None, 1, 0.0), (4, [0.0, 0.0], 1, 0.0),
            (5, [1.0, None], 1, 0.0), (6, [float("nan"), 1.0], 1, 0.0), (50, [float("inf"), 1.0], 1, 0.0), (None, [1.0, 1.0], 1, 0.0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert answers(nearest_vectors(frame, F.col("vec_id") % 50 == 0)) == {0: [1, 2]}
    assert nearest_vectors(frame.where(F.lit(False)), F.lit(True)).count() == 0
