import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n string"


def table(spark, vectors: list) -> object:
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def test_updates_equal_a_full_decomposition():
    rng = np.random.default_rng(1)
    cases = [rng.standard_normal((30, 8)), rng.standard_normal((30, 8)) * 10.0 ** np.arange(-4, 4), np.repeat(np.eye(8), 2, 0),
             np.ones((5, 8)), np.zeros((3, 8)), rng.standard_normal((3, 8)), rng.integers(-2, 3, (40, 8)).astype(float)]
    for rows in cases:
        values, vectors = np.zeros(8), np.eye(8)
        for row in rows:
            values, vectors = whitening.rank_one_update(values, vectors, row)
        scatter = rows.T @ rows
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
        assert np.abs(vectors * values @ vectors.T - scatter).max() <= 1e-12 * max(1, np.abs(scatter).max())


def test_result_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((900, 20)) * np.linspace(0.2, 3, 20) + 5).astype(np.float32)
    rows = table(spark, [*vectors.tolist(), *vectors[:300].tolist()]).repartition(7)
    got = whitening.whiten_vectors(rows).toPandas()
    steps = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    sums = steps.sum(0)
    values, components = np.linalg.eigh(np.cov(steps - sums / 900, rowvar=False, bias=True))
    assert len(got) == 1_200 * 16 and set(got["n"]) == {900} and got["identity_error"].max() < 1e-9
    for k, own in got.groupby("component"):
        own = own.sort_values("vec_id")
        want = (steps - sums / 900) @ components[:, -k] / values[-k] ** 0.5
        whitened = own["whitened"].to_numpy()
        assert np.abs(np.abs(whitened[:900]) - np.abs(want)).max() < 1e-8
        assert (whitened[900:] == whitened[:300]).all()
        assert own["explained"].iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    first = got[got["component"] == 1].sort_values("vec_id")["deviation"]
    assert first.tolist()[:900] == [sum(int(d) ** 2 for d in row) for row in steps * 900 - sums]


def test_deviations_beyond_64_bits():
    found = whitening.Whitening(10 ** 9, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert found.deviations(np.array([[1, 1], [3, 1], [4, 4]])) == [2 * 10 ** 18, None, None]


def test_odd_rows(spark):
    good = [[1.0, 2.0, 3.0], [2.0, 2.0, 3.5], [1.0, 2.0, 3.0], [0.0, 2.0, 7.0]]
    rows = [*good, None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0]]
    got = whitening.whiten_vectors(table(spark, rows)).collect()
    # Three distinct vectors vary in two directions.
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, k) for i in range(4) for k in (1, 2)}
    assert {r["n"] for r in got} == {3}
    for none in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        empty = whitening.whiten_vectors(table(spark, none))
        assert empty.count() == 0 and empty.dtypes == whitening.whiten_vectors(table(spark, rows)).dtypes
