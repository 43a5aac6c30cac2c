"""Whitening of embeddings: principal components found by incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has read. A new vector, less the mean, changes the scatter by one rank. The new
eigenvalues are the roots of the secular equation, one between each pair of old ones;
directions that the vector hardly touches and equal eigenvalues are deflated first
(Golub, 1973; Bunch, Nielsen and Sorensen, 1978; Gu and Eisenstat, 1994). The spectra
of partitions are merged by the same updates, one for each scaled eigenvector. A
last pass over all vectors projects them on the components found and solves the small
problem that remains (Rayleigh-Ritz), which removes the error that updates pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.context import run_dir

COMPONENTS = 16
#: Steps per unit, and what is added to keep numbers positive.
SCALE, SHIFT = 64, 1_000_000
#: Vectors that are condensed into as many as they have dimensions before each round of updates.
BLOCK = 2_048
#: Spectra are merged in this many groups before the last merge.
GROUPS = 32
TINY = np.finfo(float).eps


def _secular_roots(old: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Each old value (column) less each root (row) of 1 + sum(z**2 / (old - x)), for rising ``old``.

    Roots are sought as distances from the nearest old value, so that these
    differences keep all their digits.
    """
    squares, last = z * z, np.arange(len(old)) == len(old) - 1
    widths = np.append(np.diff(old), squares.sum())
    # The sum rises from one old value to the next: below zero in the middle, the root lies further up.
    upper = (1 + (squares / (old - (old + widths / 2)[:, None])).sum(axis=1) < 0) & ~last
    gaps = old - old[np.arange(len(old)) + upper][:, None]
    low, high = np.where(upper, -widths / 2, 0), np.where(upper, 0, np.where(last, widths, widths / 2))
    for _ in range(60):
        distance = (low + high) / 2
        below = 1 + (squares / (gaps - distance[:, None])).sum(axis=1) < 0
        low, high = np.where(below, distance, low), np.where(below, high, distance)
    return gaps - ((low + high) / 2)[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a scatter after adding ``added`` times its transpose."""
    z = added @ vectors
    size = float(z @ z)
    limit = 8 * TINY * max(values[-1], size)
    values, vectors = values.copy(), vectors.copy()
    # Deflation: of equal eigenvalues only the last direction is touched, after a rotation.
    for i in np.flatnonzero(np.diff(values) <= limit):
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    live = np.flatnonzero(np.abs(z) * size ** 0.5 > limit)
    if not len(live):
        return values, vectors
    old = values[live]
    less = _secular_roots(old, z[live])
    # The roots are exact for slightly other components of the update; with those the eigenvectors are orthogonal.
    own = np.eye(len(old), dtype=bool)
    between = np.where(own, 1, old - old[:, None])
    exact = np.sqrt(np.abs(np.prod(less.T / between, axis=1))) * np.sign(z[live])
    turned = exact / less
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values[live] = old - less[own]
    vectors[:, live] = vectors[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Eigenvalues and eigenvectors of the scatter of what was added so far."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(np.zeros(dimensions), np.eye(dimensions))

    def add(self, centred: np.ndarray) -> None:
        """Add vectors (rows), less the mean. A triangular factor with the same scatter
        stands for many of them."""
        if len(centred) > len(self.values):
            centred = np.linalg.qr(centred, mode="r")
        for row in centred:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def to_table(self, part: int) -> pa.RecordBatch:
        """One row: ``part``, and values and vectors as one list."""
        numbers = np.concatenate([self.values, self.vectors.ravel()]).tolist()
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([numbers], pa.list_(pa.float64()))], ["part", "spectrum"])

    @classmethod
    def merged(cls, rows: Iterable[np.ndarray], dimensions: int) -> Spectrum:
        """The spectrum of all that was added to several ones, given as lists."""
        total = cls.empty(dimensions)
        for row in rows:
            values, vectors = row[:dimensions], row[dimensions:].reshape(dimensions, dimensions)
            total.add((vectors * np.sqrt(np.maximum(values, 0))).T[values > 0])
        return total


def usable(embedding: Column) -> Column:
    """Whether an embedding is there, with no component that is NULL or not finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)) & (F.size(embedding) > 0), F.lit(False))


def in_steps(embedding: Column) -> Column:
    """Components as whole numbers of steps, which can be summed exactly."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE) + SHIFT)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1), np.int64)


@dataclass
class Whitening:
    """Components (columns) with their variances and shares of the whole variance, learned
    from ``count`` vectors with the given sums of steps; ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Steps less their mean; nothing is rounded before the division."""
        return (steps * self.count - self.sums) / self.count

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """The projected vectors. Summed one dimension at a time, since a matrix product may round equal rows differently."""
        total = np.zeros((len(self.variances), len(steps)))
        for entries, weights in zip(np.ascontiguousarray(self.centred(steps).T), self.components):
            total += weights[:, None] * entries
        return total.T / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The sum of squares of ``count`` times the distance from the mean; None beyond 64 bits."""
        apart = steps * self.count - self.sums
        if np.abs(apart).max(initial=0) >= 2 ** 31 / apart.shape[1] ** 0.5:
            apart = apart.astype(object)
        return [int(total) if total < 2 ** 63 else None for total in (apart * apart).sum(axis=1)]


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``measure`` gives for a batch of them, summed within each task first."""
    def partial(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for table in tables:
            if len(table):
                total = total + measure(_matrix(table.column("steps"))).ravel()
        if not isinstance(total, int):
            yield pa.record_batch([np.arange(len(total)), total], ["place", "total"])

    rows = vectors.mapInArrow(partial, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return np.array([row["total"] for row in rows])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn components from distinct ``vectors`` (steps), all of the same length.

    The number of vectors and the sums come first, then one pass each for the updates,
    for their refinement and to measure the result. Components without variance are
    left out. Returns None if there is no vector or none that differs.
    """
    counted = _summed(vectors, lambda steps: np.append(steps.sum(axis=0), len(steps)), "long")
    if not len(counted):
        return None
    sums, count, width = counted[:-1], int(counted[-1]), len(counted) - 1
    start = Whitening(count, sums, np.eye(width), np.ones(width), np.ones(width))

    def updates(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting = Spectrum.empty(width), []
        for table in tables:
            if len(table):
                waiting.append(start.centred(_matrix(table.column("steps"))))
            if sum(map(len, waiting)) >= BLOCK:
                own.add(np.concatenate(waiting))
                waiting = []
        if waiting:
            own.add(np.concatenate(waiting))
        yield own.to_table(TaskContext.get().partitionId() % GROUPS)

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([Spectrum.merged(_matrix(table.column("spectrum").combine_chunks()), width).to_table(key[0].as_py())])

    schema = "part int, spectrum array<double>"
    spectra = vectors.mapInArrow(updates, schema).groupBy("part").applyInArrow(merge, schema).orderBy("part").collect()
    basis = np.linalg.qr(Spectrum.merged([np.array(row["spectrum"]) for row in spectra], width).vectors)[0]

    def within(steps: np.ndarray) -> np.ndarray:
        projected = start.centred(steps) @ basis
        return projected.T @ projected

    inner = _summed(vectors, within, "double").reshape(width, width) / count
    variances, turned = np.linalg.eigh(inner)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > width * TINY * max(variances.max(), 0)]
    if not len(order):
        return None
    found = Whitening(count, sums, basis @ turned[:, order], variances[order], variances[order] / np.trace(inner))

    def unit(steps: np.ndarray) -> np.ndarray:
        whitened = found.whiten(steps)
        return whitened.T @ whitened

    found.identity_error = float(np.abs(_summed(vectors, unit, "double").reshape(len(order), -1) / count - np.eye(len(order))).max())
    return found


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project all ``vectors`` (vec_id, embedding) on their principal components, scaled to unit variance.

    Entries are first rounded down to steps of 1/64, so that sums are exact. The
    components are learned from each distinct vector once; all rows are projected,
    repeated ones included. Rows whose vector is NULL, empty or holds an entry that is
    NULL or not finite are left out. All others must have the same length.

    Returns a row for each vector and component (from 1, largest variance first; those
    without variance are missing, so a table of equal vectors gives no rows): vec_id,
    component, n (distinct vectors), deviation (sum of squares of n times the distance
    from the mean in each dimension, exact; NULL beyond 64 bits), whitened, explained
    (share of the variance) and identity_error (see :class:`Whitening`).
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding")).alias("steps"))
    path = run_dir(vectors.sparkSession, "whitening")
    rows.select("steps").distinct().write.parquet(path)
    found = fit_whitening(vectors.sparkSession.read.parquet(path), components)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return rows.where(F.lit(False)).select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, schema.split(", "))))

    @arrow_udf("deviation long, whitened array<double>")
    def project(steps: pa.Array) -> pa.Array:
        batch = _matrix(steps)
        if not len(batch):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        return pa.StructArray.from_arrays([pa.array(found.deviations(batch), pa.int64()), pa.array(found.whiten(batch).tolist(), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    each = rows.select("vec_id", project("steps").alias("found")).select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(share)) for share in found.explained))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
