"""Nearest neighbours by cosine, searched in learned partitions.

A sample of the vectors is linked into a graph of nearest neighbours. The graph is
cut into parts of equal size with few links between them, and a small classifier
learns to tell a vector's part from the vector (Dong et al., "Learning Space
Partitions for Nearest Neighbor Search", 2020). Every row of the table is filed
under its most probable part. A second classifier learns how a vector's neighbours
are spread over the parts; each query goes to its likeliest parts and is compared with
all their rows. How many parts that takes is measured on vectors of the sample that
neither classifier has seen: well separated data need few, data without structure many.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

NEAREST = 5
#: Share of the true neighbours to be found.
RECALL = 0.94
SAMPLE_ROWS = 16_384
GRAPH_LINKS = 10
#: Rows and vectors of the sample for each part at least, and vectors or queries in one task.
PART_ROWS, PART_SAMPLE, BLOCK = 256, 32, 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as a matrix."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def neighbour_graph(unit: np.ndarray, links: int = GRAPH_LINKS) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the links from every vector to its nearest others."""
    links = min(links, len(unit) - 1)
    near = []
    for start in range(0, len(unit), 256):
        closeness = unit[start:start + 256] @ unit.T
        closeness[np.arange(len(closeness)), np.arange(start, start + len(closeness))] = -np.inf
        near.append(np.argpartition(-closeness, links - 1, axis=1)[:, :links])
    return np.repeat(np.arange(len(unit)), links), np.concatenate(near).ravel()


def balanced_parts(a: np.ndarray, b: np.ndarray, size: int, parts: int) -> np.ndarray:
    """Cut a graph into ``parts`` (a power of two) equal parts that few links cross.

    Every part is halved at the median of its slowest-mixing direction: values
    spread along the links until only the difference between two loosely connected
    halves is left.
    """
    part = np.zeros(size, np.int64)
    values = np.random.default_rng(1).standard_normal(size)
    for _ in range(parts.bit_length() - 1):
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = 1 + np.bincount(x, minlength=size) + np.bincount(y, minlength=size)
        total = np.bincount(part, degree)
        for _ in range(60):
            values = (values + np.bincount(x, values[y], size) + np.bincount(y, values[x], size)) / degree
            values -= (np.bincount(part, values * degree) / total)[part]
            values /= np.sqrt(np.bincount(part, values * values * degree) / total + 1e-300)[part]
        order = np.lexsort((values, part))
        counts = np.bincount(part)
        place = np.empty(size, np.int64)
        place[order] = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
        part = part * 2 + (place >= counts[part] / 2)
        values = np.random.default_rng(1).standard_normal(size)
    return part


@dataclass
class Softmax:
    """A linear classifier from vectors to the probability of each part."""

    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        odds = _unit(vectors) @ self.weights + self.offsets
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _fit(unit: np.ndarray, wanted: np.ndarray, rounds: int = 300) -> Softmax:
    """Fit to a distribution over the parts for each vector."""
    model = Softmax(np.zeros((unit.shape[1], wanted.shape[1])), np.zeros(wanted.shape[1]))
    weight_speed, offset_speed = np.zeros_like(model.weights), np.zeros_like(model.offsets)
    for _ in range(rounds):
        error = (wanted - model.probabilities(unit)) / len(unit)
        weight_speed = 0.9 * weight_speed + unit.T @ error - 1e-5 * model.weights
        offset_speed = 0.9 * offset_speed + error.sum(axis=0)
        model.weights += 20 * weight_speed
        model.offsets += 20 * offset_speed
    return model


@dataclass
class Partitions:
    """``filer`` tells where a vector is kept, ``router`` where its neighbours may be. A query
    needs the likeliest parts up to a probability of ``coverage``; ``sizes`` counts the
    sampled vectors of each part."""

    filer: Softmax
    router: Softmax
    sizes: np.ndarray
    coverage: float = 1.0

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.filer.probabilities(vectors).argmax(axis=1)

    def _by_chance(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts from the likeliest to the least likely, and the probability of all before each."""
        probable = self.router.probabilities(vectors)
        order = np.argsort(-probable, axis=1, kind="stable")
        ordered = np.take_along_axis(probable, order, 1)
        return order, np.cumsum(ordered, axis=1) - ordered

    def calibrate(self, unseen: np.ndarray, homes: np.ndarray, recall: float) -> None:
        """Set the coverage that finds ``recall`` of the neighbours of unseen vectors, given the
        neighbours' homes, and two standard errors more, as few vectors tell little."""
        order, before = self._by_chance(unseen)
        needed = np.take_along_axis(before, np.take_along_axis(np.argsort(order, axis=1), homes, 1), 1)
        recall = min(1.0, recall + 2 * (recall * (1 - recall) / len(unseen)) ** 0.5)
        self.coverage = float(np.quantile(needed, recall, method="higher"))

    def to_search(self, vectors: np.ndarray, nearest: int) -> list[np.ndarray]:
        """The parts to search for each query; together they hold more than ``nearest`` rows."""
        order, before = self._by_chance(vectors)
        held = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        return [row[:n] for row, n in zip(order, ((before <= self.coverage) | (held <= nearest)).sum(axis=1), strict=True)]


def nearest_of(unit: np.ndarray, rows: np.ndarray, nearest: int) -> np.ndarray:
    """For each of ``rows`` (places in ``unit``) the places of the nearest other vectors."""
    found = []
    for part in np.array_split(rows, len(rows) // 256 + 1):
        closeness = unit[part] @ unit.T
        closeness[np.arange(len(part)), part] = -np.inf
        found.append(np.argpartition(-closeness, nearest - 1, axis=1)[:, :nearest])
    return np.concatenate(found)


def learn_partitions(vectors: np.ndarray, parts: int, nearest: int = NEAREST, recall: float = RECALL) -> Partitions:
    """Partition the neighbour graph of three quarters of the vectors, fit the two
    classifiers, and measure on the others how far to search."""
    unit = _unit(vectors)
    unseen = np.arange(len(unit)) % 4 == 0
    known = unit[~unseen]
    a, b = neighbour_graph(known)
    filer = _fit(known, np.eye(parts)[balanced_parts(a, b, len(known), parts)])
    homes = filer.probabilities(unit).argmax(axis=1)
    neighbours = np.zeros((len(known), parts))
    np.add.at(neighbours, (a, homes[~unseen][b]), 1)
    router = _fit(known, neighbours / neighbours.sum(axis=1, keepdims=True))
    learned = Partitions(filer, router, np.bincount(homes, minlength=parts))
    learned.calibrate(unit[unseen], homes[nearest_of(unit, np.flatnonzero(unseen), min(nearest, len(unit) - 1))], recall)
    return learned


def _few_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Places of the rows with the ``copies`` least ids of each distinct vector."""
    order = np.lexsort((ids, *vectors.T))
    same = np.concatenate([[False], (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)])
    run_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    return order[np.arange(len(order)) - run_start < copies]


def _search(queries: pa.Table, rows: pa.Table, nearest: int) -> pa.Table:
    """The nearest rows of one block for each query: (query_id, vec_id, score)."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        vectors, asked = _vectors(rows.column("embedding")), _vectors(queries.column("asked"))
        # No query needs more copies of one vector than it has answers, besides itself.
        chosen = _few_copies(ids, vectors, nearest + 1)
        ids, vectors = ids[chosen], vectors[chosen]
        lengths, asked_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
        for start in range(0, len(asked), 256):
            rough = (asked[start:start + 256] / asked_lengths[start:start + 256, None]) @ (vectors / lengths[:, None]).T
            rough[query_ids[start:start + 256, None] == ids[None]] = -np.inf
            last = -np.partition(-rough, min(nearest, len(ids)) - 1, axis=1)[:, min(nearest, len(ids)) - 1]
            q, v = np.nonzero((rough >= last[:, None] - 1e-9) & (rough > -np.inf))
            q += start
            # Equal vectors must score equally: each pair is summed on its own.
            score = (asked[q] * vectors[v]).sum(axis=1) / (asked_lengths[q] * lengths[v])
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            found.append((query_ids[q[rank < nearest]], ids[v[rank < nearest]], score[rank < nearest]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    ["query_id", "vec_id", "score"])


def usable() -> Column:
    """Whether ``embedding`` and ``vec_id`` can take part: not NULL, all components finite, not all zero."""
    vector = F.col("embedding")
    infinite = F.lit(float("inf"))
    return F.coalesce(F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)), F.lit(False))


def parts_for(rows: int, sample_rows: int = SAMPLE_ROWS) -> int:
    """A power of two, since parts are halved."""
    return 1 << max(0, int(min(rows ** 0.5 / 2, rows / PART_ROWS, sample_rows / PART_SAMPLE)).bit_length() - 1)


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, recall: float = RECALL,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Find the nearest rows of ``vectors`` (vec_id, embedding) for those that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; equal scores are ranked by vec_id. About ``recall`` of the true nearest
    rows are found. Rows with the query's own vec_id are no answers. Vectors that are
    NULL, all zero or hold a component that is NULL or not finite take no part. Other
    columns are ignored. An empty table gives no rows.

    The partitions are learned from at most ``sample_rows`` vectors; all rows are filed
    and searched. The number of parts grows with the root of the number of rows, as far as
    the sample has PART_SAMPLE vectors for each. Tables of a few hundred rows have one part.
    """
    clean = vectors.where(usable()).select("vec_id", "embedding", is_query.alias("is_query"))
    parts = parts_for(clean.count(), sample_rows)
    learned = None
    if parts > 1:
        wanted = min(sample_rows, max(SAMPLE_ROWS // 2, parts * PART_SAMPLE))
        sample = clean.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted)
        learned = learn_partitions(_vectors(sample.select("embedding").toArrow().column(0)), parts, nearest, recall)

    @arrow_udf(ArrayType(IntegerType()))
    def parts_of(embeddings: pa.Array, asked: pa.Array) -> pa.Array:
        if parts == 1 or not len(embeddings):
            return pa.array([[0]] * len(embeddings), pa.list_(pa.int32()))
        batch = _vectors(embeddings)
        chosen = learned.to_search(batch, nearest) if asked[0].as_py() else learned.home(batch)[:, None]
        return pa.array([row.tolist() for row in chosen], pa.list_(pa.int32()))

    def dealt(rows: DataFrame, own: str, across: str) -> DataFrame:
        """Each row in its own block, once for every block of the other kind."""
        block = F.pmod(F.xxhash64(rows.columns[0]), F.col(own))
        return rows.join(sizes, "part").select(*rows.columns, block.alias(own),
                                               F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias(across))

    filed = clean.select("vec_id", "embedding", F.explode(parts_of("embedding", F.lit(False))).alias("part"))
    asked = clean.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"),
                                           F.explode(parts_of("embedding", F.lit(True))).alias("part"))
    blocks = [part.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias(name)) for part, name in (
        (filed, "row_blocks"), (asked, "query_blocks"))]
    sizes = F.broadcast(blocks[0].join(blocks[1], "part"))  # a row per part: SAMPLE_ROWS / PART_SAMPLE at most
    key = ("part", "row_blocks", "query_blocks")
    found = (dealt(asked, "query_blocks", "row_blocks").groupBy(*key)
             .cogroup(dealt(filed, "row_blocks", "query_blocks").groupBy(*key))
             .applyInArrow(lambda queries, rows: _search(queries, rows, nearest), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
