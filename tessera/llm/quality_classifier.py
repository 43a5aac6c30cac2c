"""A text quality classifier: a support vector machine on naive Bayes features.

A text is described by the set of n-grams it holds: single words, and runs of one
to three word shapes (case, marks, digits, and whether a word repeats the one
before). Each n-gram's indicator is scaled by the log ratio of its counts in the
two classes, as in naive Bayes; a linear model with hinge loss is then fitted to
the scaled indicators by dual coordinate descent (Wang and Manning, 2012; Hsieh
et al., 2008).

The model is fitted on a bounded sample of the labelled texts and scores all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from tessera.llm.words import Words, batches, mixed

FEATURE_BITS = 18
MAX_TRAINING_TEXTS = 6_000

_BYTES = np.arange(256)
UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER = ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))


def _shapes(words: Words) -> np.ndarray:
    """A number below 128 for the look of each word."""
    def count(kind: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0], np.cumsum(kind[words.bytes], dtype=np.int32)])
        return so_far[words.ends] - so_far[words.starts]

    upper, lower, digits = count(UPPER), count(LOWER), count(DIGIT)
    marks = np.minimum(words.ends - words.starts - upper - lower - digits, 3)
    case = np.select([upper + lower == 0, upper == 0, (upper == 1) & (lower > 0), lower == 0], [0, 1, 2, 3], 4)
    again = np.zeros(len(marks), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    return case * 16 + marks * 4 + (digits > 0) * 2 + again


def ngram_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts: (index of the text, feature number), sorted."""
    words = Words(texts)
    shapes = _shapes(words).astype(np.uint64) + np.uint64(1)
    found = [(words.text, words.hashes)]
    run = np.zeros(len(shapes), np.uint64)
    for n in range(3):
        run = run[:len(shapes) - n] * np.uint64(128) + shapes[n:] if len(shapes) > n else run[:0]
        inside = words.text[:len(run)] == words.text[n:n + len(run)]
        found.append((words.text[:len(run)][inside], mixed(run[inside])))
    pairs = np.concatenate([text.astype(np.int64) << FEATURE_BITS | (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                            for text, grams in found])
    pairs = np.unique(pairs)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class Model:
    """Weights of the scaled indicators, already multiplied by the scales, and the offset."""

    weights: np.ndarray
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Between 0 and 1; above 0.5 on the side of label 1."""
        text, grams = ngram_sets(texts)
        length = np.sqrt(np.maximum(np.bincount(text, minlength=len(texts)), 1))
        margins = np.bincount(text, self.weights[grams], len(texts)) / length + self.offset
        return 1 / (1 + np.exp(-np.clip(2 * margins, -30, 30)))


def fit(grams: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0, cost: float = 1.0, rounds: int = 30) -> Model:
    """Fit to sets of feature numbers labelled 0 or 1.

    Errors cost the rarer class more, in inverse proportion to its size. With
    fewer than two classes there is nothing to learn, and every text scores on
    the side of the only label, or 0.5 without any.
    """
    size = 1 << FEATURE_BITS
    signs = np.where(labels == 1, 1.0, -1.0)
    if len(set(signs)) < 2:
        return Model(np.zeros(size), float(signs[0]) if len(signs) else 0.0)
    counts = [smoothing + np.bincount(np.concatenate([g for g, s in zip(grams, signs, strict=True) if s == side]), minlength=size)
              for side in (1.0, -1.0)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    rows = [ratios[g] / max(1.0, len(g)) ** 0.5 for g in grams]
    norms = np.array([r @ r + 1 for r in rows])
    most = cost * np.where(signs > 0, len(signs) / (2 * (signs > 0).sum()), len(signs) / (2 * (signs < 0).sum()))
    weights, offset, duals = np.zeros(size), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[grams[i]] @ rows[i] + offset) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), most[i])
            step = (new - duals[i]) * signs[i]
            if step:
                weights[grams[i]] += step * rows[i]
                offset += step
                moved = max(moved, abs(step))
                duals[i] = new
        if moved < 1e-3:
            break
    return Model((weights * ratios).astype(np.float32), offset)


@arrow_udf(BinaryType())
def _packed_ngrams(texts: pa.Array) -> pa.Array:
    packed = []
    for batch in batches(texts):
        text, grams = ngram_sets(batch)
        packed += [part.astype(np.int32).tobytes() for part in np.split(grams, np.searchsorted(text, np.arange(1, len(batch))))]
    return pa.array(packed[:len(texts)], pa.binary())


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> Model:
    """Fit a model to ``labels`` (doc_id, quality) of texts in ``docs`` (doc_id, text).

    At most ``max_texts`` labelled texts are used, chosen by a hash of their id.
    Labels other than 0 and 1 and ids that are NULL don't count; of a repeated id
    one row is used, and a NULL text counts as empty.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_texts))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
            .select("doc_id", "quality", _packed_ngrams("text").alias("grams")).collect())
    rows.sort(key=lambda row: row["doc_id"])
    return fit([np.frombuffer(row["grams"], np.int32) for row in rows], np.array([row["quality"] for row in rows]))


def scorer(docs: DataFrame, model: Model) -> Column:
    """A column with the score of ``docs.text``: 0 to 1, higher where label 1 is likelier.
    A NULL text scores as an empty one."""

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(batch) for batch in batches(texts)]), pa.float64())

    return score(docs["text"])


def _held_out() -> Column:
    """Ids (as text) whose crc32 leaves 1 when divided by 3: no model learns from their labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never sees a third of the labels.

    Predictions for the documents held out can thus be measured against their
    labels. Returns doc_id, held_out, score and predicted (1 if the score is at
    least 0.5) for every row, repeated ones included.
    """
    model = train(docs, labels.where(~_held_out()))
    return (docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), scorer(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_poor_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, with their columns unchanged, by a
    model fitted to the texts in ``labelled``; the same labels are held out."""
    return docs.where(scorer(docs, train(labelled, labels.where(~_held_out()))) >= 0.5)
