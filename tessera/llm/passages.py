"""Removal of word passages that occur more than once in a corpus.

Every run of ``window`` consecutive words of a document gets a Rabin-Karp hash.
Spark counts the hashes of the whole corpus; each word that lies in a window
with a repeated hash is removed, so overlapping windows merge into one maximal
cut.

How the work is laid out:

1. Documents are packed into chunks of a few MB and written once, so that later
   steps see the same chunks whatever executors are lost.
2. A chunk sends each of its distinct window hashes once, sorted and packed per
   hash range. A passage that sits in a third of all documents thus reaches the
   count once per chunk, not once per document.
3. The count of a hash range answers each chunk with one bit per hash.
4. Chunks are joined with their answers and cut their documents.

Hashes have 64 bits: of N windows in the corpus, a window is matched wrongly
with a chance of N / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.context import default_parallelism, run_dir
from tessera.llm.words import Words

WINDOW = 35
CHUNK_BYTES = 2_000_000
#: Bytes of text whose windows are counted in one group.
RANGE_BYTES = 16_000_000


def ranges_for(text_bytes: int, parallelism: int) -> int:
    """The number of hash ranges for a corpus: groups stay of one size, however much text there is."""
    return max(parallelism, -(-text_bytes // RANGE_BYTES))


def _range_edges(sorted_hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges begins and the last ends."""
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, limits), [len(sorted_hashes)]])


def _pack(sorted_hashes: np.ndarray) -> bytes:
    """Differences of sorted hashes, all first bytes, then all second bytes and so
    on: the high bytes are zeros, which the shuffle compresses away."""
    gaps = np.diff(sorted_hashes, prepend=np.uint64(0))
    return gaps.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(planes).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _texts(rows: pa.Array, text: str) -> list[bytes]:
    """The text of each row of one chunk as UTF-8; empty for NULL."""
    return [t or b"" for t in rows.field(text).cast(pa.binary()).to_pylist()]


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW,
                             chunk_bytes: int = CHUNK_BYTES, hash_ranges: int | None = None) -> DataFrame:
    """Cut every word out of ``docs`` that lies in a repeated run of ``window`` words.

    A run counts as repeated if the same words also start at any other place, be
    it in the same document. Windows are judged on the input, so all copies go.

    Returns all rows with their columns in a struct ``doc``, in which ``text``
    has lost the repeated passages, and with ``n_words`` and ``n_removed``. What
    is left of a cut text is its remaining stretches joined by one space; an
    uncut text is unchanged. A NULL text stays NULL and has no words. Repeated
    rows count as separate documents, other columns may hold or be called anything.

    ``hash_ranges`` is the number of groups in which windows are counted (default: one
    for RANGE_BYTES of text). A group takes about 50 bytes of a task's memory for each
    of its windows. An empty table gives no rows.
    """
    spark = docs.sparkSession
    chunked = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("rows", T.ArrayType(docs.schema))])

    def into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = batch.to_struct_array()
            sizes = np.cumsum(np.array([1 + (n or 0) for n in pc.binary_length(batch.column(text)).to_pylist()]))
            first = 0
            while first < len(rows):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + chunk_bytes)))
                part = rows[first:last]
                yield pa.record_batch([pa.array([chunk], pa.int64()), pa.ListArray.from_arrays([0, len(part)], part)],
                                      ["chunk", "rows"])
                chunk, first = chunk + 1, last

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch.column("chunk").to_pylist(), batch.column("texts"), strict=True):
                _, hashes = Words([t or b"" for t in texts.values.cast(pa.binary()).to_pylist()]).runs(window)
                found = np.unique(hashes)
                edges = _range_edges(found, ranges)
                full = np.flatnonzero(np.diff(edges))
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array(np.full(len(full), chunk), pa.int64()),
                                       pa.array([_pack(found[edges[i]:edges[i + 1]]) for i in full], pa.binary())],
                                      ["hash_range", "chunk", "hashes"])

    def count(table: pa.Table) -> pa.Table:
        parts = [_unpack(p) for p in table.column("hashes").to_pylist()]
        found = np.concatenate(parts)
        ordered = np.sort(found)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        marks = []
        for part in parts:
            at = np.searchsorted(repeated, part)
            hit = repeated[np.minimum(at, len(repeated) - 1)] == part if len(repeated) else np.zeros(len(part), bool)
            marks.append(np.packbits(hit).tobytes() if hit.any() else None)
        answer = pa.table({"chunk": table.column("chunk"), "hash_range": table.column("hash_range"),
                           "marks": pa.array(marks, pa.binary())})
        return answer.filter(pc.is_valid(answer.column("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows, answers = batch.column("rows")[row].values, batch.column("answers")[row].as_py() or []
                words = Words(_texts(rows, text))
                starts, hashes = words.runs(window)
                found, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
                repeated, edges = times > 1, _range_edges(found, ranges)
                for answer in answers:
                    first, last = edges[answer["hash_range"]:answer["hash_range"] + 2]
                    repeated[first:last] |= np.unpackbits(np.frombuffer(answer["marks"], np.uint8), count=last - first).astype(bool)
                yield _cut_chunk(rows, text, words, starts[repeated[at]], window)

    staged = f"{run_dir(spark, 'passages')}/chunks"
    docs.mapInArrow(into_chunks, chunked).write.option("compression", "zstd").parquet(staged)
    chunks = spark.read.schema(chunked).parquet(staged)
    ranges = hash_ranges or ranges_for(chunks.count() * chunk_bytes, default_parallelism(spark))
    hashes = chunks.select("chunk", F.col("rows")[text].alias("texts")).mapInArrow(
        hash_windows, "hash_range int, chunk long, hashes binary")
    marks = hashes.groupBy("hash_range").applyInArrow(count, "chunk long, hash_range int, marks binary")
    answers = marks.groupBy("chunk").agg(F.collect_list(F.struct("hash_range", "marks")).alias("answers"))
    return chunks.join(answers, "chunk", "left").select("rows", "answers").mapInArrow(
        cut, T.StructType([T.StructField("doc", docs.schema), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())]))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``, their ``text`` without repeated passages and ``n_chars`` to match."""
    cut = remove_repeated_passages(docs).select("doc.*")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def _cut_chunk(rows: pa.StructArray, text: str, words: Words, repeated: np.ndarray, window: int) -> pa.RecordBatch:
    """The documents of a chunk without the words that repeated windows cover."""
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + window, -1)
    gone = np.cumsum(steps)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    removed = before[words.firsts[1:]] - before[words.firsts[:-1]]
    texts = rows.field(text)
    if removed.any():
        new = texts.to_pylist()
        for i in np.flatnonzero(removed):
            first, last = words.firsts[i:i + 2]
            kept = np.concatenate([[False], ~gone[first:last], [False]])
            edges = np.flatnonzero(kept[1:] != kept[:-1]) + first
            new[i] = b" ".join(words.data[words.starts[a]:words.ends[b - 1]]
                               for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        texts = pa.array(new, texts.type)
    fields = list(rows.type)
    doc = pa.StructArray.from_arrays([texts if f.name == text else rows.field(i) for i, f in enumerate(fields)], fields=fields)
    return pa.record_batch([doc, pa.array(np.diff(words.firsts), pa.int64()), pa.array(removed, pa.int64())],
                           ["doc", "n_words", "n_removed"])
