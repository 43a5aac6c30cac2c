"""Packing of documents into training sequences of a fixed length.

Each document goes where it leaves the least room unused (best fit, longest
documents first), but never next to a document of the same source or of
the same duplicate cluster. A bin carries a bitmap of the sources and one of the duplicate clusters it
holds. Bins are ordered by the room left in them: the search starts at the first
that is large enough and goes on to the next larger until one is compatible.

Documents are dealt at random into shards of bounded size, which are packed
independently. Every shard thus sees the corpus's own mix of lengths and sources,
however common one source is.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import run_dir

CAPACITY = 2_048
SHARD_DOCS = 4_000


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """The (bin, offset) of each item, given its size (1 to ``capacity``), source and cluster.

    Items are taken in the order given. Items of equal source or equal cluster never
    share a bin; None equals nothing.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bits = {c: 1 << i for i, c in enumerate(repeated)}
    held_sources: list[int] = []
    held_clusters: list[int] = []
    by_room: list[tuple[int, int]] = []  # (room left, bin), least room first
    places = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit, cluster_bit = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(by_room, (size, -1))
        while at < len(by_room) and (held_sources[by_room[at][1]] & source_bit or held_clusters[by_room[at][1]] & cluster_bit):
            at += 1
        if at < len(by_room):
            room, chosen = by_room.pop(at)
            held_sources[chosen] |= source_bit
            held_clusters[chosen] |= cluster_bit
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(source_bit)
            held_clusters.append(cluster_bit)
        places.append((chosen, capacity - room))
        if room > size:
            insort(by_room, (room - size, chosen))
    return places


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, shard_docs: int = SHARD_DOCS,
                   clusters: DataFrame | None = None) -> DataFrame:
    """Assign every word of ``docs`` (doc_id, text, source) to a place in a bin of ``capacity`` words.

    Returns one row per piece: doc_id, piece (from 0), first_word and n_words of the
    piece in its document, bin_id, and position, the piece's first place in the bin.
    A document longer than a bin fills whole bins and packs its rest like any other
    document. Documents without words (or with a NULL text) have one row without a
    bin. NULL sources are compatible with all. Repeated rows are packed as separate
    documents, other columns ignored.

    Documents of one duplicate cluster never share a bin. ``clusters`` names them: it
    has doc_id, text_key and component_id as :func:`tessera.llm.near_duplicates.near_duplicates`
    returns them. Without it, or where component_id is NULL, only equal texts are a cluster.
    """
    spark = docs.sparkSession
    staged = f"{run_dir(spark, 'packing')}/sizes"
    docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), F.rand(1).alias("place"),
                F.coalesce(F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long").alias("size")).write.parquet(staged)
    sizes = spark.read.parquet(staged)
    shards = -(-sizes.count() // shard_docs)
    if clusters is not None:
        # Joined to the sizes, so that no text has to move.
        named = clusters.where("component_id IS NOT NULL").select(
            F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.xxhash64("component_id").alias("named")).distinct()
        sizes = (sizes.join(named, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("cluster") == F.col("key")), "left")
                 .withColumn("cluster", F.coalesce("named", "cluster")).drop("id", "key", "named"))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rest", "descending"), ("place", "ascending")])
        column = {name: rows.column(name).to_pylist() for name in rows.column_names}
        fitted = sum(rest > 0 for rest in column["rest"])
        places = best_fit(column["rest"][:fitted], column["source"][:fitted], column["cluster"][:fitted], capacity)
        next_bin = max((chosen for chosen, _ in places), default=-1) + 1
        pieces = []
        for i, (doc_id, size, rest) in enumerate(zip(column["doc_id"], column["size"], column["rest"], strict=True)):
            whole = size // capacity
            for piece in range(whole):
                pieces.append((doc_id, piece, piece * capacity, capacity, next_bin, 0))
                next_bin += 1
            if rest:
                pieces.append((doc_id, whole, whole * capacity, rest, *places[i]))
            elif not size:
                pieces.append((doc_id, 0, 0, 0, None, None))
        first = column["shard"][0] << 32
        columns = list(zip(*pieces, strict=True))
        columns[4] = [None if b is None else first + b for b in columns[4]]
        return pa.table([pa.array(values, kind) for values, kind in zip(
            columns, (rows.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 4), strict=True)],
            ["doc_id", "piece", "first_word", "n_words", "bin_id", "position"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (sizes.withColumn("shard", F.floor(F.col("place") * shards)).withColumn("rest", F.col("size") % capacity)
            .groupBy("shard").applyInArrow(
                pack, f"doc_id {id_type}, piece int, first_word long, n_words long, bin_id long, position long"))
