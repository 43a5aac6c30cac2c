"""Groups of documents whose texts are near copies of each other.

Two documents are linked if their sets of shingles (runs of words, four unless the
caller says otherwise) have a Jaccard similarity of at least 0.8; a group is
everything that links reach. Longer shingles make the same limit stricter, since
one changed word then touches more of them.

Candidates come from MinHash tables with tensored keys. A plain scheme of L tables
needs L separate sets of hash functions. Here there are two small collections of
half keys, and each table's key joins one half key of either collection: HALVES
half keys on each side give HALVES squared tables.

Everything is done once per distinct shingle set, so exact copies cost nothing,
however many there are. Sets that share a table key form a canopy around the
least of them. Full sets then confirm the links, in two steps:

1. Every set of a canopy is compared with its centre. This is linear, and
   connects a dense group of near copies through its centre.
2. Only sets that differ from their centre are compared with all members of the
   canopy, block by block, so that no link between different texts is lost and
   no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from tessera.context import default_parallelism, run_dir
from tessera.llm.words import Words, batches, mixed, rolling
from tessera.operators.graph import connected_components

SHINGLE_WORDS = 4
SIMILARITY = 0.8
#: MinHash values in a half key, and half keys in each collection. Two sets of
#: similarity 0.8 share none of the 121 keys with a chance of 0.0007, of 0.85 with 0.00006.
ROWS, HALVES = 3, 11
BLOCK = 2_000
BITMAP_BITS = 1 << 25
HASH_BITS = 44
SEEDS = mixed(np.arange(1, 2 * ROWS * HALVES + 2, dtype=np.uint64))


def shingle_sets(texts: list[bytes], shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: (index of the text, hash), sorted by both.

    A-Z are lower-cased. A text shorter than a shingle has one, all of it.
    Hashes have 44 bits, enough to tell the shingles of two texts apart.
    """
    words = Words([t.lower() for t in texts])
    first, hashes = words.runs(shingle_words)
    sizes = np.diff(words.firsts)
    short = np.flatnonzero((sizes > 0) & (sizes < shingle_words))
    whole = rolling(words.hashes, words.firsts[short], words.firsts[short + 1])
    text = np.concatenate([words.text[first], short]).astype(np.uint64)
    found = np.unique(text << np.uint64(HASH_BITS) | np.concatenate([hashes, whole]) >> np.uint64(64 - HASH_BITS))
    return (found >> np.uint64(HASH_BITS)).astype(np.int64), found & np.uint64((1 << HASH_BITS) - 1)


SKETCH = StructType([StructField("node", LongType()), StructField("n_shingles", LongType()),
                     StructField("left", ArrayType(LongType())), StructField("right", ArrayType(LongType()))])


def _sketch(shingle_words: int):
    """A column function from a text to a hash of its shingle set (NULL if empty), the set's size and the half keys."""
    @arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in batches(texts):
            text, shingles = shingle_sets(batch, shingle_words)
            sizes = np.bincount(text, minlength=len(batch))
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            nodes = np.zeros(len(batch), np.uint64)
            halves = np.zeros((2 * HALVES, len(batch)), np.uint64)
            if len(full):
                nodes[full] = mixed(np.add.reduceat(mixed(shingles ^ SEEDS[-1]), starts))
                for i, seed in enumerate(SEEDS[:-1]):
                    least = np.minimum.reduceat(mixed(shingles ^ seed), starts)
                    halves[i // ROWS, full] = mixed(halves[i // ROWS, full] + least)
            flat = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(side.T).view(np.int64).ravel()), HALVES)
                    .cast(pa.list_(pa.int64())) for side in (halves[:HALVES], halves[HALVES:])]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(nodes.view(np.int64), mask=sizes == 0), pa.array(sizes.astype(np.int64)), *flat],
                names=[f.name for f in SKETCH]))
        return pa.concat_arrays(parts)

    return sketch


def _sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(p, np.uint64) for p in packed.to_pylist()]


@arrow_udf(DoubleType())
def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Similarity of packed shingle sets."""
    shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(_sets(a), _sets(b), strict=True)]
    return pa.array([n / (total - n) for n, total in shared], pa.float64())


def _block_links(rows: pa.Table) -> pa.Table:
    """Links between the sets to check and the members in one pair of blocks.

    A link is left out if others already connect its ends.
    """
    nodes, checked = rows.column("node").to_numpy(), rows.column("checked").to_numpy(zero_copy_only=False)
    sets = _sets(rows.column("shingles"))
    members = np.flatnonzero(~checked)
    sizes = np.array([len(s) for s in sets])
    links = []
    if len(members):
        found, places = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
        starts = np.cumsum(sizes[members]) - sizes[members]
        tree = {node: node for node in nodes.tolist()}

        def root(node: int) -> int:
            while tree[node] != node:
                tree[node] = node = tree[tree[node]]
            return node

        for i in np.flatnonzero(checked):
            held = np.zeros(len(found), np.int32)
            held[np.searchsorted(found, sets[i][np.isin(sets[i], found, assume_unique=True)])] = 1
            shared = np.add.reduceat(held[places], starts)
            for member in nodes[members[_alike(shared, sizes[i] + sizes[members])]].tolist():
                a, b = root(int(nodes[i])), root(member)
                if a != b:
                    tree[a] = b
                    links.append((int(nodes[i]), member))
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def _alike(shared, total):
    """100 * intersection >= 80 * union, in whole numbers."""
    return 100 * shared >= round(100 * SIMILARITY) * (total - shared)


class HashFilter:
    """Tells whether a 64-bit hash may be in column ``name`` of ``rows``.

    Hashes are looked up in a bitmap of fixed size, so that most rows without a
    partner are dropped before a join has to move them. The join itself must follow.
    """

    def __init__(self, rows: DataFrame, name: str):
        place = F.pmod(F.col(name), F.lit(BITMAP_BITS))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        found = rows.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
        bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
        self.bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    def look_up(self, hashes: pa.Array) -> pa.Array:
        places = hashes.to_numpy(zero_copy_only=False) % BITMAP_BITS
        return pa.array((self.bitmap.value[places >> 6] >> (places & 63) & 1).astype(bool))


def _packed_shingles(wanted: HashFilter, shingle_words: int):
    """A column function from (hash of a text, text) to its packed shingle set; NULL where the hash is not wanted."""
    @arrow_udf(BinaryType())
    def pack(keys: pa.Array, texts: pa.Array) -> pa.Array:
        chosen = wanted.look_up(keys)
        packed = []
        for batch in batches(texts.filter(chosen)):
            text, shingles = shingle_sets(batch, shingle_words)
            packed += [part.tobytes() for part in np.split(shingles, np.searchsorted(text, np.arange(1, len(batch))))][:len(batch)]
        place = np.cumsum(chosen.to_numpy(zero_copy_only=False)) - 1
        return pa.array(packed, pa.binary()).take(pa.array(place, mask=~chosen.to_numpy(zero_copy_only=False)))

    return pack


def _canopies(sketches: DataFrame, folder: str) -> DataFrame:
    """(node, centre) for every set that shares a table key with another; centres included."""
    spark = sketches.sparkSession
    # Each set becomes HALVES ** 2 rows below, so small as the sketches are, all tasks share them.
    sets = (sketches.where("node IS NOT NULL").repartition(default_parallelism(spark), "node").groupBy("node")
            .agg(F.any_value("left").alias("left"), F.any_value("right").alias("right")))
    keys = (sets.select("node", "right", F.posexplode("left").alias("i", "a"))
            .select("node", "i", "a", F.posexplode("right").alias("j", "b"))
            .select("node", F.xxhash64("i", "a", "j", "b").alias("key")))
    keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where(
        "centre < last").select("key", "centre").write.parquet(f"{folder}/centres")
    centres = spark.read.parquet(f"{folder}/centres")
    may_match = arrow_udf(HashFilter(centres, "key").look_up, BooleanType())
    keys.where(may_match("key")).join(centres, "key").select("node", "centre").distinct().write.parquet(f"{folder}/canopies")
    return spark.read.parquet(f"{folder}/canopies")


def _links(canopies: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """(src, dst) of similar sets, enough of them to connect all that are linked."""
    spark = canopies.sparkSession
    centres = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("central"))
    near = F.col("similarity") >= SIMILARITY - 1e-12
    canopies.join(sets, "node").join(centres, "centre").select(
        "node", "centre", jaccard("shingles", "central").alias("similarity")).select(
        "node", "centre", near.alias("near")).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    to_centre = compared.where("near AND node <> centre").select(F.col("node").alias("src"), F.col("centre").alias("dst"))

    sizes = (compared.groupBy("centre").agg(F.count("*").alias("members"), F.count_if(~F.col("near")).alias("others"))
             .where("others > 0").select("centre", F.ceil(F.col("members") / BLOCK).alias("blocks"),
                                         F.ceil(F.col("others") / BLOCK).alias("other_blocks")))
    sized = compared.join(sizes, "centre")

    def dealt(rows: DataFrame, own: str, across: str, checked: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other kind."""
        block, others = F.pmod(F.xxhash64("node"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(across) - 1))
        return rows.select("node", "centre", F.lit(checked).alias("checked"), block.alias(own), others.alias(across))

    groups = dealt(sized, "blocks", "other_blocks", False).unionByName(
        dealt(sized.where(~F.col("near")), "other_blocks", "blocks", True))
    within = (groups.join(sets, "node").groupBy("centre", "blocks", "other_blocks")
              .applyInArrow(_block_links, "src long, dst long"))
    return to_centre.unionByName(within)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to its group of near copies.

    Returns doc_id, text_key (a hash of the text), n_shingles, component_id (the
    least doc_id of the group) and kept. Of each group one document is kept, the
    one with the least doc_id. Texts that are NULL or hold no word are linked with
    nothing and kept. A NULL doc_id comes after all others; a group without any id
    has a NULL component_id. Rows equal in doc_id and text share their verdict.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    keyed.select("doc_id", "text_key", _sketch(shingle_words)("text").alias("sketch")).select("doc_id", "text_key", "sketch.*").write.parquet(
        f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    canopies = _canopies(sketches, folder)
    sketches.join(canopies.select("node").distinct(), "node").groupBy("node").agg(F.min("text_key").alias("text_key")).write.parquet(
        f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    shingles = _packed_shingles(HashFilter(wanted, "text_key"), shingle_words)("text_key", "text").alias("shingles")
    (keyed.select("text_key", shingles).where("shingles IS NOT NULL").join(wanted, "text_key").select("node", "shingles")
     .dropDuplicates(["node"]).write.parquet(f"{folder}/sets"))
    _links(canopies, spark.read.parquet(f"{folder}/sets"), folder).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    clusters = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    this = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    groups = (sketches.where("node IS NOT NULL").groupBy("node").agg(F.min(this).alias("least"))
              .join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node")))
    groups.select("node", "cluster").join(
        groups.groupBy("cluster").agg(F.min("least").alias("least")), "cluster").select("node", "least").write.parquet(f"{folder}/groups")
    return (sketches.select("doc_id", "text_key", "node", "n_shingles").join(spark.read.parquet(f"{folder}/groups"), "node", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
                    (F.col("node").isNull() | (this == F.col("least"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged.

    Rows equal in doc_id and text count as one document.
    """
    kept = near_duplicates(docs, shingle_words).where("kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(own, F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return (rows.join(kept.withColumnsRenamed({"id": "kept_id", "key": "kept_key"}),
                      F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")))
            .dropDuplicates(["id", "key"]).select("doc.*"))
