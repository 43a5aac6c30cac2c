"""Stored tables with one row per key that batches update in place.

The files are partitioned by a hash of the key, so a batch reads and rewrites only the
partitions that hold its keys. Of all rows ever sent for a key the best one stays, by a
fixed order; the table is therefore the same for any order and division of the batches,
and sending a batch twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks.stored import finished_folders, matching_paths

BUCKETS = 64


def bucket_of(keys: list[str], buckets: int = BUCKETS) -> Column:
    """The partition of a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, target: str, schema: str, keys: list[str]) -> DataFrame:
    """The rows of a stored table; none if no batch has been written yet."""
    if not matching_paths(spark, f"{target}/_bucket=*"):
        return spark.createDataFrame([], schema)
    # A partition whose last row has moved away keeps one row without a key.
    rows = spark.read.schema(f"{schema}, _bucket int").parquet(target).dropna(subset=keys)
    return rows.select(*(column.split()[0] for column in schema.split(", ")))


def keep_best(batch: DataFrame, target: str, keys: list[str], order: list[str], stage: str, latest: bool = False,
              partition_by: tuple[str, ...] = (), buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table at ``target``, keeping each key's first row by ``order`` (the last one if ``latest``).

    Rows with a NULL key are ignored; NULL comes first in the order. Below the hash of the
    key the table may be partitioned by further columns, and a row moves when their values
    change. Partitions without a changed row keep their files. The number of ``buckets``
    must stay the same for a table; many keep merges small, few keep files large.

    The new contents are first written to ``stage``, which must be a folder of this batch
    alone. A run that fails while files are being exchanged can so be repeated with the
    same ``stage`` and finish the exchange, even if the old files are gone.
    """
    spark, schema = batch.sparkSession, batch.schema
    places = ["_bucket", *partition_by]
    if not finished_folders(spark, f"{stage}/contents"):
        best = F.max if latest else F.min
        rest = [c for c in batch.columns if c not in {*keys, *order}]
        ranked = (batch.dropna(subset=keys).groupBy(*keys).agg(best(F.struct(*order, *rest)).alias("_row"))
                  .select(*keys, "_row.*").select(*batch.columns).withColumn("_bucket", bucket_of(keys, buckets)))
        stored = spark.createDataFrame([], schema).withColumn("_bucket", F.lit(0))
        if matching_paths(spark, f"{target}/_bucket=*"):
            touched = [row[0] for row in ranked.select("_bucket").distinct().collect()]  # at most one per bucket
            stored = spark.read.schema(ranked.schema).parquet(target).where(F.col("_bucket").isin(touched))
        old = stored.select(*keys, F.struct(*order).alias("_old_order"), F.struct(*places).alias("_old_place"))
        better = F.struct(*order) > F.col("_old_order") if latest else F.struct(*order) < F.col("_old_order")
        ranked.join(old, keys, "left").where(F.col("_old_order").isNull() | better).drop("_old_order").write.mode("overwrite").parquet(f"{stage}/changes")
        changes = spark.read.parquet(f"{stage}/changes")
        new = changes.select(*ranked.columns)
        left = changes.where("_old_place IS NOT NULL").select("_old_place.*").distinct()
        affected = new.select(*places).union(left).distinct().select(*(F.col(c).alias(f"_in_{c}") for c in places))
        same_place = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in places))
        kept = stored.dropna(subset=keys).join(affected, same_place, "left_semi").join(new.select(*keys), keys, "left_anti")
        emptied = left.select(*(F.col(c) if c in places else F.lit(None).cast(ranked.schema[c].dataType).alias(c) for c in ranked.columns))
        contents = kept.select(*ranked.columns).unionByName(new).unionByName(emptied)
        contents.write.mode("overwrite").parquet(f"{stage}/contents")
    (spark.read.parquet(f"{stage}/contents").repartition(*places).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*places).parquet(target))
