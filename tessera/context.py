"""Session helpers: reading named tables and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared folder, since a machine-local one
    would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ship_by_value(module) -> None:
    """Send the functions of ``module`` to executors by value.

    Functions that run inside tasks (Arrow batch parsers, user row
    functions) are then pickled with their code, so executors need no
    installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def spread_narrow_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute a scan that arrives in fewer splits than the cluster has cores.

    A table stored as one small file arrives as a single split, so row-heavy
    work on it (JSON decoding, regex cleaning) would run in one task. Such a
    scan is spread round-robin over ``min_partitions`` (default: the
    session's parallelism). A scan that is already wide is returned as is, so
    large inputs never pay for the extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def default_parallelism(spark: SparkSession) -> int:
    """The number of tasks to aim for: the shuffle partition setting when it is a
    number, else the cluster's default parallelism."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
