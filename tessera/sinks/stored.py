"""Outputs that live between runs of a job.

Nothing is ever deleted: a run adds a folder of its own. Replacing an output adds a
newer version, which readers then take; appending adds rows. A run that fails
half-way leaves no rows behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.context import shared_dir


def stored_table(spark: SparkSession, name: str) -> str:
    """The default place of an output: a folder under the cluster's shared one."""
    return f"{shared_dir(spark)}/tables/{name}"


def replace_output(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the new version of the output at ``target`` and return it."""
    folder = f"{target}/version={time.time_ns()}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path pattern fits, in the order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of a path pattern that Spark has finished writing."""
    return [mark.rsplit("/", 1)[0] for mark in matching_paths(spark, f"{pattern}/_SUCCESS")]


def current_output(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a replaced output, which may be empty."""
    versions = finished_folders(spark, f"{target}/version=*")
    if not versions:
        raise FileNotFoundError(f"no version of {target}")
    return spark.read.parquet(max(versions, key=lambda folder: int(folder.rsplit("=", 1)[1])))


def append_output(df: DataFrame, target: str) -> DataFrame:
    """Append ``df`` to the table at ``target`` and return the appended rows only."""
    folder = f"{target}/run={uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """All rows ever appended to ``target``."""
    return spark.read.parquet(target).drop("run")
