"""Prepare the documents table for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with the columns of ``documents``; the last returns the packed pieces.
``run`` writes every stage's result to the shared folder and reads it back, so a
lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.context import read_table, run_dir
from tessera.llm import near_duplicates, packing, passages, quality_classifier, quality_rules


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the voting quality rules find poor."""
    return quality_rules.drop_poor_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted to the ``labels`` table, finds poor.

    It learns from the original documents, since the rules have already removed
    most of the poor ones from ``docs``.
    """
    return quality_classifier.drop_poor_documents(
        docs, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by shingles of five words.

    What is dropped here is lost for training, so the limit is stricter than the
    four-word one that only reports groups.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that several documents share; ``n_chars`` follows the new text."""
    return passages.drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
