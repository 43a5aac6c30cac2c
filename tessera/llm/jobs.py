"""Corpus jobs over whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table
from tessera.llm import (
    bpe,
    html_text,
    licenses,
    near_duplicates,
    nearest_vectors,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    token_counts,
    toxicity,
    whitening,
)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary file ``byte_bpe_50k.json``
    of the folder in ``TOKENIZER_DIR``; see :func:`tessera.llm.bpe.token_digests`."""
    codec = bpe.TextCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), codec)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every stored web page; see :func:`tessera.llm.html_text.page_texts`."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def remove_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of 35 words that occur more than once from every document.

    Returns doc_id, the words before (n_words), the words removed (n_removed)
    and the SHA-256 of the words kept, joined by one space (kept_sha256).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_words = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return passages.remove_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by voting quality rules; see :func:`tessera.llm.quality_rules.document_verdicts`."""
    return quality_rules.document_verdicts(read_table(spark, tables_dir, "documents"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; see :func:`tessera.llm.quality_classifier.score_documents`."""
    return quality_classifier.score_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are near copies; see :func:`tessera.llm.near_duplicates.near_duplicates`."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words, near copies apart; see :func:`tessera.llm.packing.pack_documents`."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, clusters=near_duplicates.near_duplicates(docs))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one; see :func:`tessera.llm.nearest_vectors.nearest_vectors`."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the pieces of ``piece_bpe_32k.model`` in the folder
    in ``TOKENIZER_DIR``; see :mod:`tessera.llm.token_counts`."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), pieces)


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document; see :func:`tessera.llm.licenses.scan_licenses`."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors on their 16 principal components, with unit variance; see :func:`tessera.llm.whitening.whiten_vectors`."""
    return whitening.whiten_vectors(read_table(spark, tables_dir, "embeddings"))


def find_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; see :func:`tessera.llm.toxicity.score_documents`."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
