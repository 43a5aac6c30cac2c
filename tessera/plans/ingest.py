"""Ingestion of stored BibTeX files: entry scan, parse-error report, field
columns, the whole enrichment from raw exports, upload standardisation,
duplicate-file detection, upload duplicates and word counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_dir
from tessera.functions import doi_normalize, int_text, issn_normalize, name_key
from tessera.plans import articles as A
from tessera.sinks.stored import append_output, replace_output, stored_table
from tessera.sources.bibtex import entries_to_columns as fields_to_columns
from tessera.sources.bibtex import scan_bibtex
from tessera.sources.files import body_lines

ENTRY_FIELDS = ["author", "title", "keywords", "abstract", "year", "doi", "issn", "isbn", "journal", "url"]
EXPORT_PUBLISHERS = ["acm", "ieee", "science_direct"]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bib_files")


def bibtex_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every stored file, fields as a map, bad entries flagged."""
    return scan_bibtex(_files(spark, tables_dir))


def bib_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with at least one bad entry: its entries and how many failed."""
    entries = bibtex_scan(spark, tables_dir)
    per_file = entries.groupBy("file_id", "file_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("error").isNotNull()).alias("errors"))
    return per_file.where(F.col("errors") > 0)


def entries_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed entries as one table over the union of all field names.

    The entries are staged, since they are read twice: for the names, then for the rows.
    """
    folder = run_dir(spark, "parsed_entries")
    bibtex_scan(spark, tables_dir).where(F.col("error").isNull()).write.parquet(folder)
    return fields_to_columns(spark.read.parquet(folder))


def entries_as_rows(entries: DataFrame, publisher: F.Column) -> DataFrame:
    """Error-free parsed entries shaped like staged entry rows (publisher, type, fields)."""
    ok = entries.where(F.col("error").isNull())
    return ok.select(
        publisher.alias("publisher"), "file_name", F.col("entry_type"), "cite_key",
        *[F.col("fields").getItem(f).alias(f) for f in ENTRY_FIELDS],
    )


def stage_export_entries(files: DataFrame, staging_path: str) -> DataFrame:
    """Parse the export publishers' *.bib files and stage their entries as Parquet.

    Staging cuts the lineage at the parse, so later steps re-read compact
    columns instead of re-parsing text after a failure.
    """
    picked = files.where(F.col("publisher").isin(EXPORT_PUBLISHERS) & F.col("file_name").endswith(".bib"))
    entries = scan_bibtex(picked).join(
        picked.select("file_id", "publisher"), "file_id", "inner")
    entries_as_rows(entries, F.col("publisher")).write.parquet(staging_path)
    return files.sparkSession.read.parquet(staging_path)


def enrich_bib_files(files: DataFrame, scimago_rank: DataFrame, jcr_rank: DataFrame,
                     work_folder: str, output_path: str) -> DataFrame:
    """Whole flagship job: raw export files and rankings to the written enriched table."""
    staged = stage_export_entries(files, f"{work_folder}/staged_entries")
    enriched = A.enrich_articles(staged, scimago_rank, jcr_rank)
    return replace_output(enriched, output_path)


def enrich_from_bib_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored export files, parsed and enriched, as the new version of the articles at ``target``."""
    work = run_dir(spark, "enrich_from_bib_files")
    return enrich_bib_files(_files(spark, tables_dir), read_table(spark, tables_dir, "scimago_rank"),
                            read_table(spark, tables_dir, "jcr_rank"), work,
                            target or stored_table(spark, "articles_from_files"))


def upload_rows(upload_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardise uploaded files to the ten upload columns.

    Returns (rows, rejected): files whose name does not end in '.bib' are
    rejected whole and listed in ``rejected``; every error-free entry of the
    others gives one row. Nothing is deduplicated.
    """
    ok_name = F.coalesce(F.col("file_name").endswith(".bib"), F.lit(False))
    rejected = upload_files.where(~ok_name).select("file_id", "file_name",
                                                   F.lit("not a .bib file").alias("reason"))
    entries = scan_bibtex(upload_files.where(ok_name)).where(F.col("error").isNull())
    f = F.col("fields")
    rows = entries.select(
        f.getItem("author").alias("author"),
        f.getItem("title").alias("title"),
        f.getItem("keywords").alias("keywords"),
        f.getItem("abstract").alias("abstract"),
        int_text(f.getItem("year")).alias("year"),
        F.col("entry_type").alias("type_publication"),
        doi_normalize(f.getItem("doi")).alias("doi"),
        issn_normalize(f.getItem("issn")).alias("issn"),
        f.getItem("journal").alias("journal"),
        f.getItem("url").alias("url"),
    )
    return rows, rejected


def append_uploads(upload_files: DataFrame, uploads_table: str) -> tuple[DataFrame, DataFrame]:
    """Append a batch of uploaded files' rows to the stored uploads; a rerun appends again.

    Returns the appended rows and the rejected files.
    """
    rows, rejected = upload_rows(upload_files)
    return append_output(rows, uploads_table), rejected


def ingest_uploads(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the rows of the stored upload files to the uploads at ``target`` and return them.

    Files not named *.bib are rejected whole and listed in a report of the run.
    """
    uploads = _files(spark, tables_dir).where(F.col("publisher") == "upload")
    appended, rejected = append_uploads(uploads, target or stored_table(spark, "uploads"))
    rejected.write.parquet(f"{run_dir(spark, 'uploads')}/rejected_files")
    return appended


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content is byte-identical to another file's.

    Candidates are found by grouping a SHA-256 digest (only digests and ids
    are shuffled, with partial counts); the exact comparison then runs on
    candidate files only, grouping by digest and the full body.
    """
    files = _files(spark, tables_dir).select(
        "file_id", "file_name", "body", F.sha2(F.col("body"), 256).alias("_d"))
    repeated = files.groupBy("_d").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_d")
    cand = files.join(repeated, "_d", "left_semi")
    groups = cand.groupBy("_d", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min("file_id").alias("first_file_id"))
    out = cand.join(groups.where(F.col("copies") >= 2), ["_d", "body"], "inner")
    return out.select("file_id", "file_name", "first_file_id", "copies")


def token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each space-separated token (empty tokens included)."""
    tokens = lines.select(F.explode(F.split(F.col(line_col), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_word_counts(files: DataFrame) -> DataFrame:
    return token_counts(files.select(F.explode(body_lines(F.col("body"))).alias("line")))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """One text line per (word, count): the word, a tab, the count."""
    counts.select(F.format_string("%s\t%d", "word", "count").alias("value")).write.text(path)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count tokens over all lines of the stored files, write them as text lines, return them."""
    counts = file_word_counts(_files(spark, tables_dir))
    path = run_dir(spark, "word_count")
    counts.write.parquet(f"{path}/counts")
    stored = spark.read.parquet(f"{path}/counts")
    write_word_counts(stored, f"{path}/text")
    return stored


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens, ties by word ascending; returned in that order."""
    counts = file_word_counts(_files(spark, tables_dir))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)


def upload_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded entries that repeat an enriched article, by DOI or by (title key, year).

    Per upload entry with at least one match: how many enriched articles
    share its DOI (prefix removed, lower case, non-empty) and how many share
    its title name key and year (both present). The enriched side is first
    reduced to one row per key with partial counts, so a key shared by many
    articles costs one row in the join.
    """
    entries = read_table(spark, tables_dir, "bib_entries").where(F.col("publisher") == "upload")
    enriched = A.enriched_articles_frame(spark, tables_dir)
    doi_key = F.lower(doi_normalize(F.col("doi")))
    ups = entries.select("entry_id", "title", int_text("year").alias("year"), "doi",
                         doi_key.alias("_doi"), name_key("title").alias("_tkey")).distinct()
    by_doi = (enriched.select(doi_key.alias("_doi")).where(F.col("_doi").isNotNull() & (F.col("_doi") != ""))
              .groupBy("_doi").agg(F.count(F.lit(1)).alias("by_doi")))
    by_title = (enriched.select(name_key("title").alias("_tkey"), "year")
                .where(F.col("_tkey").isNotNull() & F.col("year").isNotNull())
                .groupBy("_tkey", "year").agg(F.count(F.lit(1)).alias("by_title_year")))
    out = ups.join(by_doi, "_doi", "left").join(by_title, ["_tkey", "year"], "left")
    return out.select(
        "entry_id", "title", "year", "doi",
        F.coalesce(F.col("by_doi"), F.lit(0)).alias("by_doi"),
        F.coalesce(F.col("by_title_year"), F.lit(0)).alias("by_title_year"),
    ).where((F.col("by_doi") > 0) | (F.col("by_title_year") > 0))


def files_from_folders(spark: SparkSession, root: str, publishers: list[str] = EXPORT_PUBLISHERS) -> DataFrame:
    """The '*.bib' files of one sub-folder per publisher under ``root`` as a file table.

    File ids are hashes of (publisher, file name), so they are the same on
    every run and every task retry.
    """
    from tessera.sources.files import folder_scan

    parts = [folder_scan(spark, f"{root.rstrip('/')}/{p}", "*.bib").withColumn("publisher", F.lit(p))
             for p in publishers]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    return files.select(F.xxhash64("publisher", "file_name").alias("file_id"), "publisher", "file_name",
                        F.col("content").alias("body"))


def enrich_from_folders(spark: SparkSession, bib_root: str, scimago_csv: str, jcr_csv: str,
                        work_folder: str, output_path: str) -> DataFrame:
    """The flagship job from export folders and ranking CSV files to the written enriched table."""
    files = files_from_folders(spark, bib_root)
    scimago = A.read_ranking_csv(spark, scimago_csv, A.SCIMAGO_CSV_COLUMNS)
    jcr = A.read_ranking_csv(spark, jcr_csv, A.JCR_CSV_COLUMNS)
    return enrich_bib_files(files, scimago, jcr, work_folder, output_path)
