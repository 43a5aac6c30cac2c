"""File sources: whole files of a folder, delimited text and plain lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def folder_scan(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    """Regular files directly in ``folder`` (optionally matching a name glob) as
    (file_name, size_bytes, content).

    Contents are read as whole files, one file per row, by Spark's binary file
    source and decoded as UTF-8 on the executors. Spark reads nothing for a
    zero-length file, so the file index's own listing (names only, the same
    listing Spark keeps on the driver to plan the scan) is joined back to
    report empty files with size 0. Subfolders are not entered.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "false")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load(folder)
    listed = spark.createDataFrame([(p.rstrip("/").rsplit("/", 1)[-1],) for p in files.inputFiles()],
                                   "_name string")
    read = files.select(F.col("_metadata.file_name").alias("_name"), F.col("length").alias("size_bytes"),
                        F.decode(F.col("content"), "UTF-8").alias("content"))
    out = listed.join(read, "_name", "left")
    # Names are URI-encoded; a literal '+' must survive the decoding.
    name = F.url_decode(F.replace(F.col("_name"), F.lit("+"), F.lit("%2B")))
    return out.select(name.alias("file_name"),
                      F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
                      F.coalesce(F.col("content"), F.lit("")).alias("content"))


def csv_scan(spark: SparkSession, path: str, sep: str = ";", header: bool = True) -> DataFrame:
    """Delimited UTF-8 text with a header row; every column read as text. Quoted values may hold line breaks."""
    return spark.read.csv(path, sep=sep, header=header, escape='"', inferSchema=False, multiLine=True)


def csv_scan_declared(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Headerless delimited text with declared column names and types.

    Declaring text columns keeps codes such as postal or account numbers
    with their leading zeros; an empty field reads as NULL.
    """
    return spark.read.schema(schema).csv(path, sep=sep, header=False, escape='"')


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def body_lines(body: F.Column) -> F.Column:
    """Lines of a text: a line ends at '\\n', '\\r\\n' or '\\r'; a last line without
    an end counts; an empty text has no lines."""
    parts = F.split(body, "\r\n|\r|\n", -1)
    ends_with_break = body.rlike("[\r\n]$")
    return (F.when(body == F.lit(""), F.array().cast("array<string>"))
            .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))
