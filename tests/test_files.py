"""Folder scans and delimited text with files written by the test."""

from __future__ import annotations

import os

from tessera.sources.files import csv_scan_declared, folder_scan


def test_folder_scan(spark, tmp_path):
    folder = tmp_path / "exports"
    (folder / "nested").mkdir(parents=True)
    (folder / "a.bib").write_text("@misc{k,title={Á}}\r\n", encoding="utf-8")
    (folder / "acm - Copia.bib").write_text("x", encoding="utf-8")
    (folder / "empty.bib").write_text("", encoding="utf-8")
    (folder / "a+b.bib").write_text("y", encoding="utf-8")
    (folder / "notes.txt").write_text("skip me", encoding="utf-8")
    (folder / "nested" / "deep.bib").write_text("not scanned", encoding="utf-8")
    got = {r.file_name: (r.size_bytes, r.content) for r in folder_scan(spark, str(folder), "*.bib").collect()}
    assert got == {"a.bib": (len("@misc{k,title={Á}}\r\n".encode()), "@misc{k,title={Á}}\r\n"),
                   "acm - Copia.bib": (1, "x"), "empty.bib": (0, ""), "a+b.bib": (1, "y")}
    assert len(folder_scan(spark, str(folder)).collect()) == 5


def test_declared_text_columns_keep_leading_zeros(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("000123;Ana;;x\n045;  Rui ;M;\n", encoding="utf-8")
    rows = csv_scan_declared(spark, str(path), "code string, name string, manager string, kind string").collect()
    assert [tuple(r) for r in rows] == [("000123", "Ana", None, "x"), ("045", "  Rui ", "M", None)]
    assert os.path.exists(path)


def test_headed_csv_keeps_text(spark, tmp_path):
    from tessera.sources.files import csv_scan

    path = tmp_path / "rank.csv"
    path.write_text('Full Journal Title;Journal Impact Factor\n"MAPS; AND RIVERS";3,0\nCloud Notes;Not Available\n',
                    encoding="utf-8")
    df = csv_scan(spark, str(path))
    assert df.columns == ["Full Journal Title", "Journal Impact Factor"]
    assert [tuple(r) for r in df.collect()] == [("MAPS; AND RIVERS", "3,0"), ("Cloud Notes", "Not Available")]


def test_rankings_from_csv_exports(spark, tmp_path):
    from pyspark.sql import functions as F

    from tessera.plans import articles as A

    from .conftest import data_dir, normalise

    folder = data_dir("sf0.001")
    scimago = spark.read.parquet(f"{folder}/scimago_rank.parquet")
    jcr = spark.read.parquet(f"{folder}/jcr_rank.parquet")
    for table, columns, name in ((scimago, A.SCIMAGO_CSV_COLUMNS, "scimago"), (jcr, A.JCR_CSV_COLUMNS, "jcr")):
        renamed = table.select(*[F.col(c).cast("string").alias(h) for h, c in columns.items()])
        renamed.write.option("sep", ";").option("header", "true").option("emptyValue", "") \
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
            .csv(str(tmp_path / name))
    s_csv = A.read_ranking_csv(spark, str(tmp_path / "scimago"), A.SCIMAGO_CSV_COLUMNS)
    j_csv = A.read_ranking_csv(spark, str(tmp_path / "jcr"), A.JCR_CSV_COLUMNS)
    got = A.conform_scimago_frame(s_csv.withColumn("sourceid", F.col("sourceid").cast("bigint")))
    assert normalise(got.collect()) == normalise(A.conform_scimago_frame(scimago).collect())
    assert normalise(A.conform_jcr_frame(j_csv).collect()) == normalise(A.conform_jcr_frame(jcr).collect())
