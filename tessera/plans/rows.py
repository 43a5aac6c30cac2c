"""Row-level enrichment with a user function: a short citation label per stored entry."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.context import read_table, ship_by_value
from tessera.operators.rows import row_apply


def citation_label(row: dict) -> str:
    """'First author surname (year) Title' from whatever fields the entry has."""
    author = (row.get("author") or "").split(" and ")[0].strip()
    surname = author.split(",")[0].strip() if "," in author else (author.split(" ")[-1] if author else "")
    year = (row.get("year") or "").strip() or "n.d."
    title = " ".join((row.get("title") or "").split())
    return f"{surname or 'Anon.'} ({year}) {title}".strip()


def entry_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored entry with a citation label computed from the whole row."""
    ship_by_value(sys.modules[__name__])
    return row_apply(read_table(spark, tables_dir, "bib_entries"), "citation", citation_label, "string")
