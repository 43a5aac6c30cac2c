"""Hand-made cases: small tables built in the test, with odd rows, checked
against results worked out by hand or by a brute-force version."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import name_key
from tessera.operators.graph import connected_components
from tessera.plans import articles as A
from tessera.plans.ingest import token_counts
from tessera.sources.files import body_lines

ENTRY_COLUMNS = ["entry_id", "publisher", "file_name", "entry_type", "cite_key", "author", "title", "keywords",
                 "abstract", "year", "doi", "issn", "isbn", "journal", "booktitle", "url"]


def entries_frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict.fromkeys(ENTRY_COLUMNS)
        base.update(entry_id=i, file_name="f.bib", entry_type="article", cite_key=f"k{i}")
        base.update(r)
        full.append(tuple(base[c] for c in ENTRY_COLUMNS))
    schema = "entry_id bigint, " + ", ".join(f"{c} string" for c in ENTRY_COLUMNS[1:])
    return spark.createDataFrame(full, schema)


def rankings(spark):
    scimago = spark.createDataFrame(
        [(1, "Maps & Rivers", "11110001, 11110002, 1111000X", "1,5"), (2, "Stone Letters", "-", "0,25")],
        "sourceid bigint, title string, issn string, sjr string")
    jcr = spark.createDataFrame([("MAPS AND RIVERS", "3.0"), ("Cloud Notes", "Not Available")],
                                "full_journal_title string, journal_impact_factor string")
    return scimago, jcr


def article_rows(spark):
    return entries_frame(spark, [
        dict(publisher="acm", title="A", year="2020", issn="1111-0001", journal="Maps & Rivers"),
        dict(publisher="ieee", title="A", year="2020"),
        dict(publisher="ieee", title="B", year="2020", issn="1111-000X"),
        dict(publisher="ieee", title="C", year="2020", journal="stone-letters"),
        dict(publisher="acm", title="D", year="2020", issn="1111-0002", journal="Stone Letters"),
        dict(publisher="acm", title="E", year=" 2020 ", journal="Cloud Notes"),
        dict(publisher="ieee", title="G", year="2020", issn=""),
    ])


def test_enrichment_cases(spark):
    scimago, jcr = rankings(spark)
    got = {r.title: (r.source, r.journal, r.scimago_value, r.jcs_value)
           for r in A.enrich_articles(article_rows(spark), scimago, jcr).collect()}
    assert got == {
        "A": ("acm", "Maps & Rivers", 1.5, 3.0),
        "B": ("ieee", "Maps & Rivers", 1.5, 3.0),
        "C": ("ieee", "stone-letters", 0.25, None),
        "D": ("acm", "Stone Letters", 1.5, 3.0),
        "E": ("acm", "Cloud Notes", None, None),
        "G": ("ieee", None, None, None),
    }


def test_strict_variant_needs_both_keys(spark):
    scimago, jcr = rankings(spark)
    got = {r.title: (r.journal, r.scimago_value) for r in
           A.enrich_articles(article_rows(spark), scimago, jcr, strict=True).collect()}
    assert got["B"] == (None, None)
    assert got["C"] == ("stone-letters", None)
    assert got["D"] == ("Stone Letters", 1.5)
    # An ISSN written only as '-' becomes the empty string: present, so the
    # article may still pair by its journal name.
    dash = entries_frame(spark, [dict(publisher="acm", title="H", year="2020", issn="-", journal="Stone Letters")])
    (h,) = A.enrich_articles(dash, scimago, jcr, strict=True).collect()
    assert (h.issn, h.journal, h.scimago_value) == ("", "Stone Letters", 0.25)


def test_journal_rows_and_match_kinds(spark):
    scimago, jcr = rankings(spark)
    matches = A.match_journals(A.corpus_from_entries(article_rows(spark)), A.journals_from_rankings(scimago, jcr))
    d = sorted((r.title, r.source, r.j_title, r.match_kind) for r in matches.where(F.col("title") == "D").collect())
    assert d == [("D", "acm", "Maps & Rivers", "issn"), ("D", "acm", "Stone Letters", "name")]


def test_name_key(spark):
    df = spark.createDataFrame([("Maps & Rivers",), ("  maps-and rivers. ",), ("Ünïcode Ä",), ("-- ",), (None,)],
                               "t string")
    assert [r.k for r in df.select(name_key("t").alias("k")).collect()] == [
        "MAPSANDRIVERS", "MAPSANDRIVERS", "NCODE", None, None]


import pytest


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_any_key_join_equals_or_join(spark, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(7)
    keys = ["K1", "K2", "K3", "", None]
    issns = ["1", "2", "3", "4", "", None]
    arts = [(i, rng.choice(issns), rng.choice(keys)) for i in range(120)]
    jours = sorted({(rng.choice(issns), rng.choice(issns), rng.choice(issns), rng.choice(keys), f"t{j % 7}")
                    for j in range(40)}, key=str)
    a = spark.createDataFrame(arts, "id int, issn string, journal_title_key string")
    j = spark.createDataFrame(jours, "issn_1 string, issn_2 string, issn_3 string, journal_title_key string, title string")
    from tessera.operators.joins import any_key_join
    def order(t):
        return tuple((x is None, str(x)) for x in t)

    got = sorted(((r.id, r.j_title, r.j_issn_1, r.j_issn_2, r.j_issn_3, r.j_journal_title_key)
                  for r in any_key_join(a, j, [(F.col("issn"), ["issn_1", "issn_2", "issn_3"], "issn"),
                                              (F.col("journal_title_key"), ["journal_title_key"], "name")]).collect()),
                 key=order)
    want = []
    for aid, issn, key in arts:
        hits = [jr for jr in jours
                if (issn and issn in jr[:3]) or (key and key == jr[3])]
        want += [(aid, jr[4], jr[0], jr[1], jr[2], jr[3]) for jr in hits] or [(aid, None, None, None, None, None)]
    assert got == sorted(want, key=order)


def test_flagship_plan_has_no_nested_loop_or_python(spark, tmp_path):
    scimago, jcr = rankings(spark)
    plan = A.enrich_articles(article_rows(spark), scimago, jcr)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "MapInArrow" not in plan


def message(**fields):
    return json.dumps(fields, ensure_ascii=False)


def test_word_count_tokens(spark):
    lines = spark.createDataFrame([("a  A a.",)], "line string")
    assert {r.word: r["count"] for r in token_counts(lines).collect()} == {"a": 1, "": 1, "A": 1, "a.": 1}


def test_body_lines(spark):
    df = spark.createDataFrame([("x\r\ny\rz\n",), ("",), ("one",), ("\n",)], "b string")
    assert [r.l for r in df.select(body_lines(F.col("b")).alias("l")).collect()] == [
        ["x", "y", "z"], [], ["one"], [""]]


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(150)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(110)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.cluster for r in got.collect()} == want
