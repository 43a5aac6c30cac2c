"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import blank_to_null, decimal_text, doi_normalize, int_text, issn_normalize, name_key

WS = " \t\n\x0b\f\r"


def py_name_key(s):
    if s is None:
        return None
    k = re.sub("[^A-Za-z0-9]", "", s.replace("&", "AND")).upper()
    return k or None


def py_int(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(WS).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_blank(s):
    return None if s is None or s.strip(WS) == "" else s


TOKENS = list("aZ09 &-.,+eE\t\nçÄ{}x/:") + ["https://doi.org/", "2020", "1,5"]
TEXT = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=8).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_text_functions(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(name_key("s"), int_text("s"), decimal_text("s"), blank_to_null("s"),
                    doi_normalize("s"), issn_normalize("s")).collect()
    for v, r in zip(values, got):
        assert r[0] == py_name_key(v)
        assert r[1] == py_int(v)
        assert r[2] == py_decimal(v)
        assert r[3] == py_blank(v)
        assert r[4] == (None if v is None else v.replace("https://doi.org/", ""))
        assert r[5] == (None if v is None else v.replace("-", ""))


def test_sentinels(spark):
    from tessera.functions import null_to_sentinel, sentinel_to_null

    df = spark.createDataFrame([("-",), (None,), ("x",), (" - ",)], "s string")
    assert [r[0] for r in df.select(sentinel_to_null("s")).collect()] == [None, None, "x", " - "]
    assert [r[0] for r in df.select(null_to_sentinel("s")).collect()] == ["-", "-", "x", " - "]
