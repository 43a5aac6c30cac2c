"""Column functions for cleaning and keying text.

Every function maps Columns to a Column built from Spark's native
expressions, so it runs inside whole-stage code generation and needs no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when deciding that a value is blank or
# when trimming: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\u000B\\f\\r]"

DOI_URL_PREFIX = "https://doi.org/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is empty or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(c.rlike(f"^{WHITESPACE_CLASS}*$"), F.lit(None).cast("string")).otherwise(c)


def sentinel_to_null(c: Column | str, sentinel: str = "-") -> Column:
    """NULL where the text equals a placeholder such as '-', else the text."""
    return F.nullif(_col(c), F.lit(sentinel))


def null_to_sentinel(c: Column | str, sentinel: str = "-") -> Column:
    """A placeholder such as '-' where the value is NULL, else the value."""
    return F.coalesce(_col(c), F.lit(sentinel))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks.

    Spark's ``trim`` only removes spaces, so this uses an anchored regex.
    """
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def upper_trim(c: Column | str) -> Column:
    """Upper-case and strip surrounding white space."""
    return F.upper(strip_whitespace(c))


def name_key(c: Column | str) -> Column:
    """Journal name key: '&' becomes 'AND', only ASCII letters and digits kept, upper case.

    Accented letters are removed, not folded. NULL when nothing remains.
    """
    stripped = F.regexp_replace(F.replace(_col(c), F.lit("&"), F.lit("AND")), "[^A-Za-z0-9]", "")
    return F.nullif(F.upper(stripped), F.lit(""))


def issn_normalize(c: Column | str) -> Column:
    """Remove every hyphen from an ISSN; NULL stays NULL and a final X is kept."""
    return F.translate(_col(c), "-", "")


def doi_normalize(c: Column | str) -> Column:
    """Remove every occurrence of the DOI resolver prefix."""
    return F.replace(_col(c), F.lit(DOI_URL_PREFIX), F.lit(""))


def flatten_whitespace(c: Column | str) -> Column:
    """Turn each run of line feeds, carriage returns and tabs into one space."""
    return F.regexp_replace(_col(c), "[\\n\\r\\t]+", " ")


def int_text(c: Column | str) -> Column:
    """The integer a text denotes, surrounding white space ignored; NULL otherwise.

    Only an optional sign and decimal digits are accepted, so '2020.0', '1e3'
    or 'n.d.' give NULL rather than an engine-specific reading.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("int"))


_DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(c: Column | str) -> Column:
    """A decimal number written with a dot or a decimal comma, as double; NULL otherwise.

    Thousands separators are not accepted, so '1,234.5' gives NULL.
    """
    s = F.replace(strip_whitespace(c), F.lit(","), F.lit("."))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("double"))


def issn_items(c: Column | str, n: int = 3) -> list[Column]:
    """The first ``n`` comma-separated items of a list, NULL where absent."""
    parts = F.split(_col(c), ",")
    return [F.get(parts, i) for i in range(n)]


def join_field(arr: Column | str, field: str, sep: str = ", ") -> Column:
    """Join one field of each struct in an array; NULL items skipped, '' for a missing array."""
    return F.coalesce(
        F.concat_ws(sep, F.transform(_col(arr), lambda x: x[field])), F.lit("")
    )


def join_strings(arr: Column | str, sep: str = ", ") -> Column:
    """Join an array of strings; NULL items skipped, '' for a missing array."""
    return F.coalesce(F.concat_ws(sep, _col(arr)), F.lit(""))


def year_prefix(c: Column | str) -> Column:
    """The year in the first four characters of a date text, as an integer, else NULL."""
    return int_text(F.substring(_col(c), 1, 4))


def tokens(c: Column | str, sep: str = " ") -> Column:
    """Split at every single separator, keeping empty tokens."""
    return F.split(_col(c), sep, -1)
