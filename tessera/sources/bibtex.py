"""BibTeX ingestion: whole files in, one row per entry out.

Lines do not delimit entries (a whole export may sit on one line) and values
nest braces, so each file is parsed whole on an executor. Files are spread
over tasks by a hash of their id, and a batch of files is parsed per Arrow
batch; no entry passes through the Spark driver. A bad entry is reported in
the ``error`` column and parsing resumes at the next '@'.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import default_parallelism, ship_by_value

ENTRY_SCHEMA = (
    "file_id bigint, file_name string, ordinal int, entry_type string, cite_key string, "
    "fields map<string,string>, error string"
)
# Block types that hold no bibliographic entry.
SKIPPED_TYPES = ("comment", "string", "preamble")

_ENTRY_START = re.compile(r"@[ \t\r\n]*([A-Za-z][A-Za-z0-9_:-]*)[ \t\r\n]*\{")
_WS = re.compile(r"[ \t\r\n]*")
_NAME = re.compile(r"[^\s=,{}\"#]+")
_BRACE = re.compile(r"[{}]")
_NO_KEY = re.compile(r"[@{}]")
_QUOTED = re.compile(r'[{}"\\]')
_BARE = re.compile(r"[^,}#\s]+")


class BibParseError(ValueError):
    pass


def _braced(text: str, pos: int) -> tuple[str, int]:
    """Value inside balanced braces starting at ``text[pos] == '{'``; returns (inner, end)."""
    depth = 0
    for m in _BRACE.finditer(text, pos):
        depth += 1 if m.group() == "{" else -1
        if depth == 0:
            return text[pos + 1:m.start()], m.end()
    raise BibParseError("unclosed brace")


def _quoted(text: str, pos: int) -> tuple[str, int]:
    """Value inside double quotes; braces protect quotes and a backslash escapes one."""
    depth, i = 0, pos + 1
    while True:
        m = _QUOTED.search(text, i)
        if m is None:
            raise BibParseError("unclosed quote")
        ch = m.group()
        if ch == "\\":
            i = m.end() + 1
        elif ch == "{":
            depth, i = depth + 1, m.end()
        elif ch == "}":
            if depth == 0:
                raise BibParseError("unbalanced brace in quoted value")
            depth, i = depth - 1, m.end()
        elif depth == 0:
            return text[pos + 1:m.start()], m.end()
        else:
            i = m.end()


def _value(text: str, pos: int) -> tuple[str, int]:
    """One field value, with '#' concatenation; surrounding white space trimmed."""
    parts = []
    while True:
        pos = _WS.match(text, pos).end()
        if pos >= len(text):
            raise BibParseError("missing value")
        ch = text[pos]
        if ch == "{":
            part, pos = _braced(text, pos)
        elif ch == '"':
            part, pos = _quoted(text, pos)
        else:
            m = _BARE.match(text, pos)
            if m is None:
                if ch in ",}":
                    part = ""
                else:
                    raise BibParseError(f"unexpected {ch!r} in value")
            else:
                part, pos = m.group(), m.end()
        parts.append(part)
        pos = _WS.match(text, pos).end()
        if pos < len(text) and text[pos] == "#":
            pos += 1
            continue
        return "".join(parts).strip(" \t\r\n"), pos


def _cite_key(text: str) -> str:
    """The key before the first field; one with '@' or a brace in it has swallowed another entry."""
    if _NO_KEY.search(text):
        raise BibParseError("entry cut off after its type")
    return text.strip()


def _entry_body(text: str, pos: int) -> tuple[str, list[tuple[str, str]], int]:
    """Cite key and fields after the opening brace at ``pos``; returns (key, fields, end)."""
    depth_end = text.find(",", pos)
    close = text.find("}", pos)
    if close != -1 and (depth_end == -1 or close < depth_end):
        return _cite_key(text[pos:close]), [], close + 1
    if depth_end == -1:
        raise BibParseError("unclosed entry")
    key = _cite_key(text[pos:depth_end])
    fields: list[tuple[str, str]] = []
    seen: set[str] = set()
    pos = depth_end + 1
    while True:
        pos = _WS.match(text, pos).end()
        if pos >= len(text):
            raise BibParseError("unclosed entry")
        if text[pos] == "}":
            return key, fields, pos + 1
        if text[pos] == ",":
            pos += 1
            continue
        m = _NAME.match(text, pos)
        if m is None:
            raise BibParseError(f"expected a field name at offset {pos}")
        name = m.group().lower()
        pos = _WS.match(text, m.end()).end()
        if pos >= len(text) or text[pos] != "=":
            raise BibParseError(f"expected '=' after field {name!r}")
        value, pos = _value(text, pos + 1)
        if name not in seen:
            seen.add(name)
            fields.append((name, value))
        if pos < len(text) and text[pos] not in ",}":
            raise BibParseError(f"unexpected {text[pos]!r} after field {name!r}")


def parse_bibtex(text: str | None) -> list[tuple[int, str | None, str | None, list | None, str | None]]:
    """Entries of one BibTeX text as (ordinal, type, cite key, fields, error) tuples.

    Types and field names are lower-cased, a repeated field keeps its first
    value, and comment, string and preamble blocks are skipped. A failed
    entry keeps its type, has NULL fields and an error message.
    """
    out = []
    if not text:
        return out
    pos = 0
    while True:
        at = text.find("@", pos)
        if at == -1:
            return out
        m = _ENTRY_START.match(text, at)
        if m is None:
            pos = at + 1
            continue
        etype = m.group(1).lower()
        if etype in SKIPPED_TYPES:
            try:
                _, pos = _braced(text, m.end() - 1)
            except BibParseError:
                pos = m.end()
            continue
        try:
            key, fields, pos = _entry_body(text, m.end())
            out.append((len(out) + 1, etype, key, fields, None))
        except BibParseError as err:
            out.append((len(out) + 1, etype, None, None, str(err)))
            pos = at + 1


_ARROW_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("file_name", pa.string()), ("ordinal", pa.int32()),
    ("entry_type", pa.string()), ("cite_key", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("error", pa.string()),
])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        names = batch.column("file_name").to_pylist()
        bodies = batch.column("body").to_pylist()
        cols: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}
        for fid, fname, body in zip(ids, names, bodies):
            for ordinal, etype, key, fields, error in parse_bibtex(body):
                cols["file_id"].append(fid)
                cols["file_name"].append(fname)
                cols["ordinal"].append(ordinal)
                cols["entry_type"].append(etype)
                cols["cite_key"].append(key)
                cols["fields"].append(fields)
                cols["error"].append(error)
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def scan_bibtex(files: DataFrame, id_col: str = "file_id", name_col: str = "file_name",
                body_col: str = "body", partitions: int | None = None) -> DataFrame:
    """Parse a table of whole BibTeX files (id, name, body) into one row per entry.

    Files are hash-partitioned by id so parsing spreads over all tasks even
    when the file table arrives in a few large splits; each file is parsed
    whole by one task. Very large files call for a smaller
    ``spark.sql.execution.arrow.maxRecordsPerBatch``, since a batch holds
    whole file texts.
    """
    ship_by_value(sys.modules[__name__])
    n = partitions or default_parallelism(files.sparkSession)
    src = files.select(F.col(id_col).cast("bigint").alias("file_id"),
                       F.col(name_col).alias("file_name"), F.col(body_col).alias("body"))
    return src.repartition(n, "file_id").mapInArrow(_parse_batches, ENTRY_SCHEMA)


def entries_to_columns(entries: DataFrame, names: Sequence[str] | None = None,
                       keep: Sequence[str] = ("file_id", "file_name", "ordinal", "entry_type", "cite_key")
                       ) -> DataFrame:
    """Turn each entry's field map into columns over the union of field names.

    Absent fields are NULL. When ``names`` is not given, the distinct field
    names are found with a distributed ``explode``/``distinct``; only that
    short list of names reaches the driver.
    """
    if names is None:
        found = (entries.select(F.explode(F.map_keys("fields")).alias("k")).distinct()
                 .orderBy("k").collect())
        names = [r.k for r in found]
    kept = [c for c in keep if c in entries.columns]
    return entries.select(*kept, *[F.col("fields").getItem(n).alias(n) for n in names])
