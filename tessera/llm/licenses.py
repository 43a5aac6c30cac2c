"""Licence notices inside documents, found by patience alignment.

A notice is rarely quoted letter by letter: a name is put in, a word is left out, a
line is broken. So each candidate passage is aligned with the notice's template.
Words that occur exactly once in both are anchors; the longest increasing
subsequence of them is kept, and the gaps between anchors are aligned in the same
way. In a gap without anchors, repeated words are matched too. The share of the template's words that find a partner is the coverage.

Coverage alone cannot tell "BSD License" from "MIT License". So every word that
identifies the licence (its name, variant and version) must be found too, and no word
of another variant may stand between them.

A passage becomes a candidate if it holds the first identifying word. For a template
without any, as many of its longest words are looked for as it takes for no passage
of sufficient coverage to do without all of them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tessera.llm.license_texts import NOTICES

COVERAGE = 0.8
#: Words put into a notice on either side of its sign, as a multiple of its own length.
REACH = 4
#: Between identifying words, these make it another licence.
VARIANTS = frozenset(b"affero attribution lesser library nc nd noncommercial noderivatives noderivs sa sharealike".split()) | {
    b"%d" % n for n in range(10)}
#: A "v" before a number is a word of its own: "v2.0".
WORD = re.compile(rb"v(?=[0-9])|[0-9A-Za-z\x80-\xff]+")


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of words matched in order by patience alignment."""
    matched, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        a_from, a_to, b_from, b_to = ranges.pop()
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            matched.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            matched.append((a_to, b_to))
        in_a, in_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
        place = {word: i for i, word in enumerate(b[b_from:b_to], b_from) if in_b[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(a[a_from:a_to], a_from) if in_a[word] == 1 and word in place]
        anchors = _increasing(anchors)
        if anchors:
            edges = [(a_from - 1, b_from - 1), *anchors, (a_to, b_to)]
            matched += anchors
            ranges += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if k - i > 1 and m - j > 1]
        else:  # the longest common subsequence: later places first, so that no word is matched twice
            places: dict = {}
            for i in range(b_to - 1, b_from - 1, -1):
                places.setdefault(b[i], []).append(i)
            matched += _increasing([(i, j) for i in range(a_from, a_to) for j in places.get(a[i], ())])
    return sorted(matched)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places increase too."""
    ends: list[int] = []  # least last place of a subsequence of each length
    last: list[int] = []  # and the pair it ends with
    before = [-1] * len(pairs)
    for i, (_, place) in enumerate(pairs):
        n = bisect_left(ends, place)
        before[i] = last[n - 1] if n else -1
        ends[n:n + 1], last[n:n + 1] = [place], [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


class Template:
    """The words of a notice; those marked by braces identify the licence."""

    def __init__(self, license_id: str, text: str, coverage: float):
        self.license, self.words, self.named = license_id, [], []
        marked = False
        for token in re.findall(rb"[{}]|" + WORD.pattern, text.lower().encode()):
            if token in b"{}":
                marked = token == b"{"
                continue
            if marked:
                self.named.append(len(self.words))
            self.words.append(token)
        # Words that a passage of this coverage may lack.
        spare = len(self.words) - math.ceil(coverage * len(self.words) - 1e-9)
        self.distinct = frozenset(self.words)
        self.least_distinct = len(self.distinct) - spare
        by_length = sorted(self.distinct, key=lambda w: (-len(w), w))
        self.signs = [self.words[self.named[0]]] if self.named else by_length[:spare + 1]

    def is_named(self, passage: list[bytes], pairs: list[tuple[int, int]]) -> bool:
        """Whether all identifying words are matched, with no word of another variant or version between them."""
        places = {j: i for i, j in pairs}
        if not all(j in places for j in self.named):
            return False
        matched = set(places.values())
        return not self.named or not any(
            passage[i] in VARIANTS and i not in matched for i in range(places[self.named[0]], places[self.named[-1]]))


class NoticeFinder:
    """Finds templates in texts; see :func:`scan_licenses`."""

    def __init__(self, templates: dict[str, tuple[str, ...]], coverage: float):
        self.coverage = coverage
        self.owners: dict[bytes, list[Template]] = {}
        for name, texts in templates.items():
            for text in texts:
                template = Template(name, text, coverage)
                for sign in template.signs:
                    self.owners.setdefault(sign, []).append(template)
        longest_first = sorted(self.owners, key=len, reverse=True)
        self.signs = re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + b"|".join(longest_first) + rb")(?![0-9a-z\x80-\xff])")

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end in bytes), the fullest of those that overlap, in order."""
        data = text.encode().lower()
        if not self.signs.search(data):
            return []
        places = [m.span() for m in WORD.finditer(data)]
        words = [data[start:end] for start, end in places]
        found = set()
        for at, word in enumerate(words):
            for template in self.owners.get(word, ()):
                match = self._match(words, at, template)
                if match:
                    n, first, last = match
                    # Words in between count against a match, which may have joined two notices.
                    found.add((last - first + 1 - 2 * n, -n / len(template.words), places[first][0], places[last][1], template.license))
        best: list[tuple[str, float, int, int]] = []
        for _, share, start, end, name in sorted(found):
            if all(end <= other[2] or start >= other[3] for other in best):
                best.append((name, -share, start, end))
        return sorted(best, key=lambda m: m[2])

    def _match(self, words: list[bytes], at: int, template: Template) -> tuple[int, int, int] | None:
        """The number of words matched around the sign at ``at``, and the places of the first and last.

        A close passage comes first, so that a complete notice is not mixed up with its
        neighbours. Wider ones find notices with words put in.
        """
        size, place, best = len(template.words), template.words.index(words[at]), None
        for extra in (2, size, REACH * size):
            start = max(0, at - place - extra)
            passage = words[start:at - place + size + extra]
            if len(template.distinct.intersection(passage)) < template.least_distinct:
                continue
            pairs = align(passage, template.words)
            # A single word far from the rest is not part of the notice.
            while len(pairs) > 1 and pairs[1][0] - pairs[0][0] > size:
                del pairs[0]
            while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > size:
                del pairs[-1]
            if (len(pairs) >= self.coverage * size - 1e-9 and (best is None or len(pairs) > best[0])
                    and template.is_named(passage, pairs)):
                best = len(pairs), start + pairs[0][0], start + pairs[-1][0]
                if len(pairs) == size:
                    break
        return best


MATCHES = ArrayType(StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                                StructField("start", IntegerType()), StructField("length", IntegerType())]))


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """Find licence notices in the whole texts of ``docs`` (doc_id, text).

    Returns doc_id and licenses, an array of (license, coverage, start, length) in
    text order; places count characters from 0. At least ``coverage`` of the words of
    a template must be present in order, whatever their case and the marks between
    them, and all words that it has in braces. Of notices that overlap, the one with
    the most words found counts, less the other words between them. The array is empty
    where nothing is found, the text is empty or NULL. Repeated rows and NULL ids are
    kept, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((dict(templates), coverage))

    @arrow_udf(MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        finder = NoticeFinder(*shared.value)
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            matches = finder.find(text)
            data = text.encode() if matches else b""
            rows.append([{"license": name, "coverage": share, "start": len(data[:start].decode()), "length": len(data[start:end].decode())}
                         for name, share, start, end in matches])
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                                  ("start", pa.int32()), ("length", pa.int32())])))

    return docs.select("doc_id", scan(F.col("text")).alias("licenses"))
