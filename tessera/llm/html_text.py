"""Main text of raw web pages.

The standard library's parser reports a page as a stream of tags and text. The
stream is cut into lines at every tag that starts or ends a block. Elements that
never hold the article (menus, page headers and footers, sidebars, notices,
adverts, forms, scripts, styles, comments of readers) are left out by their tag,
role, class or id. Each remaining line has a text-to-tag ratio: its characters
per tag. Ratios are smoothed along the page with a Gaussian. Half the ratio around
the page's median character is the threshold that parts content from the rest. On a page
whose article element holds a good part of the text, that element and a headline before it are
kept. With a main element only, lines are kept or dropped by region (the nearest container). On others, the lines above the threshold form clusters, parted by menus. The smallest
container that holds the large clusters is the article's. Everything in it is kept, short
paragraphs and headlines too, but for menus at the ends and what lies beyond them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body center div main section table td".split())
ARTICLES = frozenset(["article", "main"])
LEFT_OUT = frozenset("aside audio button canvas dialog footer head iframe menu nav noscript object script select "
                     "style svg template textarea title video".split())
# HTML lets these elements end without an end tag: when one of the named elements starts, unless one of
# the last group was opened in between.
_CELLS, _ROWS = "td th", "tr td th"
IMPLIED_ENDS = {start: (ended.split(), frozenset(within.split())) for starts, ended, within in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), (_CELLS, _CELLS, "tr table"), ("tr", _ROWS, "table"),
    ("thead tbody tfoot", "thead tbody tfoot tr td th", "table"),
    ("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
     "ol p pre section table ul", "p", "table td th button object"),
) for start in starts.split()}
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                           "search toolbar".split())
# Words of a class or id that name a part of the page other than the article.
LEFT_OUT_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                           "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pager "
                           "pagination popup promo promoted related replies share sharing sidebar social sponsor "
                           "sponsored subscribe widget".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
# These say what a wrapper around the article has, not what it is: "with-sidebar".
WRAPPER_NAMES = re.compile(r"(has|with|without|no)\b")
# Names made of one of the words above and these are names of that part too: "related-posts".
NEUTRAL_NAMES = frozenset("area bar block bottom box buttons form inner left links list posts primary right secondary "
                          "section signup top wrapper".split())
# Whole names only, since page builders call every piece of the article "some-widget".
WHOLE_NAMES = frozenset(["widget"])
# Parts that hold articles other than the page's own.
OTHER_ARTICLES = frozenset("comment comments disqus promo promoted related replies sidebar sponsored".split())
# So many links in a row, without other text, are a menu.
MENU_LINKS = 3
# Width of the Gaussian, in lines.
SPREAD = 1.0


def _is_left_out(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is left out for what it is, whatever it holds."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    return "hidden" in attributes or (attributes.get("role") or "").lower() in LEFT_OUT_ROLES


def _left_out_name(tag: str, attributes: dict[str, str | None]) -> str | None:
    """The word by which a class or id names a part other than the article."""
    if tag == "form":
        return tag
    if not attributes or tag in ("html", "body", *ARTICLES):
        return None
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if not parts or WRAPPER_NAMES.match(name.lower()):
            continue
        if parts[-1] in LEFT_OUT_NAMES and (len(parts) == 1 or parts[-1] not in WHOLE_NAMES):
            return parts[-1]
        if parts[0] in LEFT_OUT_NAMES and NEUTRAL_NAMES.issuperset(parts[1:]):
            return parts[0]
    return None


class PageLines(HTMLParser):
    """Collects (region, tags, text) for every line of a page that may be content.

    ``around`` has the region around each region, ``links`` the number of links of each
    line that has no other text (else 0).

    An element whose name says that it is not the article may still wrap it, and so may a
    form. So its text is kept until the end of the page shows whether it holds an article
    or, for a form, most of the text.

    ``places`` has the places in ``open`` of each tag, so that no tag has to be looked for.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, str]] = []
        self.open: list[tuple[str, bool, int, int, int]] = []  # tag, left out, region, named element, link
        self.left_out, self.region, self.regions, self.articles = False, 0, 0, 0
        self.around, self.links, self.n_links, self.in_link = [0], [], 0, 0
        self.named, self.has_article, self.marked = 0, False, False
        self.names: list[tuple[int, str | None]] = [(0, None)]  # named elements: the next one around it, its word
        self.wrappers = {0}  # named elements that hold the article
        self.tags, self.text = 0, []
        self.raw: list[tuple[int, int, str, list[tuple[int, int, str]]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []  # places of the open elements that are no text markup
        self.kinds: list[str] = []  # "article", "h1" or "" for each line

    def end_line(self) -> None:
        if self.text:
            kind = next((tag for tag in ("article", "h1") if self.places[tag]), "")
            self.raw.append((self.region, self.tags, kind, self.text))
            self.tags, self.text = 0, []

    def start_article(self, tag: str) -> None:
        """Keep the named elements around an article, unless they hold other articles than the page's own."""
        around, named = [], self.named
        while named:
            around.append(named)
            named = self.names[named][0]
        if tag == "main" or not self.has_article or not any(
                self.names[n][1] in OTHER_ARTICLES and n not in self.wrappers for n in around):
            self.wrappers.update(around)
            self.has_article |= tag == "article"

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of the tags; -1 without one."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def end_elements(self, first: int) -> None:
        """End the open elements from a place on."""
        _, self.left_out, self.region, self.named, self.in_link = self.open[first]
        while len(self.open) > first:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            self.articles -= tag in ARTICLES
            if self.blocks and self.blocks[-1] == len(self.open):
                self.blocks.pop()

    def end_implied(self, tag: str) -> None:
        """End the elements that the start of another one ends."""
        if self.places["head"] and tag not in HEAD_ONLY:
            self.end_elements(self.places["head"][0])
        ended, within = IMPLIED_ENDS.get(tag, ((), ()))
        bound = self.last(within)
        found = [self.places[t][-1] for t in ended if self.places[t] and self.places[t][-1] > bound]
        if found:
            self.end_elements(min(found))

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.end_implied(tag)
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, self.left_out, self.region, self.named, self.in_link))
        if tag == "a":
            self.n_links += 1
            self.in_link = self.n_links
        attributes = dict(attrs)
        self.left_out = self.left_out or _is_left_out(tag, attributes, self.articles > 0)
        name = None if self.left_out else _left_out_name(tag, attributes)
        if name:
            self.names.append((self.named, name))
            self.named = len(self.names) - 1
        if tag in ARTICLES and not self.left_out:
            self.start_article(tag)
            self.marked = True
        if tag in CONTAINERS and not self.articles:
            self.regions += 1
            self.around.append(self.region)
            self.region = self.regions
        self.articles += tag in ARTICLES

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        place = self.last([tag])
        # A stray end tag of text markup does not close the blocks around it.
        if place >= 0 and not (tag in INLINE and self.blocks and self.blocks[-1] > place):
            self.end_elements(place)

    def handle_data(self, data):
        if self.places["head"] and self.open[-1][0] == "head" and not data.isspace():
            self.end_elements(self.places["head"][0])
        if not self.left_out:
            self.text.append((self.named, self.in_link, data))

    def close(self):
        super().close()
        self.end_line()
        kept = [True]  # an element is left out with all that it holds
        kept += [False] * (len(self.names) - 1)
        held = [0] * len(self.names)
        for *_, pieces in self.raw:
            for named, _, piece in pieces:
                held[named] += len(piece)
        total = sum(size for size, (_, name) in zip(held, self.names, strict=True) if name in (None, "form"))
        for i in range(len(self.names) - 1, 0, -1):
            around, name = self.names[i]
            held[around] += held[i] if name == "form" else 0
            if name == "form" and 2 * held[i] > total and not self.marked:
                self.wrappers.add(i)
        for i, (around, _) in enumerate(self.names[1:], 1):
            kept[i] = kept[around] and i in self.wrappers
        tags = 0
        for region, more, kind, pieces in self.raw:
            tags += more
            shown = [(link, piece) for named, link, piece in pieces if kept[named]]
            text = " ".join("".join(piece for _, piece in shown).split())
            if text:
                self.lines.append((region, tags, text))
                self.kinds.append(kind)
                links = {link for link, piece in shown if any(map(str.isalnum, piece))}
                self.links.append(0 if 0 in links else len(links))
                tags = 0


def _smooth(ratios: np.ndarray, spread: float) -> np.ndarray:
    reach = int(3 * spread + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weight


def _menus(links: list[int]) -> np.ndarray:
    """Which lines belong to a menu."""
    menu, start = np.zeros(len(links), bool), 0
    for i in range(len(links) + 1):
        if i == len(links) or not links[i]:
            menu[start:i] = sum(links[start:i]) >= MENU_LINKS
            start = i + 1
    return menu


def _article_lines(page: PageLines, sizes: np.ndarray, dense: np.ndarray) -> range:
    """The lines of the article on a page that does not mark it, given which lines are dense."""
    menu = _menus(page.links)
    if menu.all():
        return range(len(menu))
    dense = dense & ~menu if (dense & ~menu).any() else ~menu
    cluster = np.cumsum(menu)
    weights = np.bincount(cluster, sizes * dense)
    main = (weights >= weights.max() / 4)[cluster]  # a table of contents may part the article
    chains = []
    for region in {page.lines[i][0] for i in np.flatnonzero(dense & main)}:
        chain = [region]
        while chain[-1]:
            chain.append(page.around[chain[-1]])
        chains.append(chain[::-1])
    shared = [level[0] for level in zip(*chains, strict=False) if len(set(level)) == 1]
    # Regions are numbered as they start, and lines are in the same order.
    inside = np.zeros(len(page.around), bool)
    inside[shared[-1]] = True
    for region in range(shared[-1] + 1, len(inside)):
        inside[region] = inside[page.around[region]]
    lines = np.flatnonzero(inside[[region for region, _, _ in page.lines]])
    text = lines[dense[lines]]
    first, last = text[0], text[-1]
    while first > lines[0] and not menu[first - 1]:
        first -= 1
    while last < lines[-1] and not menu[last + 1]:
        last += 1
    return range(first, last + 1)


def main_text(html: str, spread: float = SPREAD) -> str:
    """The article of one page: white space inside a line made one space, lines joined by a line feed."""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    sizes = np.array([len(text) for _, _, text in page.lines])
    ratios = _smooth(sizes / np.maximum([tags for _, tags, _ in page.lines], 1), spread)
    order = np.argsort(ratios)
    typical = ratios[order[np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)]]
    dense = ratios >= typical / 2
    if not page.marked:
        return "\n".join(page.lines[i][2] for i in _article_lines(page, sizes, dense))
    inside = np.array([kind == "article" for kind in page.kinds])
    if 4 * sizes[inside].sum() > sizes.sum():
        before = page.kinds[:int(np.argmax(inside))]
        headline = len(before) - 1 - before[::-1].index("h1") if "h1" in before else -1
        return "\n".join(text for i, (_, _, text) in enumerate(page.lines) if inside[i] or i == headline)
    content = {region for (region, _, _), high in zip(page.lines, dense, strict=True) if high}
    return "\n".join(text for region, _, text in page.lines if region in content)


@arrow_udf(StringType())
def extract_main_text(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in html], pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, its main text and the text's length in code points.

    A page without html, or without text that could be an article, has the empty
    text. Repeated rows are kept as they come; other columns are ignored.
    """
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
