"""Main text of web pages by tag-path ratios.

Each piece of text belongs to the path of tags from the page's root to it.  Paths
that hold much text and punctuation per piece carry the article; short, bare
pieces are navigation.  Ratios are smoothed over neighbouring pieces, the paths
above the threshold vote for the part of the page that holds the article, and
all text of that part is returned except what its tags mark as something else.
Classes such as ``has-sidebar`` also stand on wrappers around an article, so a mark
by name is lifted where it would cost the page its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text is never part of an article.
_OTHER = set(
    "head script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "dialog menu".split()
)
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var br wbr img".split()
)
# Tags that an opening tag of the same group closes when they were left open.
_CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
_SCOPES = set("ul ol dl table article section div body td main aside nav footer header form blockquote".split())
_PARTS = set("html body main article section div td table tbody tr".split())
# Words in a class, id or role that mark a part as something other than the article.
_MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside related recommended share sharing social "
    "comment comments disqus reply replies respond cookie cookies consent gdpr notice notices alert popup modal "
    "overlay subscribe subscription newsletter signup login search widget pagination pager toolbar contentinfo "
    "complementary".split()
)
# Words that also name a part of the article itself, as in ``entry-header``.
_PLACES = {"header", "masthead", "banner", "sidebar"}
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
_SPACE = re.compile(r"\s+")
_MARK_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，；：！？]")


def _mark(named: str, in_article: bool) -> str:
    """How a class, id or role marks a part: ``plain`` (``cookie-notice``), ``compound`` (``has-sidebar``) or not."""
    tokens = [[w.lower() for w in _MARK_WORDS.findall(token)] for token in named.split()]
    if any(words and _MARKS.issuperset(words) for words in tokens):
        return "plain"
    marks = _MARKS - _PLACES if in_article else _MARKS
    return "" if all(marks.isdisjoint(words) for words in tokens) else "compound"


class _Open(NamedTuple):
    """An open element, with what its enclosing elements say about text in it."""

    tag: str = ""
    number: int = 0
    path: int = 0
    other: bool = False  # never part of an article
    marked: int = 0  # innermost marked element
    in_article: bool = False
    named: bool = False  # inside an article, main or h1
    part: int = 0  # innermost element that can hold an article
    scope: int = 0  # place of the innermost scope among the open elements
    block_tag: str = ""  # innermost element that is not inline
    block_path: int = 0
    block: int = 0


class _Page(HTMLParser):
    """Text blocks of a page with their path and enclosing elements; the marks of ``lifted`` elements do not count.

    Every tag takes the same time however many elements are open, so unclosed tags do no harm.
    """

    def __init__(self, lifted: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lifted = lifted
        self.marks: dict[int, str] = {}
        self.around: dict[int, int] = {}  # the marked element around each marked element
        self.marked_chars: dict[int, int] = defaultdict(int)  # text left out for the mark of each element
        self.left_out = 0
        self.holders: set[int] = set()  # marked elements around an article or main
        self.named = False  # whether an article, main or h1 has text that is not left out
        self.open = [_Open()]
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag stands among the open elements
        self.paths: dict[tuple[int, str], int] = {}
        self.parent = [0]  # the element around each element, inline ones aside
        self.tags = [""]
        self.blocks: list[tuple[int, int, str]] = []  # innermost part, path, text
        self.prose: set[int] = set()  # blocks that are paragraphs or headings, or have punctuation
        self.headed: set[int] = set()
        self._text: list[str] = []
        self._place = self.open[0]

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        self._text.clear()
        if text:
            if self._place.block_tag in _PARAGRAPHS or _PUNCTUATION.search(text):
                self.prose.add(len(self.blocks))
            self.blocks.append((self.open[-1].part, self._place.block_path, text))

    def finish(self) -> None:
        """End the page and add the text of marked elements to the marked elements around them."""
        self.close()
        self.flush()
        for number in sorted(self.around, reverse=True):
            if self.around[number] and self.marked_chars[number]:
                self.marked_chars[self.around[number]] += self.marked_chars[number]

    def _close_last(self, tags: set[str], through_scopes: bool = False) -> None:
        """Close the last open element of ``tags``, if no scope stands between."""
        at = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if not at or (self.open[-1].scope > at and not through_scopes):
            return
        if any(element.tag not in _INLINE for element in self.open[at:]):
            self.flush()
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self.flush()
            # A block ends an open paragraph, and list items and cells end their like.
            self._close_last(_CLOSES.get(tag, set()) | {"p"})
        above = self.open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" for k, _ in attrs)
        other = above.other or tag in _OTHER or hidden or (tag == "header" and not above.in_article)
        number, marked = len(self.parent), above.marked
        mark = _mark(named, above.in_article) if named and tag not in ("html", "body", "article", "main") else ""
        if mark and number not in self.lifted:
            self.marks[number] = mark
            self.around[number] = marked
            marked = number
        if tag in ("article", "main") and not other:
            holder = marked
            while holder and holder not in self.holders:
                self.holders.add(holder)
                holder = self.around[holder]
        self.parent.append(above.block)
        self.tags.append(tag)
        path = self.paths.setdefault((above.path, f"{tag}.{named}"), len(self.paths) + 1)
        inline = tag in _INLINE
        self.places[tag].append(len(self.open))
        self.open.append(
            _Open(
                tag, number, path, other, marked,
                in_article=above.in_article or tag == "article",
                named=above.named or tag in ("article", "main", "h1"),
                part=number if tag in _PARTS else above.part,
                scope=len(self.open) if tag in _SCOPES else above.scope,
                block_tag=above.block_tag if inline else tag,
                block_path=above.block_path if inline else path,
                block=above.block if inline else number,
            )
        )
        if tag == "h1" and not other and not marked:
            self.headed.add(number)

    def handle_endtag(self, tag: str) -> None:
        self._close_last({tag}, through_scopes=tag in _SCOPES)

    def handle_data(self, data: str) -> None:
        place = self.open[-1]
        if place.other:
            return
        if place.marked:
            size = len(data.strip())
            self.left_out += size
            self.marked_chars[place.marked] += size
        else:
            self.named = self.named or (place.named and bool(data.strip()))
            if not self._text:
                self._place = place
            self._text.append(data)


def _wrapper(page: _Page) -> int | None:
    """A marked element that is around the article instead of beside it."""
    size = page.marked_chars
    largest = sorted((n for n in size if size[n]), key=lambda n: (-size[n], n))
    shown = sum(len(text) for _, _, text in page.blocks)
    most = [n for n in largest if 2 * size[n] > shown + page.left_out]
    around = [n for n in largest if n in page.holders and not page.named and size[n] >= shown]
    # Comments can be longer than the article, so a plain mark counts as long as there is other prose.
    prose = any(_PUNCTUATION.search(text) for _, _, text in page.blocks)
    found = [n for n in most if page.marks[n] == "compound"] + around + ([] if prose else most)
    return found[0] if found else None


def _read(html: str) -> _Page:
    lifted: frozenset[int] = frozenset()
    while True:
        page = _Page(lifted)
        page.feed(html)
        page.finish()
        wrapper = _wrapper(page)
        if wrapper is None:
            return page
        lifted |= {wrapper}


def main_text(html: str) -> str:
    """The article of one page, one line per block; empty if the page has none."""
    page = _read(html)
    if not page.blocks:
        return ""
    chars: dict[int, int] = defaultdict(int)
    marks: dict[int, int] = defaultdict(int)
    pieces: dict[int, int] = defaultdict(int)
    for _, path, text in page.blocks:
        chars[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        pieces[path] += 1
    ratio = [chars[path] / pieces[path] * (1 + marks[path] / pieces[path]) for _, path, _ in page.blocks]
    smooth = [sum(ratio[max(0, k - 1) : k + 2]) / len(ratio[max(0, k - 1) : k + 2]) for k in range(len(ratio))]
    threshold = sum(smooth) / len(smooth) / 2
    votes: dict[int, float] = defaultdict(float)
    prose: dict[int, int] = defaultdict(int)
    for at, ((part, _, text), value) in enumerate(zip(page.blocks, smooth, strict=True)):
        if value >= threshold:
            votes[part] += len(text)
            prose[part] += at in page.prose
    # Enclosing elements have smaller numbers, so each passes on the votes of all that it holds.
    children: dict[int, list[int]] = defaultdict(list)
    for part in range(len(page.parent) - 1, 0, -1):
        if part in votes:
            votes[page.parent[part]] += votes[part]
            prose[page.parent[part]] += prose[part]
            children[page.parent[part]].append(part)
    # Go down to the smallest part that still holds most of the article and its heading, or to an article or main
    # with most of it.  On pages without either, nothing above the threshold stays behind.
    articles = [n for n in votes if page.tags[n] in ("article", "main") and votes[n] >= 0.8 * votes[0]]
    inmost = page.parent[min(page.headed)] if page.headed else min(articles, default=0)
    chain = {inmost} if page.headed or articles else set()
    while inmost:
        inmost = page.parent[inmost]
        chain.add(inmost)
    best = 0
    while page.tags[best] not in ("article", "main"):
        inner = [n for n in children[best] if page.tags[n] in _PARTS]
        inner = [n for n in inner if votes[n] >= 0.8 * votes[best] and (n in chain if chain else prose[n] == prose[best])]
        if not inner:
            break
        best = inner[0]

    inside = [best == 0]
    for part in range(1, len(page.parent)):
        inside.append(part == best or inside[page.parent[part]])
    return "\n".join(text for part, _, text in page.blocks if inside[part])


def extract_main_text(df: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """Article text of every page: id, url, ``text`` and ``n_chars`` (characters).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order.  A null page and a
    page without text give an empty text; repeated rows are read one by one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, url_column, "text", "n_chars"],
            )

    kinds = {c: df.schema[c].dataType.simpleString() for c in (id_column, url_column)}
    schema = f"`{id_column}` {kinds[id_column]}, `{url_column}` {kinds[url_column]}, text string, n_chars long"
    return df.select(id_column, url_column, html_column).mapInArrow(extract, schema)
