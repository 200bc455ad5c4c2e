"""The main text of web pages, by composite text density.

A page is parsed into its elements.  An element's density is the number of its
characters outside links per tag, its density sum that of its children.  The element
with the largest density sum is the core of the main text.  The least density on the way
from the page's body to the core is the threshold: elements beside this way that reach
it belong to the main text, and so does all between them and the core.  Where a page
declares an article or main part, the core is sought in such parts only, and the whole
part that holds it is taken.

Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles and reader
comments are left out beforehand, by element, role, class and id.  What holds the first
declared part or the first headline is never left out for its name.

Character references are decoded, white space inside a block becomes one space, and
blocks are joined by line breaks.  Null, empty and textless pages have the empty text.
Unclosed, stray and truncated tags are repaired as browsers do in common cases.
Repeated rows and rows without an id are treated like others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
tfoot thead tr ul""".split())
CELLS = frozenset(("td", "th"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that are closed by the start of another one, and where the search for an open one ends.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}
PARAGRAPH_ENDS = frozenset(("td", "th", "caption", "table", "button", "object"))

UNREAD = frozenset("head iframe noscript script style svg template textarea title".split())
AROUND = frozenset("aside audio button canvas datalist dialog footer form header label menu nav object search select video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NAMES = frozenset("""ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices
notification pager pagination popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup
skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """One element of a page with its texts and child elements in order."""

    __slots__ = ("tag", "parent", "items", "around", "declared", "chars", "tags", "children_density")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent, self.items = tag, parent, []
        role, named = "", False
        if attributes:
            role = (attributes.get("role") or "").lower()
            names = {n.lower() for n in NAME_PARTS.findall(f"{attributes.get('class') or ''} {attributes.get('id') or ''}")}
            named = role in ROLES or not NAMES.isdisjoint(names) or "hidden" in attributes or attributes.get("aria-hidden") == "true"
        self.around = named or tag in AROUND
        self.declared = None if named else "article" if "article" in (tag, role) or attributes.get("itemprop") == "articleBody" \
            else "main" if "main" in (tag, role) else None
        self.chars = self.tags = self.children_density = 0

    def way_up(self) -> Iterator[Element]:
        """This element, its parent and so on."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent

    def in_order(self) -> list[Element]:
        """This element and all below it in page order."""
        found, waiting = [], [self]
        while waiting:
            element = waiting.pop()
            found.append(element)
            waiting += [i for i in reversed(element.items) if isinstance(i, Element)]
        return found

    @property
    def density(self) -> float:
        return self.chars / self.tags


class PageParser(HTMLParser):
    """Builds the elements of a page, without those that never hold readable text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = self.at = Element("html", None, {})
        self.unread: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def _close(self, tags: frozenset[str] | set[str], until: frozenset[str] | set[str]) -> None:
        for element in self.at.way_up():
            if element.parent is None or element.tag in until:
                return
            if element.tag in tags:
                self.at = element.parent
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread == ["head"] and tag in BLOCKS:
            self.unread = []  # the head was never closed
        if tag in UNREAD:
            self.unread.append(tag)
        if self.unread or tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close({"p"}, PARAGRAPH_ENDS)
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        element = Element(tag, self.at, dict(attrs))
        self.at.items.append(element)
        if tag not in EMPTY:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML a slash at the end of a tag closes nothing
        if tag in UNREAD:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                del self.unread[self.unread.index(tag):]
        elif tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in BLOCKS or tag in CELLS else (BLOCKS | CELLS))

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.at.items.append(data)


def drop_surroundings(page: Element) -> None:
    """Remove menus, adverts and the like from ``page``."""
    elements = page.in_order()
    part = next((e for e in elements if e.declared), None)
    headline = next((e for e in (part or page).in_order() if e.tag == "h1"), None)
    needed = {id(e) for start in (part, headline) if start for e in start.way_up()}
    for element in elements:
        if element.around and id(element) not in needed:
            element.items, element.around = [], False


def measure(page: Element) -> None:
    """Count characters outside links and tags of every element, and sum up its children's densities."""
    for element in reversed(page.in_order()):
        element.tags += 1
        if element.tag == "a":
            element.chars = 0
        else:
            element.chars += sum(len(i.strip()) for i in element.items if isinstance(i, str))
        if element.parent:
            element.parent.chars += element.chars
            element.parent.tags += element.tags
            element.parent.children_density += element.density


def main_part(page: Element) -> tuple[Element, Element]:
    """The first and the last of the elements that make up the main text."""
    elements = page.in_order()
    kinds = {e.declared for e in elements if e.declared and e.chars}
    if kinds:
        kind = min(kinds)  # an article before a main part
        core = max((e for part in elements if part.declared == kind for e in part.in_order()), key=lambda e: e.children_density)
        part = [e for e in core.way_up() if e.declared == kind][-1]
        return part, part
    core = first = last = max(elements, key=lambda e: e.children_density)
    threshold = min(e.density for e in core.way_up())
    for below, above in zip(core.way_up(), list(core.way_up())[1:]):
        beside = [i for i in above.items if isinstance(i, Element)]
        reached = [n for n, e in enumerate(beside) if e is below or e.chars and e.density >= threshold]
        first = first if beside[reached[0]] is below else beside[reached[0]]
        last = last if beside[reached[-1]] is below else beside[reached[-1]]
    return first, last


def text_between(page: Element, first: Element, last: Element) -> str:
    """The text from the start of ``first`` to the end of ``last``, one line per block."""
    lines, line, reading = [], [], False
    waiting: list[str | Element | tuple[Element]] = [page]  # a tuple marks the end of its element
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            if reading:
                line.append(item)
            continue
        ended = isinstance(item, tuple)
        element = item[0] if ended else item
        reading = reading or element is first
        if element.tag in BLOCKS:
            lines.append("".join(line))
            line = []
        elif element.tag in CELLS or element.tag == "br":
            line.append(" ")
        if not ended:
            waiting += [(element,), *reversed(element.items)]
        elif element is last:
            break
    return "\n".join(filter(None, (" ".join(x.split()) for x in [*lines, "".join(line)])))


def main_text(html: str | None) -> str:
    """The main text of one page."""
    html = html or ""
    last_tag = html.rfind("<")
    if html.find(">", last_tag) < 0 and re.match("<[a-zA-Z/!]", html[last_tag:last_tag + 2]):
        html = html[:last_tag]  # the page ends inside a tag
    parser = PageParser()
    parser.feed(html)
    parser.close()
    drop_surroundings(parser.page)
    measure(parser.page)
    return text_between(parser.page, *main_part(parser.page))


def _texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of every page in the new column ``text_col``."""
    return pages.withColumn(text_col, F.arrow_udf(_texts, "string")(html_col))
