"""Main text of web pages by scoring the element tree.

Every run of prose gives points for its length and commas to the elements around it,
fewer the further away, and less if much of its text is links.  The element with the
most points holds the article; siblings that look like parts of it are kept too.

Menus, forms and the like are taken out beforehand where the markup itself says what
they are.  Class names and ids only hint at it: an element that they mark goes too,
unless it holds nearly all of the page's prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style noscript template textarea title iframe svg object annotation annotation-xml".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd".split())
CLOSED_BY_SAME = {"li": "ul ol menu", "dd": "dl", "dt": "dl", "td": "tr table", "th": "tr table", "tr": "table", "option": "select"}
WHOLE = frozenset("html body article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button select".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Parts of class names and ids that mark what is not the article.
BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification
pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup skip social sponsor
sponsored subscribe toolbar widget""".split())
# Names that say how a container is laid out, such as has-sidebar or ad-free.
LAYOUT_NAMES = frozenset("has no non not with without free is hide hidden show enabled disabled".split())
# Names that go with the marking ones without changing what they mean.
NEUTRAL_NAMES = frozenset("""area bar block bottom box button buttons container content feed form global group header holder
inner item items left links list main page panel post posts primary right secondary section site slot thread top unit wrap
wrapper""".split())
# An element marked by its name stays if it has so many times the prose of all that is not marked.
CLEARLY_NAMED, LOOSELY_NAMED = 20, 1

# Shorter runs of text give no points, and a sibling of the article needs some.
LEAST_RUN = 25
LEAST_POINTS = 2.5


class Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "named", "points", "size", "linked", "links")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, named: int = 0):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.parts: list[str | Element] = []
        self.points, self.size, self.linked, self.links = 0.0, 0, 0, 0


def _is_boilerplate(tag: str, attributes: list[tuple[str, str]], parent: Element) -> bool:
    """Whether the markup itself says that an element is not part of the article."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not _inside(parent, ("article", "main")):
        return True
    return tag not in WHOLE and any(
        name == "role" and value.lower() in BOILERPLATE_ROLES or name == "hidden"
        or name == "aria-hidden" and value.lower() == "true"
        or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I)
        for name, value in attributes)


def _named(tag: str, attributes: list[tuple[str, str]]) -> int:
    """How clearly class names and ids mark an element: 0 if they don't."""
    found = 0
    for name, value in attributes:
        if name in ("class", "id") and tag not in WHOLE:
            for word in value.split():
                parts = {p.lower() for p in NAME_PART.findall(word)}
                if parts & BOILERPLATE_NAMES and not parts & LAYOUT_NAMES:
                    found = max(found, CLEARLY_NAMED if parts <= BOILERPLATE_NAMES | NEUTRAL_NAMES else LOOSELY_NAMED)
    return found


def _inside(node: Element | None, tags: tuple[str, ...]) -> bool:
    while node is not None:
        if node.tag in tags:
            return True
        node = node.parent
    return False


def _closed(node: Element, tag: str, until: tuple[str, ...] = ()) -> Element:
    """What stays open after the nearest open ``tag`` is closed."""
    at: Element | None = node
    while at is not None and at.tag not in until:
        if at.tag == tag and at.parent is not None:
            return at.parent
        at = at.parent
    return node


def tree(html: str) -> Element:
    """Element tree of a page, lenient about tags that were left open."""
    root = node = Element("", None)
    at = 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            node.parts.append(html[at:found.start()])
        at = found.end()
        end, tag, written = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            if tag in BLOCKS and tag != "p" or tag in ("p", "a") or tag not in BLOCKS:
                node = _closed(node, tag, () if tag in BLOCKS and tag != "p" else ("article", "main", "body", "td", "li", "div"))
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in BLOCKS:
            node = _closed(node, "p", ("article", "section", "div", "td", "th", "li", "blockquote", "body", "table"))
        if tag in CLOSED_BY_SAME:
            node = _closed(node, tag, tuple(CLOSED_BY_SAME[tag].split()))
        attributes = [(name.lower(), "".join(values)) for name, *values in ATTRIBUTE.findall(written)] if written else []
        child = Element(tag, node, node.dropped or _is_boilerplate(tag, attributes, node), _named(tag, attributes))
        node.parts.append(child)
        if tag not in VOID and not written.endswith("/"):
            node = child
    if at < len(html):
        node.parts.append(html[at:])
    return root


def _walk(root: Element) -> list[Element]:
    """All kept elements, each before its children."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in reversed(node.parts) if not isinstance(p, str) and not p.dropped]
    return order


def text_of(node: Element) -> str:
    """Text of an element: blocks apart, white space as single spaces."""
    out, stack = [], [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            apart = part.tag in BLOCKS or part.tag == "br"
            stack += [" "] * apart + part.parts[::-1] + [" "] * apart
    return " ".join(unescape("".join(out)).split())


def _measure(order: list[Element]) -> None:
    """Text length of every element, how much of it is links, and their number."""
    for node in reversed(order):
        node.size += sum(len(p) for p in node.parts if isinstance(p, str) and not p.isspace())
        if node.tag == "a":
            node.linked, node.links = node.size, 1
        if node.parent is not None:
            node.parent.size += node.size
            node.parent.linked += node.linked
            node.parent.links += node.links


def _runs(order: list[Element]) -> Iterator[tuple[Element, int, int, int]]:
    """Runs of text between blocks: the block that holds each, its length, linked length and commas."""
    for block in order:
        if block.tag in BLOCKS or block.parent is None:
            size = linked = commas = 0
            stack = block.parts[::-1]
            while stack:
                part = stack.pop()
                if isinstance(part, str):
                    size += 0 if part.isspace() else len(part)
                    commas += part.count(",")
                elif part.tag in BLOCKS:
                    yield block, size, linked, commas
                    size = linked = commas = 0
                elif not part.dropped:
                    linked += part.size if part.tag == "a" else 0
                    stack += part.parts[::-1]
            yield block, size, linked, commas


def _drop_named(order: list[Element]) -> list[Element]:
    """Drop elements that their names mark, unless little else is left of the page."""
    marked, within = [n for n in order if n.named], {}
    if not marked:
        return order
    for node in order:
        within[id(node)] = bool(node.named) or node.parent is not None and within[id(node.parent)]
    prose: dict[int, int] = {}
    rest = 0
    for block, size, linked, _ in _runs(order):
        if size >= LEAST_RUN or block.tag in PARAGRAPHS or block.tag in HEADINGS:
            at: Element | None = block
            rest += 0 if within[id(block)] else size - linked
            while at is not None and within[id(at)]:
                prose[id(at)] = prose.get(id(at), 0) + size - linked
                at = at.parent
    for node in marked:
        node.dropped = prose.get(id(node), 0) <= node.named * rest
    root = order[0]
    for node in order:
        node.size = node.linked = node.links = 0
    order = _walk(root)
    _measure(order)
    return order


def _score(order: list[Element]) -> None:
    for block, size, linked, commas in _runs(order):
        if size >= LEAST_RUN:
            points = (1 + commas + min(size / 100, 3)) * max(0, 1 - linked / size)
            # Text straight in a container counts as a paragraph of its own.
            above, share = (block.parent if block.tag in PARAGRAPHS else block), 1.0
            while above is not None and share > 0.1:
                above.points += points * share
                # An article keeps what its sections have; what lies around it gets less.
                share /= 1 if above.parent is not None and above.parent.tag == "article" else 2
                above = above.parent
    for node in order:
        if node.size:
            node.points *= 1 - node.linked / node.size


def _drop_menus(best: Element) -> None:
    """Drop lists of links inside the article."""
    for node in _walk(best)[1:]:
        if node.tag in BLOCKS and node.tag not in PARAGRAPHS and node.tag not in HEADINGS and node.links > 2 \
                and node.linked > 0.7 * node.size:
            node.dropped = True


def _kept(parts: list[str | Element], best: Element) -> list[str | Element]:
    """Parts beside the best element, or straight in the body, that belong to the article."""
    kept = []
    for part in parts:
        if isinstance(part, str) or part.tag not in BLOCKS:
            if best.parent is None or best.tag in ("html", "body"):
                kept.append(part)
        elif not part.dropped:
            prose = part.tag in PARAGRAPHS and part.size and part.linked < 0.25 * part.size
            alike = part.points >= max(LEAST_POINTS, 0.2 * best.points)
            if part is best or alike or prose or part.tag in HEADINGS:
                kept += [" ", part, " "]
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    if not html:
        return ""
    root = tree(html)
    order = _walk(root)
    _measure(order)
    order = _drop_named(order)
    _score(order)
    best = max(order, key=lambda n: n.points)
    if not best.points:
        best = next((n for n in order if n.tag in ("article", "main")), next((n for n in order if n.tag == "body"), root))
        _drop_menus(best)
        return text_of(best)
    _drop_menus(best)
    if best.tag in ("article", "main"):
        return text_of(best)
    around = Element("", None)
    around.parts = _kept(best.parts if best.parent is None or best.tag in ("html", "body") else best.parent.parts, best)
    return text_of(around)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 512):
            part = batch.slice(first, 512)
            texts = [main_text(html) for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html): page_id, url, text
    and its length in code points.

    Null and empty pages, and pages without text, give an empty text.  Repeated
    rows and null ids or addresses pass through; other columns are not read.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.col("html").cast("string").alias("html"))
    return own.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(spark.read.parquet(table_path(tables_dir, "pages")))
