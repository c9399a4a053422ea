"""Main text of web pages by composite text density.

Every element gets a density: its characters for each tag in it, lowered where much of the
text is links.  Articles are where dense elements lie side by side, so the element whose
children's densities have the largest sum holds the article.  The least density on the way
from the page body down to it is the threshold for what counts as text beside it.  Many pages
have no element around the whole article; there, the sections beside it belong to it as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in the head; any other begins the body.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head html".split())
#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("""head title script style noscript template nav header footer aside button select
    textarea iframe object svg math canvas audio video dialog menu""".split())
#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that hold blocks: only these can be the article.
CONTAINERS = frozenset("body main article section div td th center blockquote dd li".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that follow each other within a section.
PROSE = HEADINGS | frozenset("p ul ol dl li dt dd blockquote pre table figure".split())
#: Characters, without spaces, from which a block with few links is running text.
RUNNING_TEXT = 100
#: An opening tag on the left ends an open element on the right, as far up as the stoppers.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CLOSES |= dict.fromkeys("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4
    h5 h6 header hr main menu nav ol p pre section table ul""".split(), {"p"})
STOPPERS = frozenset("html body table ul ol dl td th div article section main button".split())
#: Words in class, id or role that mark what surrounds an article, unless they say what a layout has or lacks.
_BOILERPLATE = re.compile(
    r"(?:^|(?<!\bhas)(?<!_has)(?<!\bno)(?<!_no)(?<!\bwith)(?<!_with)(?<!\bwithout)(?<!_without)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay"
    r"|nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|comments?|replies|disqus|respond|related|share|sharing"
    r"|social|newsletter|subscribe|signup|login|search|pagination|pager|complementary|contentinfo|dialog|alert)(?:$|[\s_-])",
    re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """A node of the page with the counts that its density needs."""

    __slots__ = ("tag", "parts", "out", "marked", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, out: bool = False, marked: bool = False):
        self.tag, self.out, self.marked, self.parts = tag, out, marked, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and len(self.open) > 1 and self.open[1].tag == "body":
            return
        if tag == "body" or tag not in IN_HEAD:
            self.end_head(tag == "body")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in CLOSES.get(tag, ()):
                del self.open[i:]
                break
            if self.open[i].tag in STOPPERS:
                break
        if tag == "html":
            return
        attributes = dict(attrs)
        marks = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        out = tag in LEFT_OUT or "hidden" in attributes or bool(_HIDDEN.search(attributes.get("style") or ""))
        marked = tag == "form" or tag not in ("body", "main", "article") and bool(marks and _BOILERPLATE.search(marks))
        element = Element(tag, out, marked)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def end_head(self, always: bool) -> None:
        """Close the head, whose end tag may be missing; what is open in it stays unless ``always``."""
        if len(self.open) > 1 and self.open[1].tag == "head" and (always or len(self.open) == 2):
            del self.open[1:]

    def handle_data(self, data):
        if data.strip():
            self.end_head(False)
        self.open[-1].parts.append(data)


def _in_order(root: Element) -> list[Element]:
    """All elements that are not left out, parents first; pages may nest deeper than calls can."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting.extend(p for p in reversed(element.parts) if isinstance(p, Element) and not p.out)
    return found


def _leave_out_marked(root: Element) -> None:
    """Leave marked elements out, except those around the article.

    These hold the main element or, without one, an article, where none lies in fewer marked
    elements; or they hold most of the text of the main element, or else of the page, while no article
    lies beside them.
    """
    elements = _in_order(root)
    if not any(e.marked for e in elements):
        return
    depth, least = {id(root): 0}, {"main": math.inf, "article": math.inf}
    for e in elements:
        inside = depth[id(e)] + e.marked
        if e.tag in least:
            least[e.tag] = min(least[e.tag], inside)
        depth.update((id(p), inside) for p in e.parts if isinstance(p, Element))
    wanted = "main" if least["main"] < math.inf else "article"
    chars, around = {}, set()
    for e in reversed(elements):
        inner = [p for p in e.parts if isinstance(p, Element) and not p.out]
        chars[id(e)] = (sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
                        + sum(chars[id(p)] for p in inner))
        if e.tag == wanted and depth[id(e)] == least[wanted] or any(id(p) in around for p in inner):
            around.add(id(e))
    region = next((e for e in elements if e.tag == "main" and depth[id(e)] == least["main"]), root)
    within = {id(e) for e in _in_order(region)}
    for e in elements:
        most = id(e) in within and least["article"] > depth[id(e)] and 2 * chars[id(e)] > chars[id(region)]
        e.out = e.marked and id(e) not in around and not most


def _count(e: Element) -> None:
    for part in e.parts:
        if isinstance(part, str):
            e.chars += len("".join(part.split()))
        elif not part.out:
            e.chars += part.chars
            e.tags += part.tags + 1
            e.link_chars += part.link_chars
            e.link_tags += part.link_tags + (part.tag == "a")
    if e.tag == "a":
        e.link_chars = e.chars


def _set_density(e: Element, share: float) -> None:
    if e.chars:
        links, tags = max(1, e.link_chars), max(1, e.tags)
        base = math.log(e.chars / max(1, e.chars - e.link_chars) * e.link_chars + share * e.chars + math.e)
        e.density = e.chars / tags * math.log(1 + e.chars / links * tags / max(1, e.link_tags)) / base


def _measure(elements: list[Element], body: Element) -> float:
    """Set all densities; gives the share of links in the page's text."""
    for e in reversed(elements):
        _count(e)
    share = body.link_chars / max(1, body.chars)
    for e in elements:
        _set_density(e, share)
    for e in elements:
        e.total = sum(p.density for p in e.parts if isinstance(p, Element))
    return share


def _article(root: Element) -> tuple[list[Element], float]:
    """The elements that make up the article, in page order, and the threshold density."""
    _leave_out_marked(root)
    elements = _in_order(root)
    body = next((e for e in elements if e.tag == "body"), root)
    share = _measure(elements, body)
    parents = {id(p): e for e in elements for p in e.parts if isinstance(p, Element)}
    best = max((e for e in elements if e.tag in CONTAINERS), key=lambda e: e.total, default=body)
    path = [best]
    while path[-1] is not body and id(path[-1]) in parents:
        path.append(parents[id(path[-1])])
    threshold = min(e.density for e in path)
    whole = [e for e in path if e.tag in ("article", "main")]
    return (whole[:1] or _sections(path, threshold, share)), threshold


def _blocks(e: Element, path: set[int], share: float) -> list[Element]:
    """The blocks right inside an element; text between them counts as a paragraph."""
    found, run = [], None
    for part in e.parts:
        if isinstance(part, str) or part.tag in INLINE and id(part) not in path:
            if run is None:
                run = Element("p")
                found.append(run)
            run.parts.append(part)
        else:
            run = None
            found.append(part)
    for block in found:
        if block.tag == "p" and not block.chars:
            _count(block)
            _set_density(block, share)
    return [block for block in found if not block.out and block.chars]


def _sections(path: list[Element], threshold: float, share: float) -> list[Element]:
    """The best element and the text beside it, from the title to the end of the last section.

    Blocks as dense as the threshold and paragraphs of running text count as text.  What lies
    between them does too, as do the page's title in front, short paragraphs right beside them
    and short sections with a heading of their own behind.
    """
    best, above = path[0], {id(e) for e in path[1:]}
    blocks, waiting = [], [(path[-1], None)]
    while waiting:
        e, parent = waiting.pop()
        whole = e is best or id(e) not in above and (e.density >= threshold or _is_menu(e, threshold))
        if whole or not any(isinstance(p, Element) and (p.tag not in INLINE or id(p) in above) for p in e.parts):
            blocks.append((e, parent))
        else:
            waiting.extend((block, e) for block in reversed(_blocks(e, above, share)))

    def joined(i: int) -> bool:
        """Whether a block and the next are paragraphs of one section."""
        (one, parent), (other, same) = blocks[i:i + 2]
        return parent is same and one.tag in PROSE and other.tag in PROSE

    text = [i for i, (e, _) in enumerate(blocks) if e is best or e.density >= threshold
            or e.chars >= RUNNING_TEXT and e.link_chars < 0.3 * e.chars]
    if not text:
        return [best]
    start, end = text[0], text[-1]
    while start and joined(start - 1):
        start -= 1
    titles = [(e.tag, -i) for i, (e, _) in enumerate(blocks[:start]) if e.tag in HEADINGS]
    if titles:
        start = -min(titles)[1]
    while end + 1 < len(blocks) and (blocks[end + 1][0].tag in HEADINGS or joined(end)):
        end += 1
    while end > text[-1] and (blocks[end][0].tag in HEADINGS or _is_menu(blocks[end][0], threshold)):
        end -= 1
    return [e for e, _ in blocks[start:end + 1]]


def _is_menu(e: Element, threshold: float) -> bool:
    """Whether a block inside the article is little but links."""
    return e.tag not in INLINE and e.link_tags > 1 and e.link_chars > 0.6 * e.chars and e.density < threshold


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    article, threshold = _article(tree.root)
    blocks, line = [], []

    def end_block():
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    waiting: list = article[::-1]
    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.out and not _is_menu(part, threshold):
            if part.tag not in INLINE:
                end_block()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def extract_text(pages: DataFrame, html: str = "html", column: str = "main_text") -> DataFrame:
    """Add each page's main text as ``column``.

    White space within a block, character references for spaces included, becomes one space.
    A null, empty or text-free page gives the empty string.  Broken markup is read as far as a
    browser would roughly do.  Rows, repeated ones too, and other columns stay.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(column, extracted(F.coalesce(F.col(f"`{html}`"), F.lit(""))))
