"""Main text of web pages by composite text density.

Each element of a page gets the density of its characters per tag, lowered where much of
the text is links. Article elements hold many dense children, so the element whose
children's densities sum highest is the article or a section of it. The lowest density on
the path from the body to that element is the threshold for every other subtree beside the
path. What is found this way is widened to the running text that it is part of, so that
short paragraphs and headings stay with their article.
(Sun, Song and Liao, "DOM based content extraction via text density", 2011.)
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
#: Elements that run on within a line; any other tag starts or ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article's text.
OUTSIDE = frozenset("head nav footer aside form button select dialog menu svg canvas object audio "
                    "video".split()) | RAW
#: Words in a class, id or role that name page furniture, unless the article is inside.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|nav|navigation|navbar|menu|breadcrumbs?|sidebar|side|footer|"
    r"comments?|commentlist|respond|replies|disqus|share|sharing|social|related|recommended|widget|"
    r"login|search|contentinfo|complementary|masthead)(?:$|[\s_-])", re.I)
#: Words in the id of a section that name its reader comments. Sites make other ids from headings.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|respond|replies|disqus)(?:$|[\s_-])", re.I)
#: Elements whose ids mostly repeat a heading's words.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
#: Parts of a running text. What stands beside one of them belongs to the same text.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 br hr ul ol li dl dt dd blockquote pre figure figcaption details "
                  "table caption thead tbody tfoot tr section".split())
#: A new one of these ends an open one of the second column.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: An open element of these shields what is open outside it.
SCOPES = frozenset("ul ol dl table td th div article section main aside body html form blockquote".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
                   r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(>|\Z)", re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element:
    """One DOM node: its parts in order (texts and elements) and its counts."""

    __slots__ = ("name", "parts", "outside", "named_so", "prose", "holds", "chars", "link_chars", "tags", "links", "density", "total")

    def __init__(self, name: str, outside: bool = False, named_so: bool = False):
        self.name, self.parts, self.outside, self.named_so = name, [], outside, named_so


def parse(page: str) -> Element:
    """A tree of the page, however broken its markup; nothing of the text is lost."""
    root = Element("html")
    open_elements, at, end = [root], 0, len(page)
    while at < end:
        tag = TOKEN.search(page, at)
        if tag is None:
            open_elements[-1].parts.append(page[at:])
            break
        if tag.start() > at:
            open_elements[-1].parts.append(page[at:tag.start()])
        at = tag.end()
        if tag[2] is None or not tag[4]:  # a comment, a declaration, or a tag that the page's end cuts
            continue
        name = tag[2].lower()
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].name == name:
                    del open_elements[depth:]
                    break
                if name in INLINE and open_elements[depth].name not in INLINE:
                    break
            continue
        if name in ("html", "body") and len(open_elements) == 1:
            continue
        ended = CLOSES.get(name, ()) if name in CLOSES else ("p",) if name not in INLINE and name != "br" else ()
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].name in ended:
                del open_elements[depth:]
                break
            if open_elements[depth].name in SCOPES:
                break
        named = " ".join(a or b or c for kind, a, b, c in NAMED.findall(tag[3])
                         if name not in TITLED or kind.lower() != "id" or name == "section" and COMMENTS.search(a or b or c)
                         ) if tag[3] else ""
        article_header = name == "header" and all(e.name not in ("article", "main") for e in open_elements)
        furniture = bool(named and FURNITURE.search(named))
        element = Element(name, name in OUTSIDE or article_header
                          or furniture and name not in ("article", "main"), furniture)
        open_elements[-1].parts.append(element)
        if name in VOID:
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        open_elements.append(element)
    return root


def let_in_wrappers(root: Element) -> None:
    """Undo the exclusion of elements around the article, such as a form or ``class="has-sidebar"``.

    An element around an article or main element, or around most of the text outside links,
    is no furniture. Its children are judged by themselves.
    """
    found = [root]
    for e in found:
        found.extend(p for p in e.parts if isinstance(p, Element))
    if not any(e.outside and e.parts for e in found):
        return
    for e in reversed(found):
        e.prose = 0 if e.name == "a" else sum(
            p.prose if isinstance(p, Element) else len(p.strip()) for p in e.parts)
    hearts: list[Element] = []
    for name in ("article", "main"):
        # Comments and teasers can be articles too: they are named so, or short beside the real ones.
        named = [e for e in found if e.name == name and not e.named_so]
        largest = max((e.prose for e in named), default=0)
        if not hearts and largest and 10 * sum(e.prose for e in named) >= root.prose:
            hearts = [e for e in named if 2 * e.prose >= largest]
    around = set(map(id, hearts))
    for e in reversed(found):
        e.holds = id(e) in around or any(isinstance(p, Element) and p.holds for p in e.parts)
        e.outside = e.outside and not e.holds
    for heart in hearts or [root]:
        most: Element | None = heart
        while most is not None:
            most.outside = False
            most = next((p for p in most.parts if isinstance(p, Element) and 2 * p.prose > heart.prose), None)


def in_order(root: Element) -> list[Element]:
    """The elements that may hold text, parents before children."""
    found = [root]
    for element in found:
        found.extend(p for p in element.parts if isinstance(p, Element) and not p.outside)
    return found


def measure(elements: list[Element]) -> None:
    """Composite density of each element, and the sum over its children."""
    for e in reversed(elements):
        inside = [p for p in e.parts if isinstance(p, Element) and not p.outside]
        own = sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        e.chars = own + sum(c.chars for c in inside)
        e.tags = sum(c.tags + 1 for c in inside)
        e.links = sum(c.links + (c.name == "a") for c in inside)
        e.link_chars = e.chars if e.name == "a" else sum(c.link_chars for c in inside)
    body = elements[0]
    link_share = body.link_chars / max(body.chars, 1)
    for e in reversed(elements):
        chars, tags, links = e.chars, max(e.tags, 1), max(e.links, 1)
        other = max(chars - e.link_chars, 1)
        base = math.log(chars / other * e.link_chars + link_share * chars + math.e)
        ratio = chars / max(e.link_chars, 1) * tags / links
        e.density = chars / tags * math.log(ratio) / math.log(base + 1) if ratio > 1 else 0.0
        e.total = sum(p.density for p in e.parts if isinstance(p, Element) and not p.outside)


def inner(element: Element) -> list[Element]:
    """The blocks right inside an element that may hold text."""
    return [p for p in element.parts if isinstance(p, Element) and not p.outside and p.name not in INLINE]


def article(elements: list[Element]) -> list[Element]:
    """The subtrees that make up the article, in page order."""
    above = {id(p): e for e in elements for p in e.parts if isinstance(p, Element)}

    def upwards(element: Element) -> list[Element]:
        way = [element]
        while id(way[-1]) in above:
            way.append(above[id(way[-1])])
        return way

    best = max((e for e in elements if e.name not in INLINE), key=lambda e: e.total)  # the outermost of equals
    path = upwards(best)
    on_path = set(map(id, path))
    threshold = min(e.density for e in path)
    beside = [[c for c in inner(e) if id(c) not in on_path and c.density >= threshold and c.density > 0]
              for e in path]
    # Sections in plain containers: the lowest container that several share holds their headings too.
    shared = next((e for e, dense in zip(path[1:-1], beside[1:], strict=False) if dense), best)
    ways = [upwards(e) for e in [best, shared, *(c for dense in beside[1:] for c in dense)]]
    within = {id(e) for way in ways for e in way}
    tops = set()
    for way in ways:
        top = next((i for i, e in enumerate(way) if e.name not in PARTS), len(way) - 1)
        for name in ("main", "article"):  # such an element is whole by definition
            top = max((i for i, e in enumerate(way) if e.name == name), default=top)
        tops.add(id(way[top]))
        for e in way[1:top + 1] if way[top].name != "article" else ():
            for c in inner(e):  # link lists between the article's parts
                c.outside = id(c) not in within and c.links > 1 and 2 * c.link_chars > c.chars
    found, stack = [], [elements[0]]
    while stack:
        e = stack.pop()
        if id(e) in tops:
            found.append(e)
        else:
            stack.extend(p for p in reversed(e.parts) if isinstance(p, Element) and not p.outside)
    return found


def text_of(element: Element) -> str:
    """The element's text: references decoded, gaps as one space, blocks joined by one space."""
    pieces, stack = [], [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.outside:
            if part.name not in INLINE:
                pieces.append(" ")
                stack.append(" ")
            stack.extend(reversed(part.parts))
    return " ".join(html.unescape("".join(pieces)).split())


def extract(page: str | None) -> str:
    """Main text of one page; empty for null, empty and text-free pages."""
    if not page:
        return ""
    root = parse(page)
    let_in_wrappers(root)
    elements = in_order(root)
    measure(elements)
    return " ".join(filter(None, map(text_of, article(elements))))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id, url, text, n_chars`` of every row of ``pages``, from the whole page.

    Ids and urls pass through as they are, nulls and repeated rows included; other input
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                names=["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {id_type}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a table folder."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
