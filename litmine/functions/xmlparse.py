"""Read one article file: readability, paragraphs and bibliographic fields.

Spark has no reader for mixed-content XML (paragraphs with inline markup), so
this small helper runs inside Arrow batches (see
``litmine.operators.articles.parse_articles``).  It streams the bytes through
expat once and keeps only what the jobs need.

A file is readable when its bytes are a well-formed XML 1.0 document: the
encoding comes from the byte-order mark or the declaration (UTF-8 by default)
and both must agree, only the five predefined entities and character
references may be used, and an external DTD is never fetched.  Numbers too
large for their column are null; the file stays readable.
"""

from __future__ import annotations

import codecs
import re
import xml.parsers.expat as expat

_DIGITS = re.compile(r"0*([0-9]{1,19})")
_DECLARED = re.compile(r"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z][\w.-]*)["']""", re.ASCII)

# First bytes of a file, the encoding that they show, and how many of them are a mark.
_OPENINGS = ((codecs.BOM_UTF8, "utf-8", 3), (codecs.BOM_UTF16_LE, "utf-16-le", 2),
             (codecs.BOM_UTF16_BE, "utf-16-be", 2), (b"<\0", "utf-16-le", 0), (b"\0<", "utf-16-be", 0))

# References to other than the predefined entities, and the places where "&" is plain text.
_OTHER_ENTITY = re.compile(rb"&(?!#|(?:amp|lt|gt|apos|quot);)")
_LITERAL = re.compile(rb"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", re.DOTALL)

# Elements whose first occurrence feeds the bibliographic fields.
_FIELDS = ("journal-title", "article-title")
_DATE_PARTS = ("year", "month", "day")

# Elements that tell which part of an article a paragraph belongs to.
SECTIONS = ("abstract", "caption", "body")
NO_SECTION = "other"


class _Undefined(Exception):
    pass


def _as_number(text: str | None, bits: int) -> int | None:
    """The number that a text holds, or null if it is none or too large for a signed column."""
    found = _DIGITS.fullmatch(text.strip()) if text is not None else None
    number = int(found[1]) if found else None
    return number if number is not None and number < 1 << (bits - 1) else None


def _as_utf8(content: bytes) -> bytes:
    """The file in UTF-8, without its byte-order mark; an error if its encoding is in doubt."""
    _, shown, mark = next((x for x in _OPENINGS if content.startswith(x[0])), (b"", None, 0))
    body = content[mark:]
    head = body[:1000].decode(shown or "latin-1", "ignore")
    declared = _DECLARED.match(head)
    encoding = codecs.lookup(declared[1]).name if declared else shown or "utf-8"
    if shown and encoding != shown and not (encoding == "utf-16" and shown.startswith("utf-16")):
        raise UnicodeError(f"the file is in {shown} but declares {declared[1]}")
    if not shown and encoding.startswith("utf-16"):
        raise UnicodeError(f"the file declares {declared[1]} but is not in it")
    encoding = shown or encoding
    return body if encoding == "utf-8" else body.decode(encoding).encode("utf-8")


def parse_article(content: bytes | None) -> dict:
    """Parse one file.

    Returns a dict with ``error`` (None when readable), ``paragraphs`` (string
    value of every ``p`` element in start-tag order; nested paragraphs appear
    alone and inside their parent), ``sections`` (for each paragraph, the name
    of the nearest element of ``SECTIONS`` around it), ``pmcid``, ``journal_title``, ``title``,
    ``pub_year``, ``pub_month`` and ``pub_day``.
    """
    out = {"error": None, "paragraphs": None, "sections": None, "pmcid": None, "journal_title": None,
           "title": None, "pub_year": None, "pub_month": None, "pub_day": None}
    if not content:
        out["error"] = "empty file"
        return out

    paragraphs: list[list[str]] = []
    open_paras: list[list[str]] = []
    sections: list[str] = []
    open_sections = [NO_SECTION]
    # Open captures: [name, buffer]; text goes to every open capture.
    captures: list[list] = []
    seen: dict[str, str] = {}
    state = {"depth": 0, "in_date": 0, "date_done": False, "pmc_done": False, "body": 0}
    date_parts: dict[str, str] = {}

    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True

    def start(name, attrs):
        state["depth"] += 1
        if name == "p":
            buf: list[str] = []
            paragraphs.append(buf)
            open_paras.append(buf)
            sections.append(open_sections[-1])
        elif name in SECTIONS:
            open_sections.append(name)
        elif name in _FIELDS and name not in seen:
            seen[name] = None
            captures.append([name, [], state["depth"]])
        elif name == "article-id" and not state["pmc_done"] and attrs.get("pub-id-type") == "pmc":
            state["pmc_done"] = True
            captures.append(["pmcid", [], state["depth"]])
        elif name == "pub-date" and not state["date_done"]:
            state["date_done"] = True
            state["in_date"] = state["depth"]
        elif (name in _DATE_PARTS and state["in_date"]
              and state["depth"] == state["in_date"] + 1 and name not in date_parts):
            date_parts[name] = None
            captures.append(["date:" + name, [], state["depth"]])

    def end(name):
        if name == "p":
            open_paras.pop()
        elif name in SECTIONS:
            open_sections.pop()
        if captures and captures[-1][2] == state["depth"]:
            cname, buf, _ = captures.pop()
            text = "".join(buf)
            if cname.startswith("date:"):
                date_parts[cname[5:]] = text
            else:
                seen[cname] = text
        if state["in_date"] == state["depth"]:
            state["in_date"] = 0
        state["depth"] -= 1

    def chars(data):
        for buf in open_paras:
            buf.append(data)
        for cap in captures:
            cap[1].append(data)

    def skipped(name, is_parameter_entity):
        raise _Undefined(f"undefined entity &{name};")

    def doctype_over():
        state["body"] = parser.CurrentByteIndex

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.SkippedEntityHandler = skipped
    parser.EndDoctypeDeclHandler = doctype_over
    try:
        content = _as_utf8(content)
        parser.Parse(content, True)
        # The parser accepts entities that the file declares, and unknown ones in attributes.
        if _OTHER_ENTITY.search(content, state["body"]) and \
                _OTHER_ENTITY.search(_LITERAL.sub(b"", content[state["body"]:])):
            raise _Undefined("an entity that is not predefined")
    except expat.ExpatError as exc:
        out["error"] = f"not well-formed XML: {exc}"
        return out
    except _Undefined as exc:
        out["error"] = f"not well-formed XML: {exc}"
        return out
    except (ValueError, LookupError, UnicodeError) as exc:
        out["error"] = f"cannot decode: {exc}"
        return out

    out["paragraphs"] = ["".join(buf) for buf in paragraphs]
    out["sections"] = sections
    out["pmcid"] = _as_number(seen.get("pmcid"), 64)
    for key, name in (("journal_title", "journal-title"), ("title", "article-title")):
        text = seen.get(name)
        out[key] = text.strip() if text is not None else None
    out["pub_year"] = _as_number(date_parts.get("year"), 32)
    out["pub_month"] = _as_number(date_parts.get("month"), 32)
    out["pub_day"] = _as_number(date_parts.get("day"), 32)
    return out
