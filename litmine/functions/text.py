"""Text rules as Spark column expressions (JVM regular expressions).

All rules run inside whole-stage code generation; no Python is involved.
The patterns are the fixed text rules of the engine, listed together here:

- non-ASCII characters are deleted;
- leading and trailing runs of space, tab, CR and LF are deleted;
- a sentence ends after '.', '!' or '?' followed by white space, which is
  removed; the cut is undone after the abbreviations Dr., Fig., al., vs.,
  e.g. and i.e. when they start the text or follow a space or '(';
- a token is a run of letters and digits, optionally joined by single '-',
  '.' or '/', or any single character that is neither white space, a letter
  nor a digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"
OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
SENTENCE_END = r"([.!?])[ \t\r\n]+"
CUT = "\u001f"
# Abbreviations after which a '.' followed by white space does not end a sentence.
ABBREVIATIONS = ["Dr", "Fig", "al", "vs", r"e\.g", r"i\.e"]
ABBREVIATION_CUT = r"(^|[ (])(" + "|".join(ABBREVIATIONS) + r")\." + CUT
TOKEN = r"[\p{L}\p{N}]+(?:[-./][\p{L}\p{N}]+)*|[^ \t\r\n\p{L}\p{N}]"


def ascii_only(text: Column) -> Column:
    """Delete every non-ASCII character."""
    return F.regexp_replace(text, NON_ASCII, "")


def strip_outer(text: Column) -> Column:
    """Delete leading and trailing space, tab, CR and LF (``trim`` keeps tabs)."""
    return F.regexp_replace(text, OUTER_SPACE, "")


def clean_paragraph(text: Column) -> Column:
    """ASCII-only text without outer white space."""
    return strip_outer(ascii_only(text))


def sentence_pieces(clean: Column) -> Column:
    """Array of sentence pieces of a cleaned paragraph, empty pieces included."""
    cut = F.regexp_replace(clean, SENTENCE_END, "$1" + CUT)
    joined = F.regexp_replace(cut, ABBREVIATION_CUT, "$1$2. ")
    return F.split(joined, CUT, -1)


def tokens_of(text: Column) -> Column:
    """Array of tokens: successive non-overlapping matches of the token pattern."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)
