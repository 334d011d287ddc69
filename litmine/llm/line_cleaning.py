"""Quality rules that work on lines first and on the document last.

Every line is held against punctuation, navigation and boilerplate rules. Lines that
fail are removed. A document that loses too much of its text this way is rejected, as is
one that fails the whole-text base rules (too short, or mostly repeated phrases).

All of it is narrow: one pass over the text, no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.expressions import WORD_GAP, let, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a document's characters that line removal may take.
MAX_LOST_SHARE = 0.5
#: A line with a larger share of such characters is noise, not prose.
MAX_NOISE_SHARE = 0.1

SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
#: Prose closes at least one sentence: a mark, maybe quotes, brackets or footnote numbers, then a gap or the end.
SENTENCE_END = (r"[.!?:;…。｡！？؟۔।॥။።։][\"'”’»)\]」』）】》〉〕]*(?:\[[0-9A-Za-z]{1,3}\]|[¹²³⁰⁴-⁹])*"
                r"(?:[\x20\x09-\x0D\u00A0\u202F\u3000]|$)")
#: Scripts that end sentences without a mark.
UNMARKED_SCRIPT = r"[\p{IsThai}\p{IsLao}]{2}"
#: Menu or bread-crumb separators, with a gap or the line's end on both sides.
SEPARATOR = r"(?<![^\s\u00A0\u202F])[|»›•·]+(?![^\s\u00A0\u202F])"
#: Paired guillemets quote speech and separate nothing, whichever way they point.
QUOTED = r"[«‹]([^«»‹›]*)[»›]|[»›]([^«»‹›]*)[«‹]"
#: The most characters of a menu item.
ITEM_CHARS = 60
#: Notices and links that sites repeat on every page.
BOILERPLATE = (r"(?i)\b(all rights reserved|cookie policy|accept (all )?cookies|privacy policy|"
               r"terms of (use|service)|enable javascript|sign in to|log in to|back to top|"
               r"skip to content|subscribe to our|click here to|lorem ipsum)\b")
#: Marks that come doubled, or not at all, in prose.
NOISE = r"[!?]{2,}|[#*$%&|<>~^=_]+"


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay for the
    sort that finds where the repeats stand.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["h"] == b["h"], F.lit(False))

        found = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1))
                         | same(w, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(let(let(placed, repeated_starts), covered))

    windows = F.slice(F.transform(
        words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.size(words) - 2)
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(windows, count))


def text_measures(text: Column) -> Column:
    """Struct of the base measures of one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))
        .alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def _is_navigation(line: Column) -> Column:
    """True where two separators or more split most of the line into short items."""
    def mostly_short(items: Column) -> Column:
        def chars(found: Column) -> Column:
            return F.aggregate(found, F.lit(0), lambda n, item: n + F.length(item))

        short = F.filter(items, lambda item: F.length(item) <= ITEM_CHARS)
        return (F.size(items) > 2) & (2 * chars(short) > chars(items))

    def items_of(unquoted: Column) -> Column:
        return F.transform(F.split(unquoted, SEPARATOR), F.trim)

    return line.rlike(f"(?s){SEPARATOR}.*{SEPARATOR}") & let(
        items_of(F.regexp_replace(line, QUOTED, "$1$2")), mostly_short)


def line_passes(line: Column) -> Column:
    """True for a line of prose: it closes a sentence, and is no menu, notice or noise."""
    prose = F.length(F.regexp_replace(line, NOISE, ""))
    return ((line.rlike(SENTENCE_END) | line.rlike(UNMARKED_SCRIPT)) & ~_is_navigation(line) & ~line.rlike(BOILERPLATE)
            & (prose >= (1 - MAX_NOISE_SHARE) * F.length(line)))


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; blank lines stay as paragraph breaks."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(HAS_WORD)
                                 | line_passes(line)), "\n")


def _measured(docs: DataFrame, text_col: str, max_lost_share: float) -> DataFrame:
    """One struct per row: the measures, both verdicts and the clean text."""
    text = F.col(text_col)
    raw = docs.select(F.struct("*").alias("row"), text_measures(text).alias("m"),
                      clean_lines(text).alias("clean_text"), F.length(text).alias("n_chars"))
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    enough_left = F.length("clean_text") >= (1 - max_lost_share) * F.col("n_chars")
    return raw.select("row", "m", "clean_text", base_failed.alias("base_failed"),
                      (~base_failed & enough_left).alias("kept"))


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Measure, clean and judge every document.

    Returns one row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``.
    A null or empty text has no words, fails the base rules and keeps its null or empty
    clean text. Repeated rows are judged alike; other input columns are ignored.
    """
    judged = _measured(docs.select(id_col, text_col), text_col, max_lost_share)
    return judged.select(F.col("row")[id_col].alias(id_col), "m.*", "base_failed",
                         F.coalesce("kept", F.lit(False)).alias("kept"), "clean_text")


def keep_clean_documents(docs: DataFrame, text_col: str = "text",
                         max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """The documents that pass, without their failed lines.

    Keeps every column of ``docs``; ``n_chars`` is counted anew where there is one.
    """
    kept = _measured(docs, text_col, max_lost_share).where("kept")
    changed = {text_col: F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of a table folder."""
    return judge_lines(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")
