"""The article corpus as layered DataFrames.

Every layer is built from the listing in one narrow pass (parse, paragraphs,
sentences, tokens) and carries ``modification_time``; the current-version
filter is applied to the small rows a job keeps (mentions, counts), never to
the raw XML.  ``current_*`` helpers apply it for jobs that need the layer
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from litmine.operators import articles as A
from litmine.operators import matching as M
from litmine.operators.text import split_sentences, tokenize


class Corpus:
    """Lazy layers of an article listing (``path, modification_time, length, content``).

    Built from a listing, every layer covers all listed versions and the
    current-version filter is applied late, to small rows.  Built from
    ``current`` (the stored parse of each path's current version, see
    ``stored``), the layers are current already and no filter is needed.
    """

    def __init__(self, files: DataFrame | None, current: DataFrame | None = None):
        self.files = files
        if current is None:
            self.latest = A.latest_versions(files)
            self.parsed = A.parse_articles(files)
        else:
            self.latest = None
            self.parsed = current

    @classmethod
    def stored(cls, spark, files: DataFrame, path: str) -> "Corpus":
        """Corpus over the stored parse at ``path``, built first if unfinished.

        The stage holds one parsed row per path (its current version); every
        report over the same input reads it instead of parsing the XML again,
        and reads only the columns it uses.
        """
        from litmine.sinks.stages import stored
        return cls(files, current=stored(spark, path, lambda: A.current_articles(files)))

    # -- all listed versions (narrow, no shuffle) --------------------------
    def paragraphs_all(self) -> DataFrame:
        return A.paragraph_rows(self.parsed)

    def sentences_all(self) -> DataFrame:
        return split_sentences(self.paragraphs_all())

    def tokens_all(self) -> DataFrame:
        return tokenize(self.sentences_all())

    # -- current versions --------------------------------------------------
    def current(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        return A.keep_current(rows, self.latest, keys).drop("modification_time")

    def articles(self) -> DataFrame:
        """Current parsed version of each path (readable or not)."""
        return A.keep_current(self.parsed, self.latest, ["doc_id"])

    def only(self, rows: DataFrame) -> DataFrame:
        """Rows of current versions (repeats kept; for max-picks)."""
        return A.only_current(rows, self.latest)

    def counts(self, rows: DataFrame, count_cols: list[str]) -> DataFrame:
        """Per-version counts of current versions, repeats undone."""
        return A.current_counts(rows, self.latest, count_cols)

    def paragraphs(self) -> DataFrame:
        return self.current(self.paragraphs_all(), ["doc_id", "para_idx"])

    def sentences(self) -> DataFrame:
        return self.current(self.sentences_all(), ["doc_id", "para_idx", "sent_idx"])

    def tokens(self) -> DataFrame:
        return self.current(self.tokens_all(), ["doc_id", "para_idx", "sent_idx", "tok_idx"])

    def matches(self, vocab: DataFrame, ignore_case: bool = False) -> DataFrame:
        """Current matches of ``vocab`` (as in ``match_terms``), once each."""
        m = M.match_terms(self.tokens_all(), vocab, ignore_case=ignore_case)
        return self.current(m, M.MATCH_KEYS)

    def phrase_matches(self, vocab: DataFrame) -> DataFrame:
        m = M.match_phrases(self.sentences_all(), vocab)
        return self.current(m, M.MATCH_KEYS)

    def triples(self, vocab: DataFrame) -> DataFrame:
        """Triples of current versions.  The pick is a max, so repeats are harmless
        and the version filter runs on the few matched rows only."""
        m = self.only(M.match_terms(self.tokens_all(), vocab))
        return M.find_triples(m, vocab=vocab)