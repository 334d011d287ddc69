"""Evidence for triples: the sentence that each chosen term came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import tokens_of
from litmine.operators.matching import tag_tokens
from litmine.operators.vocabulary import KINDS
from litmine.session import small_side

PARAGRAPH = ["doc_id", "para_idx"]


def _chosen(matches: DataFrame, *columns: str) -> DataFrame:
    """Per paragraph with all three kinds, the chosen match of each kind as a struct."""
    picks = matches.groupBy(*PARAGRAPH).agg(*[
        F.max(F.when(F.col("kind") == kind, F.struct("sent_idx", "term_pos", "term", *columns))).alias(kind)
        for kind in KINDS])
    return picks.where(" and ".join(f"{kind} is not null" for kind in KINDS))


def evidence_keys(matches: DataFrame) -> DataFrame:
    """``doc_id``, the triple, and ``text_keys``: the digests of its one to three evidence sentences."""
    return _chosen(matches, "text_key").select(
        "doc_id", F.array_distinct(F.array(*[f"{kind}.text_key" for kind in KINDS])).alias("text_keys"),
        *[F.col(f"{kind}.term").alias(kind) for kind in KINDS])


def attach_evidence(sentences: DataFrame, matches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Triples plus ``<kind>_tags``: the chosen sentence's (token, tag) list.

    Triples are picked from matches alone. Then only the sentences they came from are fetched,
    tokenised again and tagged.  Token order is explicit (``tok_idx``), never the arrival order of rows.
    """
    triples = _chosen(matches).select(
        *PARAGRAPH, *[F.col(f"{kind}.term").alias(kind) for kind in KINDS],
        *[F.col(f"{kind}.sent_idx").alias(f"_{kind}_sent") for kind in KINDS])
    place = [*PARAGRAPH, "sent_idx"]
    wanted, _ = small_side(triples.select(
        *PARAGRAPH, F.explode(F.array(*[f"_{kind}_sent" for kind in KINDS])).alias("sent_idx")).distinct())
    tokens = sentences.select(*place, "sentence").join(wanted, place).select(
        *place, F.posexplode(tokens_of(F.col("sentence"))).alias("tok_idx", "token"))
    tags = tag_tokens(tokens, lexicon).groupBy(*place).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("tok_idx", "token", "tag"))),
                    lambda e: F.struct(e["token"].alias("token"), e["tag"].alias("tag"))).alias("tags"))
    # All sentences of a paragraph that a triple came from: three at most.
    by_paragraph = tags.groupBy(*PARAGRAPH).agg(F.map_from_entries(F.collect_list(F.struct("sent_idx", "tags"))).alias("tags"))
    return triples.join(by_paragraph, PARAGRAPH).select(
        *PARAGRAPH, *KINDS, *[F.col("tags")[F.col(f"_{kind}_sent")].alias(f"{kind}_tags") for kind in KINDS])
