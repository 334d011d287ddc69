"""Sentences and tokens.  Both are narrow: each row is expanded where it lies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import clean_paragraph, sentence_pieces, tokens_of


def _passthrough(df: DataFrame, used: set[str]) -> list[str]:
    return [c for c in df.columns if c not in used]


def split_sentences(paragraphs: DataFrame) -> DataFrame:
    """One row per non-empty sentence: ..., para_idx, sent_idx, sentence.

    Pieces are numbered before empty ones are dropped.  Any extra columns of
    the input (for example ``modification_time``) are carried along.
    """
    keep = _passthrough(paragraphs, {"text"})
    return (paragraphs
            .select(*keep, F.posexplode(sentence_pieces(clean_paragraph(F.col("text"))))
                    .alias("sent_idx", "sentence"))
            .where(F.col("sentence") != ""))


def tokenize(sentences: DataFrame) -> DataFrame:
    """One row per token: ..., sent_idx, tok_idx, token (case kept)."""
    keep = _passthrough(sentences, {"sentence"})
    return sentences.select(*keep, F.posexplode(tokens_of(F.col("sentence")))
                            .alias("tok_idx", "token"))
