"""Vocabulary mentions in tokens, and chemical-protein-disease triples.

Tokens are the large side; the vocabulary is a side table of bounded size,
so the match is a broadcast hash join after a checked row count (a shuffle
join beyond the limit).  Selection of one term per paragraph and kind is a
single aggregation keyed by paragraph, with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.functions.text import tokens_of
from litmine.operators.vocabulary import KINDS
from litmine.session import small_side

MATCH_KEYS = ["doc_id", "para_idx", "sent_idx", "tok_idx", "kind", "term_pos"]


def _context(tokens: DataFrame) -> list[str]:
    return [c for c in tokens.columns if c not in ("token", "tokens")]


def match_terms(tokens: DataFrame, vocab: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Every token equal to a vocabulary term, one row per token and entry.

    With ``ignore_case`` the token's lower case is compared, and the token as
    written is kept in a ``token`` column.  Terms with a space can never equal
    a token and are left out of the join.
    """
    terms = vocab.select("kind", "term", "term_pos").where(
        F.col("term").isNotNull() & ~F.col("term").contains(" "))
    terms, _ = small_side(terms)
    key = F.lower(F.col("token")) if ignore_case else F.col("token")
    joined = tokens.join(terms, key == F.col("term"))
    cols = _context(tokens) + (["token"] if ignore_case else []) + ["kind", "term", "term_pos"]
    return joined.select(*cols)


def match_phrases(sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Terms as runs of consecutive tokens of one sentence (``sentence``, or its ``tokens`` as a list).

    Each term is split by the token pattern; it matches where its token list
    equals the sentence's tokens from ``tok_idx`` on.  Candidates come from a
    broadcast join on the first token; the rest is compared with ``slice``.
    Overlapping matches are all kept; a term without tokens never matches.
    """
    terms = (vocab.select("kind", "term", "term_pos",
                          tokens_of(F.col("term")).alias("term_tokens"))
             .where(F.size("term_tokens") > 0)
             .select("*", F.col("term_tokens")[0].alias("first_token"),
                     F.size("term_tokens").cast("int").alias("n_tokens")))
    terms, _ = small_side(terms)
    if "tokens" not in sentences.columns:
        sentences = sentences.withColumn("tokens", tokens_of(F.col("sentence"))).drop("sentence")
    keep = [c for c in sentences.columns if c != "tokens"]
    starts = sentences.select(*keep, "tokens", F.posexplode("tokens").alias("tok_idx", "token"))
    cand = starts.join(terms, F.col("token") == F.col("first_token"))
    hit = cand.where((F.col("n_tokens") == 1)
                     | (F.slice("tokens", F.col("tok_idx") + 1, F.col("n_tokens"))
                        == F.col("term_tokens")))
    return hit.select(*keep, "tok_idx", "n_tokens", "kind", "term", "term_pos")


def select_mentions(matches: DataFrame, keys=("doc_id", "para_idx")) -> DataFrame:
    """One term per paragraph and kind: highest sent_idx, then highest term_pos.

    Result columns: keys plus one struct column per kind (null if unmatched),
    each ``(sent_idx, term_pos, term)``.
    """
    picks = [F.max(F.when(F.col("kind") == kind, F.struct("sent_idx", "term_pos", "term")))
             .alias(kind) for kind in KINDS]
    return matches.groupBy(*keys).agg(*picks)


def find_triples(matches: DataFrame, keys=("doc_id", "para_idx"),
                 vocab: DataFrame | None = None) -> DataFrame:
    """Paragraphs with all three kinds: keys, chemical, protein, disease.

    With ``vocab`` (the ``(kind, term, term_pos)`` table the matches came
    from) the pick is a hash aggregate of one packed long per kind,
    ``sent_idx * 2**32 + term_pos``, and the term is looked up afterwards in
    the broadcast vocabulary; otherwise a max over structs is used.
    """
    if vocab is not None:
        return _find_triples_packed(matches, list(keys), vocab)
    picked = select_mentions(matches, keys)
    complete = picked.where(F.col("chemical").isNotNull() & F.col("protein").isNotNull()
                            & F.col("disease").isNotNull())
    return complete.select(*keys, *[F.col(f"{k}.term").alias(k) for k in KINDS])


def find_triples_all_combinations(matches: DataFrame) -> DataFrame:
    """Every distinct (chemical, protein, disease) of a paragraph with all three kinds.

    The candidates of a paragraph are bounded by the paragraph's own matches.
    """
    sets = matches.groupBy("doc_id", "para_idx").agg(*[
        F.collect_set(F.when(F.col("kind") == k, F.col("term"))).alias(k) for k in KINDS])
    out = sets.where((F.size("chemical") > 0) & (F.size("protein") > 0) & (F.size("disease") > 0))
    for k in KINDS:
        out = out.withColumn(k, F.explode(k))
    return out.select("doc_id", "para_idx", *KINDS)


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Part-of-speech tag of each token from a ``(word, tag, n)`` lexicon.

    The tag with the greatest count for the exact token wins (ties: first tag
    in ascending order); without an entry, the same for the lower-cased token;
    otherwise null.  The lexicon is reduced to one best tag per word first,
    then joined twice (exact, then lower-cased).
    """
    lex = lexicon.dropDuplicates(["word", "tag"])
    # Ties on n go to the smallest tag: rank by (n desc, tag asc) explicitly.
    best = (lex.groupBy("word")
            .agg(F.min(F.struct(F.negative("n").alias("neg_n"), F.col("tag"))).alias("_b"))
            .select("word", F.col("_b.tag").alias("tag")))
    best, _ = small_side(best)
    exact = best.select(F.col("word").alias("_w1"), F.col("tag").alias("_t1"))
    lower = best.select(F.col("word").alias("_w2"), F.col("tag").alias("_t2"))
    out = (tokens.join(exact, F.col("token") == F.col("_w1"), "left")
           .join(lower, F.lower(F.col("token")) == F.col("_w2"), "left"))
    return out.select(*[c for c in tokens.columns],
                      F.coalesce("_t1", "_t2").alias("tag"))


_SHIFT = 1 << 32


def _find_triples_packed(matches: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    packed = F.col("sent_idx").cast("long") * F.lit(_SHIFT) + F.col("term_pos").cast("long")
    picked = matches.groupBy(*keys).agg(*[
        F.max(F.when(F.col("kind") == k, packed)).alias(k) for k in KINDS])
    complete = picked.where(F.col("chemical").isNotNull() & F.col("protein").isNotNull()
                            & F.col("disease").isNotNull())
    terms, _ = small_side(vocab.select("kind", "term", "term_pos"))
    out = complete
    for k in KINDS:
        t = terms.where(F.col("kind") == k).select(F.col("term_pos").alias(f"_{k}_pos"),
                                                   F.col("term").alias(f"_{k}_term"))
        out = out.join(t, F.pmod(F.col(k), F.lit(_SHIFT)) == F.col(f"_{k}_pos"))
    return out.select(*keys, *[F.col(f"_{k}_term").alias(k) for k in KINDS])
