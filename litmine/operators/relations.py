"""Relations between vocabulary terms, and what they suggest.

Terms of different kinds are related when they are mentioned together. The vocabulary does not
grow with the articles, so a table of related pairs has a bound. What grows is counted before it is
shuffled, and sentences are compared by digest, so that their texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.operators.vocabulary import KINDS
from litmine.session import materialize, small_side

PAIR = ["kind_a", "term_a", "kind_b", "term_b"]
SENTENCE = ["doc_id", "para_idx", "sent_idx"]
#: Neighbours of a protein that one task pairs with the chemicals of that protein.
NEIGHBOURS_PER_PART = 1000


def text_key(text: Column) -> Column:
    """A digest that tells texts apart, in 16 bytes."""
    return F.unhex(F.md5(text))


def cross_kind_pairs(matches: DataFrame, unit: list[str]) -> DataFrame:
    """``unit`` and each distinct pair of terms of different kinds that one unit mentions.

    ``matches`` have ``unit``, ``kind`` and ``term``. A unit, such as a sentence, bounds its own pairs.
    """
    def pairs(kind_a: str, kind_b: str) -> Column:
        return F.flatten(F.transform(kind_a, lambda a: F.transform(kind_b, lambda b: F.struct(
            F.lit(kind_a).alias("kind_a"), a.alias("term_a"), F.lit(kind_b).alias("kind_b"), b.alias("term_b")))))

    terms = matches.groupBy(*unit).agg(*[
        F.collect_set(F.when(F.col("kind") == kind, F.col("term"))).alias(kind) for kind in KINDS])
    all_pairs = F.concat(*[pairs(a, b) for i, a in enumerate(KINDS) for b in KINDS[i + 1:]])
    return terms.select(*unit, F.explode(all_pairs).alias("pair")).select(*unit, "pair.*")


def relations(matches: DataFrame, sentences: DataFrame, dates: DataFrame) -> DataFrame:
    """Pairs of terms that share a sentence, with their support and their first evidence.

    ``matches`` have the place of a sentence, its ``text_key``, ``kind`` and ``term``; ``sentences`` the
    place and ``sentence``; ``dates`` a ``date`` for each ``doc_id``. The first evidence is the pair's
    first sentence by date (null last), article and place.
    """
    pairs = cross_kind_pairs(matches, [*SENTENCE, "text_key"])
    texts = pairs.select(*PAIR, "text_key").distinct().groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_sentences"))
    by_article = pairs.groupBy(*PAIR, "doc_id").agg(F.min(F.struct("para_idx", "sent_idx")).alias("place"))
    first = F.struct(F.col("date").isNull().alias("undated"), "date", "doc_id", "place.para_idx", "place.sent_idx")
    articles = by_article.join(dates.select("doc_id", "date"), "doc_id", "left").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_articles"), F.min("date").alias("first_date"), F.min(first).alias("first"))
    # Stored, because the edges are read twice: for the sentences they need, and for the result.
    edges = materialize(articles.join(texts, PAIR).select(
        *PAIR, "n_articles", "n_sentences", "first_date", *[f"first.{c}" for c in SENTENCE]), "edges")
    wanted, _ = small_side(edges.select(*SENTENCE).distinct())
    evidence = sentences.select(*SENTENCE, "sentence").join(wanted, SENTENCE)
    return edges.join(evidence, SENTENCE).select(
        *PAIR, "n_articles", "n_sentences", "first_date", F.col("doc_id").alias("evidence_doc_id"),
        F.col("sentence").alias("evidence"))


def hidden_links(links: DataFrame, top: int = 10) -> DataFrame:
    """For each disease, the ``top`` chemicals that no text links to it and that share the most proteins.

    ``links`` are distinct ``(pair, term_a, term_b)`` rows, ``pair`` naming both kinds as in
    ``chemical-protein``. Ties go to the first chemical. A protein that many diseases are linked
    to is dealt out in parts, so no task pairs all its chemicals with all its diseases.
    """
    def of(kinds: str, a: str, b: str) -> DataFrame:
        return links.where(F.col("pair") == kinds).select(F.col("term_a").alias(a), F.col("term_b").alias(b))

    chemicals, diseases = of("chemical-protein", "chemical", "protein"), of("protein-disease", "protein", "disease")
    parts = diseases.groupBy("protein").agg(F.ceil(F.count(F.lit(1)) / NEIGHBOURS_PER_PART).alias("parts"))
    dealt_diseases = diseases.join(parts, "protein").withColumn("part", F.pmod(F.xxhash64("disease"), "parts")).drop("parts")
    dealt_chemicals = chemicals.join(parts, "protein").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    shared = (dealt_chemicals.join(dealt_diseases, ["protein", "part"])
              .groupBy("disease", "chemical").agg(F.count(F.lit(1)).alias("n_proteins")))
    rank = F.row_number().over(Window.partitionBy("disease").orderBy(F.desc("n_proteins"), "chemical"))
    kept = (shared.join(of("chemical-disease", "chemical", "disease"), ["chemical", "disease"], "left_anti")
            .withColumn("rank", rank).where(F.col("rank") <= top))
    # Only the few links kept list their proteins.
    return (kept.join(chemicals, "chemical").join(diseases, ["protein", "disease"])
            .groupBy("disease", "rank", "chemical", "n_proteins")
            .agg(F.sort_array(F.collect_list("protein")).alias("proteins"))
            .select("disease", "rank", "chemical", "n_proteins", "proteins"))
