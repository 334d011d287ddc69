"""Jobs that turn mentions into knowledge: relations, their evidence, and links nobody has reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.text import tokens_of
from litmine.operators import matching as M
from litmine.operators import relations as R
from litmine.operators import similar
from litmine.operators import tagger as TG
from litmine.operators import vocabulary as V
from litmine.operators import wiki as W
from litmine.operators.evidence import evidence_keys
from litmine.plans.mining import (_corpus, _version_dates, _vocab, calendar_date, mine_triples,
                                  mine_triples_saved_vocab, pair_cooccurrence, quarantine_articles)
from litmine.session import input_signature, materialize, stage_key, work_dir
from litmine.sinks.stages import stored
from litmine.sources import tables


def _sentence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches with the digest of their sentence."""
    # The digest is made before tokens get rows of their own, so once for each sentence.
    sentences = _corpus(spark, folder).sentences().withColumn("text_key", R.text_key(F.col("sentence")))
    tokens = sentences.select(*R.SENTENCE, "text_key", F.posexplode(tokens_of(F.col("sentence"))).alias("tok_idx", "token"))
    return M.match_terms(tokens, _vocab(spark, folder))


def _dates(spark: SparkSession, folder: str) -> DataFrame:
    return _version_dates(_corpus(spark, folder)).select(
        "doc_id", calendar_date(F.col("pub_year"), F.col("pub_month"), F.col("pub_day")).alias("date"))


def _knowledge_stage(spark: SparkSession, folder: str, name: str) -> str:
    """Where a part of the knowledge base is stored."""
    key = stage_key("knowledge", input_signature(spark, tables.table_path(folder, "article_files")),
                    input_signature(spark, tables.table_path(folder, "descriptors")))
    return work_dir(spark, "knowledge", key, name)


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored matches with the digest of their sentence: nodes and edges share one pass over the texts."""
    return stored(spark, _knowledge_stage(spark, folder, "mentions"), lambda: _sentence_matches(spark, folder).select(
        *R.SENTENCE, "text_key", "kind", "term"))


def knowledge_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each term that some article mentions, with its kind and the descriptors that name it."""
    named = V.classify_descriptors(tables.descriptors(spark, folder)).groupBy("kind", "term").agg(
        F.sort_array(F.collect_set("descriptor_ui")).alias("descriptor_uis"))
    used = _mentions(spark, folder).select("kind", "term").distinct()
    return used.join(named, ["kind", "term"])


def build_knowledge_base(spark: SparkSession, folder: str) -> DataFrame:
    """Relations of terms of different kinds that share a sentence, as the edges of a knowledge base.

    Each edge has the number of articles and of distinct sentences behind it, its first date, and
    the text and article of its first sentence. The nodes table, the edges table and the quarantine
    of unreadable files are stored. A term listed twice in a kind counts once; one listed under two
    kinds counts under each.
    """
    quarantine_articles(spark, folder)
    stored(spark, _knowledge_stage(spark, folder, "nodes"), lambda: knowledge_nodes(spark, folder))
    return stored(spark, _knowledge_stage(spark, folder, "edges"), lambda: R.relations(
        _mentions(spark, folder), _corpus(spark, folder).sentences(), _dates(spark, folder)))


def rank_hidden_links(spark: SparkSession, folder: str) -> DataFrame:
    """Relations to look into: for each disease, up to ten chemicals that no paragraph mentions with it.

    Those that share the most proteins with the disease come first.
    """
    links = pair_cooccurrence(spark, folder).select("pair", "term_a", "term_b")
    key = stage_key("links", input_signature(spark, tables.table_path(folder, "article_files")),
                    input_signature(spark, tables.table_path(folder, "descriptors")))
    return R.hidden_links(stored(spark, work_dir(spark, "knowledge", key, "links"), lambda: links))


#: Links are suggested from what was published before this date, and confirmed by what came later.
BACKTEST_DATE = "2016-01-01"


def backtest_hidden_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many suggested links later articles confirm, by rank, next to the rate of any unlinked pair.

    Suggestions come from articles dated before ``BACKTEST_DATE``, confirmations from the others.
    Articles without a date are left out.
    """
    matches = _corpus(spark, folder).matches(_vocab(spark, folder)).select("doc_id", "para_idx", "kind", "term")
    dated = matches.join(_dates(spark, folder).where("date is not null"), "doc_id").withColumn(
        "old", F.col("date") < F.lit(BACKTEST_DATE).cast("date"))
    pairs = R.cross_kind_pairs(dated, ["old", "doc_id", "para_idx"]).select(
        "old", F.concat_ws("-", "kind_a", "kind_b").alias("pair"), "term_a", "term_b").distinct()
    pairs = materialize(pairs, "backtest")
    links, terms = pairs.where("old").drop("old"), dated.where("old").select("kind", "term").distinct()
    later = pairs.where(~F.col("old") & (F.col("pair") == "chemical-disease")).select(
        F.col("term_a").alias("chemical"), F.col("term_b").alias("disease"), F.lit(1).alias("confirmed"))

    # Pairs of known terms without a link are counted, never listed.
    n = {row["kind"]: row["count"] for row in terms.groupBy("kind").count().collect()}
    linked = links.where(F.col("pair") == "chemical-disease").select(
        F.col("term_a").alias("chemical"), F.col("term_b").alias("disease"))
    of_kind = {kind: terms.where(F.col("kind") == kind).select(F.col("term").alias(kind)) for kind in ("chemical", "disease")}
    new = later.join(of_kind["chemical"], "chemical").join(of_kind["disease"], "disease").join(
        linked, ["chemical", "disease"], "left_anti").count()
    unlinked = n.get("chemical", 0) * n.get("disease", 0) - linked.count()
    by_rank = R.hidden_links(links).join(later, ["chemical", "disease"], "left").groupBy("rank").agg(
        F.count(F.lit(1)).alias("n_suggested"), F.count("confirmed").alias("n_confirmed"))
    return by_rank.select("rank", "n_suggested", "n_confirmed", (F.col("n_confirmed") / F.col("n_suggested")).alias("hit_rate"),
                          F.lit(new / unlinked if unlinked else None).cast("double").alias("base_rate"))


def corroborate_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and encyclopedia pages behind each pair of terms, to tell textbook knowledge from new findings.

    Articles count as in ``build_knowledge_base``. A page supports a pair when both terms are among the
    tokens of its current text.
    """
    pages = W.latest_wiki_revisions(tables.wiki_dump(spark, folder))
    tokens = pages.select("page_id", F.explode(F.array_distinct(tokens_of(F.col("text")))).alias("token"))
    on_pages = R.cross_kind_pairs(M.match_terms(tokens, _vocab(spark, folder)), ["page_id"]).groupBy(*R.PAIR).agg(
        F.count(F.lit(1)).alias("n_pages"))
    in_articles = build_knowledge_base(spark, folder).select(*R.PAIR, "n_articles")
    return in_articles.join(on_pages, R.PAIR, "full").select(
        *R.PAIR, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_articles", "n_pages")])


def preview_vocabulary_update(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs whose triple would be gained, lost or changed if the descriptors replaced the newest saved vocabulary."""
    place = ["doc_id", "para_idx"]
    old, new = (triples.select(*place, F.struct(*V.KINDS).alias(name)) for name, triples in (
        ("old", mine_triples_saved_vocab(spark, folder)), ("new", mine_triples(spark, folder))))
    change = F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "gained").otherwise("changed")
    return old.join(new, place, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *place, change.alias("change"),
        *[F.col(f"{side}.{kind}").alias(f"{side}_{kind}") for side in ("old", "new") for kind in V.KINDS])


def link_terms_to_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The encyclopedia page that describes each vocabulary term, at the end of all redirects."""
    terms = _vocab(spark, folder).where("term is not null").select("kind", "term").distinct()
    pages = W.resolved_titles(tables.wiki_dump(spark, folder))
    return terms.withColumn("name", W.page_name(F.col("term"))).join(pages, "name").select(
        "kind", "term", "page_id", "title", "n_redirects")


def recommend_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Further reading: for each article, the five others that discuss the same terms most closely.

    Articles whose terms all occur in every article get none.
    """
    return similar.most_similar(similar.term_weights(_corpus(spark, folder).matches(_vocab(spark, folder))))


def triples_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and articles behind each triple, apart for abstracts, captions, body text and the rest."""
    corpus = _corpus(spark, folder)
    sections = corpus.articles().select("doc_id", "sections")
    placed = corpus.triples(_vocab(spark, folder)).join(sections, "doc_id").withColumn(
        "section", F.get("sections", F.col("para_idx")))
    by_article = placed.groupBy(*V.KINDS, "section", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return by_article.groupBy(*V.KINDS, "section").agg(
        F.sum("n").alias("n_paragraphs"), F.count(F.lit(1)).alias("n_articles"))


def triple_evidence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct evidence sentences and articles behind each triple, to rank relations by support.

    Copied text counts once as a sentence, while every article that holds it counts.
    """
    rows = evidence_keys(_sentence_matches(spark, folder))
    articles = rows.select(*V.KINDS, "doc_id").distinct().groupBy(*V.KINDS).agg(F.count(F.lit(1)).alias("n_articles"))
    sentences = rows.select(*V.KINDS, F.explode("text_keys").alias("text_key")).distinct().groupBy(*V.KINDS).agg(
        F.count(F.lit(1)).alias("n_sentences"))
    return sentences.join(articles, V.KINDS).select(*V.KINDS, "n_sentences", "n_articles")


#: The labels of each kind's tokens, without their B- or I-.
LABEL_OF_KIND = {"chemical": "CHEM", "protein": "PROT", "disease": "DIS"}


def evaluate_matching(spark: SparkSession, folder: str) -> DataFrame:
    """How well three ways of matching the vocabulary find hand-labelled terms, by kind.

    Tokens that lie in a match are compared with the labels. Sequences with a missing label are
    left out. There are always nine rows; a precision or recall without tokens is null.
    """
    tokens = TG.complete_sequences(TG.unique_rows(tables.tagged_tokens(spark, folder)))
    sequences = tokens.groupBy("seq_id").agg(F.sort_array(F.collect_list(F.struct("tok_idx", "token", "label"))).alias("t"))
    sequences = sequences.select("seq_id", F.col("t.token").alias("tokens"), F.col("t.label").alias("labels"))
    placed = sequences.select("seq_id", F.posexplode("tokens").alias("tok_idx", "token"))
    vocab = _vocab(spark, folder)
    runs = M.match_phrases(sequences.drop("labels"), vocab)
    hits = {
        "exact": M.match_terms(placed, vocab),
        "ignore_case": M.match_terms(placed, vocab, ignore_case=True),
        "phrases": runs.withColumn("tok_idx", F.explode(F.sequence("tok_idx", F.col("tok_idx") + F.col("n_tokens") - 1))),
    }
    kinds = F.create_map(*[F.lit(x) for kind, label in LABEL_OF_KIND.items() for x in (label, kind)])
    true = sequences.select("seq_id", F.posexplode("labels").alias("tok_idx", "label")).where(
        F.col("label").rlike("^[BI]-")).select("seq_id", "tok_idx", kinds[F.substring("label", 3, 99)].alias("kind"),
                                               F.lit(True).alias("true")).where("kind is not null")
    rows = spark.createDataFrame([(rule, kind) for rule in hits for kind in V.KINDS], "rule string, kind string")
    counts = None
    for rule, found in hits.items():
        both = found.select("seq_id", "tok_idx", "kind", F.lit(True).alias("found")).distinct().join(
            true, ["seq_id", "tok_idx", "kind"], "full")
        part = both.groupBy("kind").agg(F.count_if(F.col("found") & F.col("true")).alias("n_correct"),
                                        F.count_if(F.col("found") & F.col("true").isNull()).alias("n_wrong"),
                                        F.count_if(F.col("found").isNull()).alias("n_missed")).withColumn("rule", F.lit(rule))
        counts = part if counts is None else counts.unionByName(part)
    full = rows.join(counts, ["rule", "kind"], "left").fillna(0)
    correct = F.col("n_correct")
    return full.select("rule", "kind", "n_correct", "n_wrong", "n_missed",
                       (correct / F.nullif(correct + F.col("n_wrong"), F.lit(0))).alias("precision"),
                       (correct / F.nullif(correct + F.col("n_missed"), F.lit(0))).alias("recall"))
