"""Mining jobs over a folder of stored tables.

Each job takes ``(spark, folder)``, where the folder holds the workload's
tables as ``<name>.parquet``, and returns its result as a DataFrame.  Jobs
that store stages put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.operators import articles as A
from litmine.operators import matching as M
from litmine.operators import vocabulary as V
from litmine.operators.stats import version_stats
from litmine.operators.text import split_sentences, tokenize
from litmine.plans.corpus import Corpus
from litmine.session import input_signature, stage_key, work_dir
from litmine.sinks.stages import stored
from litmine.sources import tables

TRIPLE_COLS = ["doc_id", "para_idx", "chemical", "protein", "disease"]


def _corpus(spark: SparkSession, folder: str) -> Corpus:
    """Corpus over the stored parse of the folder's article files (built once per input)."""
    files = tables.article_files(spark, folder)
    return Corpus.stored(spark, files, _articles_base(spark, folder) + "/current")


def _articles_base(spark: SparkSession, folder: str) -> str:
    key = stage_key("articles", input_signature(spark, tables.table_path(folder, "article_files")))
    return work_dir(spark, "articles", key)


def _vocab(spark: SparkSession, folder: str) -> DataFrame:
    return V.descriptor_vocabulary(tables.descriptors(spark, folder))


# ---------------------------------------------------------------- articles
def scan_articles(spark, folder):
    """One row per distinct path with journal, latest time and size, versions seen;
    the manifest (path, length) is written beside it for later runs."""
    files = tables.article_files(spark, folder)
    key = stage_key("manifest", input_signature(spark, tables.table_path(folder, "article_files")))
    stored(spark, work_dir(spark, "manifest", key),
           lambda: A.manifest(files))
    return A.scan_articles(files)


def _articles_stage(spark, folder):
    """Stored parse of each path's current version (one row per path)."""
    base = _articles_base(spark, folder)
    return _corpus(spark, folder).parsed, base


def extract_paragraphs(spark, folder):
    """Paragraphs of current readable articles, written as a stored stage."""
    current, base = _articles_stage(spark, folder)
    return stored(spark, base + "/paragraphs",
                  lambda: A.paragraph_rows(current.where(F.col("error").isNull()))
                  .select("doc_id", "para_idx", "text"))


def quarantine_articles(spark, folder):
    """Unreadable current versions with their error, written beside the results."""
    current, base = _articles_stage(spark, folder)
    return stored(spark, base + "/quarantine",
                  lambda: current.where(F.col("error").isNotNull())
                  .select("doc_id", "modification_time", "error"))


def split_sentences_job(spark, folder):
    """Sentences of current readable articles: ASCII-cleaned, cut after '.', '!' or '?' plus white
    space, abbreviations kept whole.
    """
    return _corpus(spark, folder).sentences().select("doc_id", "para_idx", "sent_idx", "sentence")


def tokenize_job(spark, folder):
    """Word and punctuation tokens of every sentence, numbered within the sentence."""
    return _corpus(spark, folder).tokens().select("doc_id", "para_idx", "sent_idx", "tok_idx",
                                                  "token")


def sample_articles(spark, folder, fraction=0.01, seed=42):
    """Distinct paths kept by a seeded draw on the path: the same sample on every rerun and
    partitioning.
    """
    return A.sample_articles(tables.article_files(spark, folder), fraction, seed)


def strip_char_refs(spark, folder):
    """Raw text of each current file with numeric character references removed and counted."""
    return A.strip_char_refs(tables.article_files(spark, folder))


def _metadata(spark, folder):
    """Bibliographic fields of readable current articles, from the stored parse."""
    return (A.version_metadata(_corpus(spark, folder).parsed)
            .where(F.col("error").isNull())
            .select("doc_id", *A.METADATA, "n_paragraphs"))


def article_metadata(spark, folder):
    """Archive id, journal, title, publication date and paragraph count of each readable article."""
    return _metadata(spark, folder)


def _current_stats(corpus: Corpus) -> DataFrame:
    return A.keep_current(version_stats(corpus.parsed), corpus.latest, ["doc_id"])


def corpus_counts(spark, folder):
    """Counts at each stage: directories, rows, files, readable, paragraphs,
    sentences, tokens."""
    corpus = _corpus(spark, folder)
    listing = tables.article_files(spark, folder).select("path").agg(
        F.count_distinct(A.journal_of(F.col("path"))).alias("directories"),
        F.count("*").alias("rows"),
        F.count_distinct("path").alias("files"))
    stats = _current_stats(corpus).where("readable").agg(
        F.count("*").alias("readable"),
        F.sum("n_paragraphs").alias("paragraphs"),
        F.sum("n_sentences").alias("sentences"),
        F.sum("n_tokens").alias("tokens"))
    def as_rows(agg, stages):
        pairs = F.array(*[F.struct(F.lit(s).alias("stage"),
                                   F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n"))
                          for s in stages])
        return agg.select(F.explode(pairs).alias("p")).select("p.stage", "p.n")
    return (as_rows(listing, ["directories", "rows", "files"])
            .unionByName(as_rows(stats, ["readable", "paragraphs", "sentences", "tokens"])))


def duplicate_paragraphs(spark, folder):
    """Cleaned paragraph texts found in two or more articles."""
    from litmine.functions.text import clean_paragraph
    paras = _corpus(spark, folder).paragraphs()
    cleaned = paras.select("doc_id", "para_idx", clean_paragraph(F.col("text")).alias("text")).where(
        F.col("text") != "")
    # Only digests and places are grouped; the text is fetched for one place of each repeated one.
    keyed = cleaned.select("doc_id", "para_idx", F.unhex(F.md5("text")).alias("text_key"))
    per_doc = keyed.groupBy("text_key", "doc_id").agg(F.count("*").alias("n"), F.min("para_idx").alias("para_idx"))
    repeated = (per_doc.groupBy("text_key")
                .agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_paragraphs"),
                     F.min(F.struct("doc_id", "para_idx")).alias("place"))
                .where(F.col("n_docs") >= 2)
                .select("place.*", "n_docs", "n_paragraphs"))
    return cleaned.join(repeated, ["doc_id", "para_idx"]).select("text", "n_docs", "n_paragraphs")


def article_text_stats(spark, folder):
    """Per readable article: paragraphs, empty paragraphs, sentences, tokens, mentions."""
    corpus = _corpus(spark, folder)
    stats = _current_stats(corpus).where("readable")
    mentions = (corpus.matches(_vocab(spark, folder))
                .groupBy("doc_id").agg(F.count("*").alias("n_mentions")))
    return (stats.join(mentions, "doc_id", "left")
            .select("doc_id", "n_paragraphs", "n_empty", "n_sentences", "n_tokens",
                    F.coalesce("n_mentions", F.lit(0)).cast("long").alias("n_mentions")))


def article_length_quantiles(spark, folder):
    """Approximate p50, p90 and p99 of paragraphs per readable article, per journal."""
    meta = _metadata(spark, folder)
    q = F.percentile_approx("n_paragraphs", [0.5, 0.9, 0.99], 10000)
    return (meta.groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
            .agg(q.alias("q"), F.count("*").alias("n_articles"))
            .select("journal", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"), "n_articles"))


def approx_distinct_words_per_journal(spark, folder):
    """Estimated distinct lower-cased tokens per journal, with the exact token count.

    Each file version is reduced to an HLL sketch of its words where it is
    parsed; only sketches are shuffled, and a journal's sketches are unioned.
    """
    corpus = _corpus(spark, folder)
    sketches = (corpus.tokens_all()
                .groupBy("doc_id", "modification_time")
                .agg(F.hll_sketch_agg(F.lower("token"), 14).alias("sketch")))
    current = A.keep_current(sketches, corpus.latest, ["doc_id"])
    words = (current.groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
             .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_words")))
    counts = (_current_stats(corpus).where("readable")
              .groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
              .agg(F.sum("n_tokens").alias("n_tokens")))
    return (words.join(counts, "journal")
            .where(F.col("n_tokens") > 0)
            .select("journal", F.col("approx_words").cast("long"), F.col("n_tokens").cast("long")))


def journal_summary(spark, folder):
    """Per journal: files, unreadable files, paragraphs, sentences, triples."""
    corpus = _corpus(spark, folder)
    stats = (_current_stats(corpus)
             .groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
             .agg(F.count("*").alias("n_files"),
                  F.sum(F.when(~F.col("readable"), 1).otherwise(0)).alias("n_unreadable"),
                  F.sum("n_paragraphs").alias("n_paragraphs"),
                  F.sum("n_sentences").alias("n_sentences")))
    triples = (corpus.triples(_vocab(spark, folder))
               .groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
               .agg(F.count("*").alias("n_triples")))
    out = stats.join(triples, "journal", "left")
    return out.select("journal", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                   ["n_files", "n_unreadable", "n_paragraphs", "n_sentences",
                                    "n_triples"]])


# ---------------------------------------------------------------- vocabulary
def classify_descriptors(spark, folder):
    """Descriptors classified as chemical, protein or disease by their first qualifying tree
    number.
    """
    return V.classify_descriptors(tables.descriptors(spark, folder))


def validate_descriptors(spark, folder):
    """Descriptor records that classification will drop or that look malformed, with the issue."""
    return V.validate_descriptors(tables.descriptors(spark, folder))


def scan_vocabulary(spark, folder):
    """Saved vocabulary files as one row per listed term with kind and list position."""
    return V.scan_vocabulary(tables.vocab_files(spark, folder))


def vocabulary_conflicts(spark, folder):
    """Terms of a saved file listed under several kinds or repeated within a kind."""
    return V.vocabulary_conflicts(V.scan_vocabulary(tables.vocab_files(spark, folder)))


def add_terms(spark, folder):
    """Descriptor vocabulary with the newest saved file's terms appended after each kind."""
    return V.add_terms(_vocab(spark, folder), V.saved_vocabulary(tables.vocab_files(spark, folder)))


def build_vocabulary(spark, folder):
    """Three ordered term lists; the vocabulary is also saved as one JSON object."""
    desc_path = tables.table_path(folder, "descriptors")
    key = stage_key("vocabulary", input_signature(spark, desc_path))
    path = work_dir(spark, "vocabulary", key, "json")
    lists = V.build_vocabulary(_vocab(spark, folder))
    from litmine.sinks.vocabulary import read_vocabulary_json, write_vocabulary_json
    write_vocabulary_json(spark, lists, path)
    return read_vocabulary_json(spark, path)


# ---------------------------------------------------------------- matching
def match_terms(spark, folder):
    """Every token equal to a vocabulary term (exact, case-sensitive), per vocabulary entry."""
    return _corpus(spark, folder).matches(_vocab(spark, folder)).select(
        "doc_id", "para_idx", "sent_idx", "tok_idx", "kind", "term", "term_pos")


def match_terms_ignore_case(spark, folder):
    """Vocabulary matches of tokens compared in lower case, with the token as written."""
    return _corpus(spark, folder).matches(_vocab(spark, folder), ignore_case=True).select(
        "doc_id", "para_idx", "sent_idx", "tok_idx", "token", "kind", "term", "term_pos")


def match_phrases(spark, folder):
    """Vocabulary terms matched as runs of consecutive tokens, multi-word terms included."""
    return _corpus(spark, folder).phrase_matches(_vocab(spark, folder)).select(
        "doc_id", "para_idx", "sent_idx", "tok_idx", "n_tokens", "kind", "term", "term_pos")


def mine_triples(spark, folder):
    """Triples of the descriptor vocabulary, with stored stages.

    Stages (each reused by a rerun over the same inputs): the parsed current
    articles, their paragraphs, the quarantine of unreadable files, the
    vocabulary, and the triples table itself.
    """
    desc_path = tables.table_path(folder, "descriptors")
    current, a_base = _articles_stage(spark, folder)
    a_key = a_base.rsplit("/", 1)[-1]
    stored(spark, a_base + "/quarantine",
           lambda: current.where(F.col("error").isNotNull())
           .select("doc_id", "modification_time", "error"))
    paragraphs = stored(spark, a_base + "/paragraphs",
                        lambda: A.paragraph_rows(current.where(F.col("error").isNull()))
                        .select("doc_id", "para_idx", "text"))
    v_key = stage_key("vocabulary", input_signature(spark, desc_path))
    vocab = stored(spark, work_dir(spark, "vocabulary", v_key, "table"),
                   lambda: _vocab(spark, folder))
    t_key = stage_key("triples", a_key, v_key)
    return stored(spark, work_dir(spark, "triples", t_key),
                  lambda: M.find_triples(M.match_terms(tokenize(split_sentences(paragraphs)),
                                                       vocab), vocab=vocab))


def _triples(spark, folder, vocab=None):
    return _corpus(spark, folder).triples(vocab if vocab is not None else _vocab(spark, folder))


def mine_triples_saved_vocab(spark, folder):
    """Triples with the newest saved vocabulary file instead of the descriptor records."""
    vocab = V.saved_vocabulary(tables.vocab_files(spark, folder))
    return _triples(spark, folder, vocab).select(*TRIPLE_COLS)


def mine_triples_ignore_case(spark, folder):
    """Triples when capitalised or upper-case mentions also count."""
    corpus = _corpus(spark, folder)
    vocab = _vocab(spark, folder)
    m = M.match_terms(corpus.tokens_all(), vocab, ignore_case=True)
    return M.find_triples(corpus.only(m), vocab=vocab)


def mine_triples_phrases(spark, folder):
    """Triples when multi-word vocabulary terms may also match."""
    corpus = _corpus(spark, folder)
    vocab = _vocab(spark, folder)
    m = M.match_phrases(corpus.sentences_all(), vocab)
    return M.find_triples(corpus.only(m), vocab=vocab)


def find_triples_all_combinations(spark, folder):
    """Every matched chemical, protein and disease combination of paragraphs with all three kinds.
    """
    corpus = _corpus(spark, folder)
    return M.find_triples_all_combinations(corpus.matches(_vocab(spark, folder)))


def tag_tokens(spark, folder):
    """Part-of-speech tag of each token from the tag lexicon (exact word, then lower case)."""
    tokens = _corpus(spark, folder).tokens().select("doc_id", "para_idx", "sent_idx", "tok_idx",
                                                    "token")
    return M.tag_tokens(tokens, tables.pos_lexicon(spark, folder))


def attach_evidence(spark, folder):
    """Triples with, per kind, the tagged sentence the chosen term came from."""
    corpus = _corpus(spark, folder)
    from litmine.operators.evidence import attach_evidence as attach
    return attach(corpus.sentences(), corpus.matches(_vocab(spark, folder)), tables.pos_lexicon(spark, folder))


# ---------------------------------------------------------------- reports
def triple_counts(spark, folder):
    """Paragraphs and articles reporting each chemical-protein-disease triple."""
    t = _triples(spark, folder)
    return t.groupBy("chemical", "protein", "disease").agg(
        F.count("*").alias("n_paragraphs"), F.count_distinct("doc_id").alias("n_articles"))


PAIR_TYPES = (("chemical", "protein"), ("chemical", "disease"), ("protein", "disease"))


def _cross_kind_pairs(a: str, b: str):
    """Array of (pair, term_a, term_b) for every term of kind a with every term of kind b."""
    def with_b(x):
        return F.transform(F.col(b), lambda y: F.struct(
            F.lit(f"{a}-{b}").alias("pair"), x.alias("term_a"), y.alias("term_b")))
    return F.flatten(F.transform(F.col(a), with_b))


def pair_cooccurrence(spark, folder):
    """Paragraphs and articles holding a term of one kind and a term of another.

    Each paragraph's matched terms are gathered per kind (bounded by the
    paragraph), its cross-kind pairs are emitted in place, and pairs are
    counted per article first, then overall; no join pairs rows.
    """
    m = (_corpus(spark, folder).matches(_vocab(spark, folder))
         .select("doc_id", "para_idx", "kind", "term"))
    sets = m.groupBy("doc_id", "para_idx").agg(*[
        F.collect_set(F.when(F.col("kind") == k, F.col("term"))).alias(k)
        for k in ("chemical", "protein", "disease")])
    pairs = F.flatten(F.array(*[_cross_kind_pairs(a, b) for a, b in PAIR_TYPES]))
    per_para = sets.select("doc_id", F.explode(pairs).alias("p")).select(
        "doc_id", "p.pair", "p.term_a", "p.term_b")
    per_doc = per_para.groupBy("pair", "term_a", "term_b", "doc_id").agg(F.count("*").alias("n"))
    return per_doc.groupBy("pair", "term_a", "term_b").agg(
        F.sum("n").alias("n_paragraphs"), F.count("*").alias("n_articles"))


def term_cooccurrence_pmi(spark, folder):
    """Pointwise mutual information of cross-kind term pairs over paragraphs.

    pmi = ln(n_ab * N / (n_a * n_b)), where n_ab counts paragraphs holding
    both terms, n_a and n_b the paragraphs holding each term (of its kind),
    and N all paragraphs of current readable articles.  High values mark
    pairs that appear together far more often than their frequencies
    suggest, which makes better relation edges than raw counts.
    """
    corpus = _corpus(spark, folder)
    pairs = pair_cooccurrence(spark, folder)
    m = (corpus.matches(_vocab(spark, folder))
         .select("kind", "term", "doc_id", "para_idx").distinct())
    per_term = m.groupBy("kind", "term").agg(F.count("*").alias("n"))
    n_total = (_current_stats(corpus).where("readable")
               .agg(F.sum("n_paragraphs")).first()[0]) or 0
    a = per_term.select(F.col("kind").alias("kind_a"), F.col("term").alias("term_a"),
                        F.col("n").alias("n_a"))
    b = per_term.select(F.col("kind").alias("kind_b"), F.col("term").alias("term_b"),
                        F.col("n").alias("n_b"))
    kinds = pairs.select("*", F.split("pair", "-")[0].alias("kind_a"),
                         F.split("pair", "-")[1].alias("kind_b"))
    joined = kinds.join(a, ["kind_a", "term_a"]).join(b, ["kind_b", "term_b"])
    pmi = F.log(F.col("n_paragraphs") * F.lit(float(n_total)) / (F.col("n_a") * F.col("n_b")))
    return joined.select("pair", "term_a", "term_b", "n_paragraphs", "n_a", "n_b",
                         pmi.alias("pmi"))


def _term_frequency(spark, folder):
    m = (_corpus(spark, folder).matches(_vocab(spark, folder))
         .select("kind", "term", "doc_id", "para_idx", "sent_idx", "tok_idx").distinct())
    per_para = m.groupBy("kind", "term", "doc_id", "para_idx").agg(F.count("*").alias("n"))
    per_doc = per_para.groupBy("kind", "term", "doc_id").agg(
        F.sum("n").alias("n"), F.count("*").alias("p"))
    return per_doc.groupBy("kind", "term").agg(
        F.sum("n").alias("n_mentions"), F.sum("p").alias("n_paragraphs"),
        F.count("*").alias("n_articles"))


def term_article_frequency(spark, folder):
    """Token occurrences, paragraphs and articles mentioning each vocabulary term."""
    return _term_frequency(spark, folder).select(
        "kind", "term", F.col("n_mentions").cast("long"), F.col("n_paragraphs").cast("long"),
        F.col("n_articles").cast("long"))


def top_terms_per_kind(spark, folder, k=10):
    """The ten most widely mentioned terms of each kind, by articles then mentions."""
    freq = _term_frequency(spark, folder)
    w = Window.partitionBy("kind").orderBy(F.desc("n_articles"), F.desc("n_mentions"),
                                           F.asc("term"))
    return (freq.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("kind", "rank", "term", F.col("n_articles").cast("long"),
                    F.col("n_mentions").cast("long")))


def approx_term_article_counts(spark, folder):
    """Estimated distinct articles per matched term (HLL++, 1% relative error)."""
    m = _corpus(spark, folder).matches(_vocab(spark, folder))
    return m.groupBy("kind", "term").agg(
        F.greatest(F.approx_count_distinct("doc_id", 0.01), F.lit(1)).cast("long")
        .alias("approx_articles"))


def _version_dates(corpus):
    meta = A.version_metadata(corpus.parsed).select("doc_id", "modification_time", "pub_year",
                                                     "pub_month", "pub_day")
    return A.keep_current(meta, corpus.latest, ["doc_id"])


def mentions_by_year(spark, folder):
    """Articles per publication year mentioning each term, for trends over time."""
    corpus = _corpus(spark, folder)
    docs = (corpus.matches(_vocab(spark, folder)).select("doc_id", "kind", "term").distinct())
    years = _version_dates(corpus).select("doc_id", "pub_year")
    return (docs.join(years, "doc_id")
            .groupBy("pub_year", "kind", "term").agg(F.count("*").alias("n_articles")))


def mentions_by_journal_year(spark, folder):
    """Mentions per journal, publication year and kind, to follow topic drift across journals.

    n_mentions counts match rows, n_terms distinct matched terms and n_articles distinct
    paths; a null year forms its own group.
    """
    corpus = _corpus(spark, folder)
    m = corpus.matches(_vocab(spark, folder)).select("doc_id", "kind", "term")
    years = _version_dates(corpus).select("doc_id", "pub_year")
    return (m.join(years, "doc_id")
            .groupBy(A.journal_of(F.col("doc_id")).alias("journal"), "pub_year", "kind")
            .agg(F.count("*").alias("n_mentions"), F.count_distinct("term").alias("n_terms"),
                 F.count_distinct("doc_id").alias("n_articles")))


def calendar_date(year, month, day):
    """The date of three integer parts, or null when a part is null or impossible."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    valid = (year.between(1, 9999) & month.between(1, 12) & day.between(1, 31))
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def first_seen_triples(spark, folder):
    """Earliest publication date, and article, at which each triple is reported."""
    corpus = _corpus(spark, folder)
    triples = corpus.triples(_vocab(spark, folder))
    dates = _version_dates(corpus).select(
        "doc_id", calendar_date(F.col("pub_year"), F.col("pub_month"), F.col("pub_day"))
        .alias("date"))
    joined = triples.join(dates, "doc_id", "left")
    first = F.min(F.when(F.col("date").isNotNull(), F.struct("date", "doc_id")))
    return (joined.groupBy("chemical", "protein", "disease")
            .agg(first.alias("f"), F.count_distinct("doc_id").alias("n_articles"))
            .select("chemical", "protein", "disease", F.col("f.date").alias("first_date"),
                    F.col("f.doc_id").alias("first_doc_id"), "n_articles"))


def unmatched_frequent_tokens(spark, folder, k=100):
    """The most widespread lower-case words that are not vocabulary terms."""
    corpus = _corpus(spark, folder)
    words = corpus.tokens_all().where(F.col("token").rlike("^[a-z]+$"))
    per_version = words.groupBy("doc_id", "modification_time", "token").agg(
        F.count("*").alias("n"))
    current = corpus.counts(per_version, ["n"])
    terms = _vocab(spark, folder).select(F.col("term").alias("token")).where(
        F.col("token").isNotNull()).distinct()
    from litmine.session import small_side
    terms, _ = small_side(terms)
    counts = (current.join(terms, "token", "left_anti")
              .groupBy("token").agg(F.count("*").alias("n_articles"), F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n_articles"), F.desc("n"), F.asc("token")).limit(k)
    w = Window.orderBy(F.desc("n_articles"), F.desc("n"), F.asc("token"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token",
                      F.col("n_articles").cast("long"), F.col("n").cast("long"))


def mentions_by_tree_branch(spark, folder):
    """Mentions rolled up to the top-level branch of each term's deciding tree number."""
    corpus = _corpus(spark, folder)
    classified = V.classify_descriptors(tables.descriptors(spark, folder)).select(
        "kind", "term_pos", F.substring("tree_number", 1, 3).alias("branch"))
    from litmine.session import small_side
    classified, _ = small_side(classified)
    m = corpus.matches(_vocab(spark, folder)).join(classified, ["kind", "term_pos"])
    return m.groupBy("branch", "kind").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("term").alias("n_terms"),
        F.count_distinct("doc_id").alias("n_articles"))


def near_duplicate_paragraphs(spark, folder):
    """Paragraph pairs of different articles with shingle Jaccard at least 0.8."""
    from litmine.operators.dedup import near_duplicates, signatures
    corpus = _corpus(spark, folder)
    sigs = corpus.current(signatures(corpus.paragraphs_all()), ["doc_id", "para_idx"])
    return near_duplicates(sigs)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views by name) that
# state what some jobs return; tests compare the jobs with them.

CLASSIFIED_DESCRIPTORS_SQL = r"""
WITH decided AS (
  SELECT descriptor_ui, record_pos, lower(descriptor_name.string) AS term,
         list_filter(tree_number_list.tree_number,
                     lambda t: t LIKE 'C%' OR t LIKE 'D%')[1] AS tree_number
  FROM descriptors),
kinded AS (
  SELECT *, CASE WHEN tree_number LIKE 'D12%' THEN 'protein'
                 WHEN tree_number LIKE 'C%' THEN 'disease' ELSE 'chemical' END AS kind
  FROM decided WHERE tree_number IS NOT NULL)
SELECT kind, term,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY record_pos) - 1 AS INTEGER) AS term_pos,
       descriptor_ui, tree_number
FROM kinded
"""

DESCRIPTOR_ISSUES_SQL = r"""
WITH d AS (SELECT descriptor_ui, descriptor_name.string AS name,
                  tree_number_list.tree_number AS tn FROM descriptors)
SELECT descriptor_ui, 'no_tree_numbers' AS issue FROM d WHERE tn IS NULL OR len(tn) = 0
UNION ALL
SELECT descriptor_ui, 'unclassified' FROM d
WHERE len(tn) > 0 AND len(list_filter(tn, lambda t: t LIKE 'C%' OR t LIKE 'D%')) = 0
UNION ALL
SELECT descriptor_ui, 'bad_tree_number' FROM d
WHERE len(tn) > 0 AND len(list_filter(
  tn, lambda t: t IS NULL OR NOT regexp_full_match(t, '[A-Z][0-9]{2}(\.[0-9]{3})*'))) > 0
UNION ALL
SELECT descriptor_ui, 'outer_space' FROM d WHERE regexp_matches(name, '^\s|\s$')
UNION ALL
SELECT descriptor_ui, 'non_ascii_name' FROM d WHERE regexp_matches(name, '[^\x01-\x7F]')
UNION ALL
SELECT descriptor_ui, 'null_name' FROM d WHERE name IS NULL
"""

VOCABULARY_FILE_TERMS_SQL = r"""
WITH l AS (
  SELECT file_name, 'chemical' AS kind, list_filter(chemicals, lambda x: x IS NOT NULL) AS terms
  FROM vocab_files
  UNION ALL
  SELECT file_name, 'protein', list_filter(proteins, lambda x: x IS NOT NULL) FROM vocab_files
  UNION ALL
  SELECT file_name, 'disease', list_filter(diseases, lambda x: x IS NOT NULL) FROM vocab_files),
e AS (
  SELECT file_name, kind, unnest(generate_series(0, len(terms) - 1)) AS p, unnest(terms) AS t
  FROM l WHERE len(terms) > 0)
SELECT file_name, kind, CAST(p AS INTEGER) AS term_pos, lower(t) AS term FROM e
"""

VOCABULARY_CONFLICTS_SQL = r"""
WITH s AS (""" + VOCABULARY_FILE_TERMS_SQL + r""")
SELECT file_name, term, list_sort(list_distinct(list(kind))) AS kinds, count(*) AS n_entries
FROM s GROUP BY file_name, term HAVING count(*) >= 2
"""

VOCABULARY_WITH_ADDED_TERMS_SQL = r"""
WITH c AS (""" + CLASSIFIED_DESCRIPTORS_SQL + r"""),
s AS (""" + VOCABULARY_FILE_TERMS_SQL + r"""),
newest AS (SELECT file_name FROM vocab_files ORDER BY saved_at DESC, file_name DESC LIMIT 1),
u AS (SELECT s.kind, s.term, s.term_pos FROM s JOIN newest USING (file_name)),
off AS (SELECT kind, max(term_pos) + 1 AS o FROM c GROUP BY kind)
SELECT kind, term, term_pos, 'base' AS origin FROM c
UNION ALL
SELECT u.kind, u.term, CAST(coalesce(off.o, 0) + u.term_pos AS INTEGER), 'added'
FROM u LEFT JOIN off USING (kind)
"""

ARTICLE_LISTING_SQL = r"""
WITH v AS (SELECT DISTINCT path, modification_time, length FROM article_files),
g AS (SELECT path, max(modification_time) AS mt, arg_max(length, modification_time) AS length,
             count(*) AS n FROM v GROUP BY path)
SELECT path AS doc_id, regexp_extract(path, '([^/]+)/[^/]*$', 1) AS journal,
       mt AS modification_time, length, CAST(n AS INTEGER) AS n_versions
FROM g
"""
