"""Hand-derived cases for the text rules, matching, classification and expansion.

All article text, names and vectors below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from litmine.functions.xmlparse import parse_article
from litmine.operators import articles as A
from litmine.operators import embeddings as E
from litmine.operators import matching as M
from litmine.operators import vocabulary as V
from litmine.operators.text import split_sentences, tokenize

VOCAB = [("chemical", "aspirin", 0), ("chemical", "insulin", 1), ("chemical", "folic acid", 2),
         ("protein", "albumin", 0), ("protein", "ferritin", 1),
         ("disease", "asthma", 0), ("disease", "anemia", 1)]


def _paragraphs(spark, texts):
    return spark.createDataFrame([("d", i, t) for i, t in enumerate(texts)],
                                 "doc_id string, para_idx int, text string")


def _triples(spark, texts, phrases=False, ignore_case=False):
    vocab = spark.createDataFrame(VOCAB, "kind string, term string, term_pos int")
    sents = split_sentences(_paragraphs(spark, texts))
    if phrases:
        m = M.match_phrases(sents, vocab)
    else:
        m = M.match_terms(tokenize(sents), vocab, ignore_case=ignore_case)
    out = {}
    for packed in (False, True):
        rows = M.find_triples(m, vocab=vocab if packed else None).collect()
        out[packed] = {r["para_idx"]: (r["chemical"], r["protein"], r["disease"]) for r in rows}
    assert out[False] == out[True]
    return out[True]


def test_matching_cases(spark):
    texts = ["We gave aspirin and insulin. Serum albumin fell in asthma.",
             "Both insulin and aspirin raised ferritin. Later aspirin eased anemia.",
             "Aspirin lowered albumin in asthma.",
             "Oral folic acid raised ferritin in anemia.",
             "The aspirin-induced asthma left albumin stable.",
             "Only aspirin and albumin appear."]
    got = _triples(spark, texts)
    assert got == {0: ("insulin", "albumin", "asthma"), 1: ("aspirin", "ferritin", "anemia")}
    assert _triples(spark, texts, ignore_case=True)[2] == ("aspirin", "albumin", "asthma")
    assert _triples(spark, texts, phrases=True)[3] == ("folic acid", "ferritin", "anemia")


def test_phrase_position(spark):
    vocab = spark.createDataFrame(VOCAB, "kind string, term string, term_pos int")
    sents = split_sentences(_paragraphs(spark, ["Oral folic acid raised"]))
    rows = M.match_phrases(sents, vocab).collect()
    assert [(r["term"], r["tok_idx"], r["n_tokens"]) for r in rows] == [("folic acid", 1, 2)]


def test_sentences_and_tokens(spark):
    text = "Dr. Lee gave 2.5 mg of IL-2, e.g. daily. It worked! p53 rose."
    sents = split_sentences(_paragraphs(spark, [text]))
    got = [r["sentence"] for r in sents.orderBy("sent_idx").collect()]
    assert got == ["Dr. Lee gave 2.5 mg of IL-2, e.g. daily.", "It worked!", "p53 rose."]
    toks = [r["token"] for r in tokenize(sents).where("sent_idx = 0").orderBy("tok_idx").collect()]
    assert toks == ["Dr", ".", "Lee", "gave", "2.5", "mg", "of", "IL-2", ",", "e.g", ".", "daily", "."]


def test_cleaning(spark):
    sents = split_sentences(_paragraphs(spark, ["  café TNF-α x \t", ""]))
    assert [r["sentence"] for r in sents.collect()] == ["caf TNF- x"]


def test_paragraph_rules():
    doc = b"<a><p>One <i>two</i> three <list><p>in</p></list> end.</p><p>Four</p></a>"
    assert parse_article(doc)["paragraphs"] == ["One two three in end.", "in", "Four"]
    assert parse_article(b"<a><p>x</a>")["error"]
    assert parse_article(b"<a><p>a&nbsp;b</p></a>")["error"]
    assert parse_article(b"")["error"]
    assert parse_article(b"<html><body>Not found</body></html>")["paragraphs"] == []
    assert parse_article(b"<a><p/><p>x&#945;&amp;</p></a>")["paragraphs"] == ["", "xα&"]


def test_char_refs(spark):
    ts = datetime.datetime(2016, 1, 1)
    files = spark.createDataFrame(
        [("p1", ts, 1, b"a&#945;&#946;b &amp; &#x3b2; &# x"), ("p2", ts, 1, b"\xff\xfeok")],
        "path string, modification_time timestamp, length long, content binary")
    got = {r["doc_id"]: (r["cleaned"], r["n_removed"]) for r in A.strip_char_refs(files).collect()}
    assert got["p1"] == ("ab &amp;  &# x", 3)
    assert got["p2"] == ("ok", 0)


def test_classification(spark):
    rows = [("Q1", ("Ferritin",), (["D12.776"],), 0), ("Q2", ("Aspirin",), (["D06.472", "D12.644"],), 1),
            ("Q3", ("Asthma",), (["A01.1", "C08.127"],), 2), ("Q4", ("Arm",), (["A01.1"],), 3),
            ("Q5", ("None",), None, 4), ("Q6", ("Empty",), ([],), 5)]
    df = spark.createDataFrame(
        [(u, n, t, datetime.datetime(1990, 1, 1), p) for u, n, t, p in rows],
        "descriptor_ui string, descriptor_name struct<string:string>, "
        "tree_number_list struct<tree_number:array<string>>, date_created timestamp, record_pos long")
    got = {r["descriptor_ui"]: (r["kind"], r["term"]) for r in V.classify_descriptors(df).collect()}
    assert got == {"Q1": ("protein", "ferritin"), "Q2": ("chemical", "aspirin"),
                   "Q3": ("disease", "asthma")}
    issues = {(r["descriptor_ui"], r["issue"]) for r in V.validate_descriptors(df).collect()}
    assert ("Q4", "unclassified") in issues and ("Q5", "no_tree_numbers") in issues
    assert ("Q6", "no_tree_numbers") in issues


def test_expansion_threshold(spark):
    vocab = spark.createDataFrame([("chemical", "aspirin", 0)], "kind string, term string, term_pos int")
    nb = spark.createDataFrame([("aspirin", "salicylate", 1, 0.80), ("aspirin", "tablet", 2, 0.10),
                                ("aspirin", "Dose", 3, 0.05)],
                               "term string, neighbour string, rank int, cosine double")
    below = E.expand_vocabulary(vocab, nb, 0.15, "below").where("origin = 'added'").collect()
    above = E.expand_vocabulary(vocab, nb, 0.15, "above").where("origin = 'added'").collect()
    assert [(r["term"], r["term_pos"]) for r in below] == [("tablet", 1)]
    assert [(r["term"], r["term_pos"]) for r in above] == [("salicylate", 1)]


def test_sample_is_stable(spark):
    paths = spark.range(20000).select(F.concat(F.lit("file:/x/"), F.col("id").cast("string")).alias("p"))
    a = {r[0] for r in paths.where(A.sample_paths(F.col("p"), 0.01, 7)).collect()}
    b = {r[0] for r in paths.repartition(7).where(A.sample_paths(F.col("p"), 0.01, 7)).collect()}
    c = {r[0] for r in paths.where(A.sample_paths(F.col("p"), 0.05, 7)).collect()}
    assert a == b and a <= c
    assert abs(len(a) - 200) <= 4 * (200 * 0.99) ** 0.5


def test_results_do_not_depend_on_broadcast(spark, monkeypatch):
    import litmine.session as session
    texts = ["We gave aspirin and insulin. Serum albumin fell in asthma.",
             "Both insulin and aspirin raised ferritin. Later aspirin eased anemia."]
    with_broadcast = _triples(spark, texts)
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(session.small_side, "__defaults__", (0,))
    assert _triples(spark, texts) == with_broadcast
