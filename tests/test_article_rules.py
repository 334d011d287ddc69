"""Readability, numbers and side outputs of article files. All files here are made up."""

import datetime

import pytest

from litmine.functions.xmlparse import parse_article
from litmine.operators import articles as A
from litmine.operators import embeddings as E

TIME = datetime.datetime(2016, 1, 1)
LISTING = "path string, modification_time timestamp, length long, content binary"


def declared(encoding: str, text: str = "x") -> str:
    return f'<?xml version="1.0" encoding="{encoding}"?><a><p>{text}</p></a>'


@pytest.mark.parametrize("content", [
    b'<!DOCTYPE a SYSTEM "a.dtd"><a t="&nbsp;"><p>x</p></a>',
    b'<!DOCTYPE a [<!ENTITY own "x">]><a><p>&own;</p></a>',
    b"\xef\xbb\xbf" + declared("ISO-8859-1").encode(),
    declared("UTF-8").encode("utf-16"),
    declared("UTF-16").encode(),
    declared("us-ascii", "é").encode("latin-1"),
    declared("no-such-encoding").encode(),
    b"<a><p>\xe9</p></a>",
])
def test_unreadable(content):
    assert parse_article(content)["error"]


@pytest.mark.parametrize("content, text", [
    (declared("Shift_JIS", "日本").encode("shift_jis"), "日本"),
    (declared("ISO-8859-1", "é").encode("latin-1"), "é"),
    (declared("UTF-16", "é").encode("utf-16"), "é"),
    (b"\xef\xbb\xbf" + declared("utf-8", "é").encode(), "é"),
    (b"<a><!-- &nbsp; --><p><![CDATA[&nbsp;]]>&lt;&#65;</p></a>", "&nbsp;<A"),
])
def test_readable(content, text):
    parsed = parse_article(content)
    assert parsed["error"] is None and parsed["paragraphs"] == [text]


def test_numbers_that_do_not_fit_are_null(spark):
    def article(number, year):
        return (f'<a><article-id pub-id-type="pmc">{number}</article-id>'
                f"<pub-date><year>{year}</year></pub-date><p>x</p></a>").encode()
    files = [("a", TIME, 1, article("9" * 20, "9" * 11)), ("b", TIME, 1, article("9" * 5000, "x")),
             ("c", TIME, 1, article(2**63 - 1, "02016")), ("d", TIME, 1, article(2**63, 2**31))]
    rows = A.article_metadata(spark.createDataFrame(files, LISTING)).collect()
    assert {r["doc_id"]: (r["pmcid"], r["pub_year"]) for r in rows} == {
        "a": (None, None), "b": (None, None), "c": (2**63 - 1, 2016), "d": (None, None)}


def test_valid_replacement_characters_stay(spark):
    files = spark.createDataFrame([("a", TIME, 1, "x�&#65;y".encode() + b"\xff"), ("b", TIME, 1, None)], LISTING)
    cleaned = A.strip_char_refs(files)
    assert {tuple(r) for r in cleaned.collect()} == {("a", "x�y", 1), ("b", "", 0)}


def test_manifest_lists_each_path_once(spark):
    later = TIME + datetime.timedelta(days=1)
    files = spark.createDataFrame([("a", TIME, 9, b""), ("a", later, 5, b""), ("a", later, 5, b""), ("b", TIME, 1, b"")], LISTING)
    assert sorted(map(tuple, A.manifest(files).collect())) == [("a", 5), ("b", 1)]


def test_hops_follow_a_chain_to_its_end(spark):
    seeds = spark.createDataFrame([("chemical", "a", 0), ("chemical", "two words", 1)], "kind string, term string, term_pos int")
    chain = [("a", "b"), ("b", "c"), ("c", "d"), ("two words", "z")]
    graph = spark.createDataFrame([(*edge, 1, 0.9) for edge in chain], "term string, neighbour string, rank int, cosine double")
    found = {(r["term"], r["term_pos"], r["hop"]) for r in E.expand_in_hops(seeds, graph).collect()}
    assert found == {("a", 0, 0), ("two words", 1, 0), ("b", 2, 1), ("c", 3, 2), ("d", 4, 3)}
    assert E.expand_in_hops(seeds, graph, max_hops=2).count() == 4
