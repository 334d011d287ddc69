"""Raw-input readers: article file trees, descriptor XML and wiki dump XML.

Every file written here is made up for the test.
"""

import os
import tempfile

from litmine.plans.corpus import Corpus
from litmine.operators import vocabulary as V
from litmine.sources.files import list_article_files, read_descriptors, read_wiki_dump
from litmine.operators.wiki import scan_wiki_pages


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_article_tree(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/J1/a.nxml", b"<article><p>Aspirin eased asthma.</p></article>")
    _write(f"{root}/J2/deep/b.nxml", b"<article><p>x</article>")
    _write(f"{root}/J2/c.txt", b"<article><p>not an article</p></article>")
    files = list_article_files(spark, root)
    assert sorted(os.path.basename(r["path"]) for r in files.collect()) == ["a.nxml", "b.nxml"]
    corpus = Corpus(files)
    paras = [r["text"] for r in corpus.paragraphs().collect()]
    assert paras == ["Aspirin eased asthma."]
    bad = [r for r in corpus.articles().collect() if r["error"]]
    assert len(bad) == 1 and bad[0]["doc_id"].endswith("b.nxml")


def test_descriptor_xml(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "desc.xml")
    _write(path, b"""<DescriptorRecordSet>
<DescriptorRecord><DescriptorUI>Q1</DescriptorUI><DescriptorName><String>Ferritin</String></DescriptorName>
<TreeNumberList><TreeNumber>D12.776</TreeNumber></TreeNumberList></DescriptorRecord>
<DescriptorRecord><DescriptorUI>Q2</DescriptorUI><DescriptorName><String>Aspirin</String></DescriptorName>
<TreeNumberList><TreeNumber>D06.472</TreeNumber><TreeNumber>D12.644</TreeNumber></TreeNumberList></DescriptorRecord>
<DescriptorRecord><DescriptorUI>Q3</DescriptorUI><DescriptorName><String>Arm</String></DescriptorName>
<TreeNumberList><TreeNumber>A01.1</TreeNumber></TreeNumberList></DescriptorRecord>
</DescriptorRecordSet>""")
    got = sorted((r["kind"], r["term"], r["term_pos"])
                 for r in V.classify_descriptors(read_descriptors(spark, path)).collect())
    assert got == [("chemical", "aspirin", 0), ("protein", "ferritin", 0)]


def test_wiki_xml(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dump.xml")
    _write(path, b"""<mediawiki>
<page><title>Aspirin</title><ns>0</ns><id>7</id>
<revision><id>70</id><timestamp>2016-01-02T03:04:05Z</timestamp><contributor><username>u</username></contributor><text>'''Aspirin''' is a [[drug]].</text></revision>
<revision><id>71</id><timestamp>2016-02-02T03:04:05Z</timestamp><text>Newer text.</text></revision>
</page>
</mediawiki>""")
    rows = scan_wiki_pages(read_wiki_dump(spark, path)).orderBy("rev_idx").collect()
    assert [(r["page_id"], r["rev_idx"], r["rev_id"], r["text"]) for r in rows] == [
        (7, 0, 70, "'''Aspirin''' is a [[drug]]."), (7, 1, 71, "Newer text.")]
