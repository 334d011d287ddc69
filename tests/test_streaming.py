"""Streaming and incremental jobs end equal to the batch jobs, whatever the batches."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from litmine.operators import vocabulary as V
from litmine.plans import  mining, streams
from litmine.sources import tables
from litmine.streaming import articles as S


def _split(src, n_parts, seed):
    """Write a table's rows shuffled into n_parts files; return (folder, file paths)."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for k in range(n_parts):
        part = table.take(pa.array(idx[k::n_parts]))
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return folder, paths


def _staged(folder, paths, first):
    """A stream source folder holding only the first files; the rest arrive later."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[:first]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    return src


def _arrive(src, paths, first):
    for p in paths[first:]:
        os.link(p, os.path.join(src, os.path.basename(p)))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def split(sf001):
    return _split(tables.table_path(sf001, "article_files"), 5, seed=3)


def test_stream_paragraphs_and_triples(spark, sf001, split):
    _, paths = split
    src = _staged(None, paths, 2)
    base_p = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base_t = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    vocab = V.descriptor_vocabulary(tables.descriptors(spark, sf001))
    S.stream_paragraphs(spark, src, base_p, max_files=1)
    S.stream_triples(spark, src, vocab, base_t, max_files=1)
    _arrive(src, paths, 2)
    # Restart: the same checkpoints resume with the files that arrived since.
    S.stream_paragraphs(spark, src, base_p, max_files=1)
    S.stream_triples(spark, src, vocab, base_t, max_files=2)
    cols = ["doc_id", "para_idx", "text"]
    assert _rows(S.current_paragraphs(spark, base_p), cols) == \
        _rows(mining.extract_paragraphs(spark, sf001), cols)
    tcols = ["doc_id", "para_idx", "chemical", "protein", "disease"]
    assert _rows(S.current_triples(spark, base_t), tcols) == \
        _rows(mining.mine_triples(spark, sf001), tcols)
    # A rerun with nothing new changes nothing.
    S.stream_triples(spark, src, vocab, base_t, max_files=2)
    assert _rows(S.current_triples(spark, base_t), tcols) == \
        _rows(mining.mine_triples(spark, sf001), tcols)


def test_streams_go_on_when_a_table_gets_new_files(spark, sf001, split, monkeypatch):
    _, paths = split
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, "article_files.parquet")
    os.mkdir(table)
    _arrive(table, paths[:2], 0)
    cols = ["doc_id", "para_idx", "text"]
    parsed, parse = [], S.A.parse_articles

    def noted(files):
        parsed.extend(r.path for r in files.select("path").collect())
        return parse(files)

    with monkeypatch.context() as patch:
        patch.setattr(S.A, "parse_articles", noted)
        first = _rows(streams.stream_paragraphs(spark, folder), cols)
        known = {r["path"]: r["modification_time"] for p in paths[:2] for r in sorted(
            pq.read_table(p, columns=["path", "modification_time"]).to_pylist(), key=lambda r: r["modification_time"])}
        assert set(parsed) == set(known)
        parsed.clear()
        _arrive(table, paths, 2)
        streams.stream_paragraphs(spark, folder)
    # Only paths with a newer version than before are parsed, and only that version.
    new = {r["path"] for p in paths[2:] for r in pq.read_table(p, columns=["path", "modification_time"]).to_pylist()
           if r["path"] not in known or r["modification_time"] > known[r["path"]]}
    assert set(parsed) == new
    want = _rows(mining.extract_paragraphs(spark, sf001), cols)
    assert _rows(streams.stream_paragraphs(spark, folder), cols) == want != first
    # A file that was changed makes the old state useless, so a new one begins.
    state = streams.stream_state(spark, "stream_paragraphs", folder, "article_files")
    os.utime(os.path.join(table, "part-004.parquet"), (0, 0))
    assert streams.stream_state(spark, "stream_paragraphs", folder, "article_files") != state


def test_stream_counts(spark, sf001, split):
    _, paths = split
    src = _staged(None, paths, 3)
    base_d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base_j = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    vocab = V.descriptor_vocabulary(tables.descriptors(spark, sf001))
    S.stream_daily_mentions(spark, src, vocab, base_d, max_files=1)
    S.stream_journal_counts(spark, src, base_j, max_files=1)
    _arrive(src, paths, 3)
    S.stream_daily_mentions(spark, src, vocab, base_d, max_files=1)
    S.stream_journal_counts(spark, src, base_j, max_files=1)
    # Batch answer: every distinct version parsed on its own.
    from litmine.operators import articles as A
    from litmine.operators import matching as M
    from litmine.operators.text import split_sentences, tokenize
    files = tables.article_files(spark, sf001).dropDuplicates(["path", "modification_time"])
    parsed = A.parse_articles(files)
    toks = tokenize(split_sentences(A.paragraph_rows(parsed.where("error IS NULL"))))
    m = M.match_terms(toks, vocab)
    per_file = m.groupBy("doc_id", "modification_time", "kind").count()
    want = (per_file.groupBy(S.utc_day(F.col("modification_time")).alias("day"), "kind")
            .agg(F.sum("count").alias("n_mentions"), F.count("*").alias("n_files")))
    cols = ["day", "kind", "n_mentions", "n_files"]
    assert _rows(S.daily_mentions(spark, base_d), cols) == _rows(want, cols)
    summary = {r["journal"]: r for r in mining.journal_summary(spark, sf001).collect()}
    for r in S.journal_counts(spark, base_j).collect():
        assert r["n_files"] == summary[r["journal"]]["n_files"]
        assert r["n_unreadable"] == summary[r["journal"]]["n_unreadable"]


def test_mine_triples_reuses_stages(spark, sf001):
    from litmine.session import list_names, work_dir
    cols = ["doc_id", "para_idx", "chemical", "protein", "disease"]
    first = _rows(mining.mine_triples(spark, sf001), cols)
    stages = list_names(spark, work_dir(spark, "triples"))
    second = _rows(mining.mine_triples(spark, sf001), cols)
    assert first == second
    assert list_names(spark, work_dir(spark, "triples")) == stages
    assert len(list_names(spark, work_dir(spark, "articles"))) >= 1


def test_mine_relationships_laws(spark, sf001):
    import regex

    from litmine.operators import articles as A
    from litmine.plans.relationships import mine_relationships
    from litmine.session import work_dir
    files_path = tables.table_path(sf001, "article_files")
    desc_path = tables.table_path(sf001, "descriptors")
    workdir = work_dir(spark, "test_relationships")
    got = mine_relationships(spark, workdir, files_path, desc_path, fraction=0.3, seed=5)
    rows = {(r["doc_id"], r["para_idx"]): r for r in got.collect()}
    sampled = {r["doc_id"] for r in A.sample_articles(tables.article_files(spark, sf001), 0.3, 5)
               .collect()}
    base = {(r["doc_id"], r["para_idx"]) for r in mining.mine_triples(spark, sf001).collect()
            if r["doc_id"] in sampled}
    assert base <= set(rows)
    assert {d for d, _ in rows} <= sampled
    seeds = {(r["kind"], r["term"]) for r in mining.classify_descriptors(spark, sf001).collect()}
    for r in rows.values():
        for kind in ("chemical", "protein", "disease"):
            assert (kind, r[kind]) in seeds or regex.fullmatch(r"\p{Ll}+", r[kind])
    again = {(r["doc_id"], r["para_idx"]) for r in
             mine_relationships(spark, workdir, files_path, desc_path, fraction=0.3, seed=5).collect()}
    assert again == set(rows)
