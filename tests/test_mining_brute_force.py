"""Mining jobs against the brute-force versions in ``brute.py``."""

from collections import Counter, defaultdict

import pytest

import brute
from litmine.plans import mining


@pytest.fixture(scope="module")
def ref(folder):
    corpus = brute.Corpus(folder)
    vocab = brute.vocabulary(brute.load(folder, "descriptors"))
    return folder, corpus, vocab


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scan_articles(spark, ref):
    folder, corpus, _ = ref
    got = rows(mining.scan_articles(spark, folder), "doc_id", "journal", "length", "n_versions")
    versions = defaultdict(set)
    for r in corpus.rows:
        versions[r["path"]].add(r["modification_time"])
    want = sorted((p, brute.journal(p), r["length"], len(versions[p]))
                  for p, r in corpus.current.items())
    assert got == want


def test_readable_and_paragraphs(spark, ref):
    folder, corpus, _ = ref
    got = rows(mining.extract_paragraphs(spark, folder), "doc_id", "para_idx", "text")
    assert got == sorted(corpus.paragraphs())
    bad = {r["doc_id"] for r in mining.quarantine_articles(spark, folder).collect()}
    assert bad == {p for p, (ok, _, _) in corpus.parsed.items() if not ok}


def test_sentences_and_tokens(spark, ref):
    folder, corpus, _ = ref
    got = rows(mining.split_sentences_job(spark, folder), "doc_id", "para_idx", "sent_idx",
               "sentence")
    assert got == sorted(corpus.sentences())
    toks = mining.tokenize_job(spark, folder)
    want = sorted(corpus.tokens())
    assert toks.count() == len(want)
    got_t = rows(toks, "doc_id", "para_idx", "sent_idx", "tok_idx", "token")
    assert got_t == want


def test_classify(spark, ref):
    folder, _, vocab = ref
    got = rows(mining.classify_descriptors(spark, folder), "kind", "term", "term_pos",
               "descriptor_ui", "tree_number")
    assert got == sorted(vocab, key=lambda r: tuple("" if x is None else x for x in r)) or \
        sorted(map(str, got)) == sorted(map(str, vocab))


def test_match_terms_and_triples(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab)
    got = rows(mining.match_terms(spark, folder), "doc_id", "para_idx", "sent_idx", "tok_idx",
               "kind", "term", "term_pos")
    assert got == sorted(m)
    t = rows(mining.mine_triples(spark, folder), "doc_id", "para_idx", "chemical", "protein",
             "disease")
    assert t == sorted(brute.triples(m))
    counts = rows(mining.triple_counts(spark, folder), "chemical", "protein", "disease",
                  "n_paragraphs", "n_articles")
    agg = defaultdict(lambda: [0, set()])
    for p, i, c, pr, d in brute.triples(m):
        agg[(c, pr, d)][0] += 1
        agg[(c, pr, d)][1].add(p)
    assert counts == sorted((*k, v[0], len(v[1])) for k, v in agg.items())


def test_ignore_case(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab, ignore_case=True)
    got = rows(mining.match_terms_ignore_case(spark, folder), "doc_id", "para_idx", "sent_idx",
               "tok_idx", "kind", "term", "term_pos")
    assert got == sorted(m)
    t = rows(mining.mine_triples_ignore_case(spark, folder), "doc_id", "para_idx", "chemical",
             "protein", "disease")
    assert t == sorted(brute.triples(m))


def test_term_frequency(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab)
    per = defaultdict(lambda: [set(), set(), set()])
    for p, i, j, k, kind, term, pos in m:
        per[(kind, term)][0].add((p, i, j, k))
        per[(kind, term)][1].add((p, i))
        per[(kind, term)][2].add(p)
    want = sorted((k[0], k[1], len(v[0]), len(v[1]), len(v[2])) for k, v in per.items())
    got = rows(mining.term_article_frequency(spark, folder), "kind", "term", "n_mentions",
               "n_paragraphs", "n_articles")
    assert got == want


def test_text_stats_and_counts(spark, ref):
    folder, corpus, vocab = ref
    stats = {r["doc_id"]: r for r in mining.article_text_stats(spark, folder).collect()}
    readable = [p for p, (ok, _, _) in corpus.parsed.items() if ok]
    assert set(stats) == set(readable)
    n_tok = Counter(t[0] for t in corpus.tokens())
    n_sent = Counter(s[0] for s in corpus.sentences())
    n_par = Counter(p[0] for p in corpus.paragraphs())
    n_men = Counter(m[0] for m in brute.matches(corpus, vocab))
    for p in readable:
        r = stats[p]
        assert (r["n_paragraphs"], r["n_sentences"], r["n_tokens"], r["n_mentions"]) == \
            (n_par[p], n_sent[p], n_tok[p], n_men[p])
    counts = {r["stage"]: r["n"] for r in mining.corpus_counts(spark, folder).collect()}
    assert counts["rows"] == len(corpus.rows)
    assert counts["files"] == len(corpus.current)
    assert counts["readable"] == len(readable)
    assert counts["tokens"] == sum(n_tok.values())
    assert counts["directories"] == len({brute.journal(p) for p in corpus.current})


def test_near_duplicates(spark, ref):
    folder, corpus, _ = ref
    want = {(a, pa, b, pb): j for a, pa, b, pb, j in brute.near_duplicates(corpus)}
    got = {(r["doc_a"], r["para_a"], r["doc_b"], r["para_b"]): r["jaccard"]
           for r in mining.near_duplicate_paragraphs(spark, folder).collect()}
    assert set(got) <= set(want)
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    for k, j in got.items():
        assert abs(j - want[k]) < 1e-9


def test_duplicate_paragraphs(spark, ref):
    folder, corpus, _ = ref
    docs, n = defaultdict(set), Counter()
    for p, i, t in corpus.paragraphs():
        c = brute.clean(t)
        if c:
            docs[c].add(p)
            n[c] += 1
    want = sorted((t, len(d), n[t]) for t, d in docs.items() if len(d) >= 2)
    assert rows(mining.duplicate_paragraphs(spark, folder), "text", "n_docs", "n_paragraphs") == want


def test_tags_and_evidence(spark, ref):
    folder, corpus, vocab = ref
    best = brute.best_tags(brute.load(folder, "pos_lexicon"))
    got = rows(mining.tag_tokens(spark, folder), "doc_id", "para_idx", "sent_idx", "tok_idx",
               "token", "tag")
    want = sorted((p, i, j, k, t, brute.tag(t, best)) for p, i, j, k, t in corpus.tokens())
    assert got == want
    sentence_tokens = defaultdict(list)
    for p, i, j, k, t in corpus.tokens():
        sentence_tokens[(p, i, j)].append((k, t))
    m = brute.matches(corpus, vocab)
    chosen = {}
    for p, i, j, k, kind, term, pos in m:
        key = (p, i, kind)
        if key not in chosen or (j, pos) > chosen[key][:2]:
            chosen[key] = (j, pos, term)
    ev = {(r["doc_id"], r["para_idx"]): r for r in mining.attach_evidence(spark, folder).collect()}
    assert set(ev) == {(p, i) for p, i, *_ in brute.triples(m)}
    for (p, i), r in ev.items():
        for kind in ("chemical", "protein", "disease"):
            j = chosen[(p, i, kind)][0]
            want_tags = [(t, brute.tag(t, best)) for _, t in sorted(sentence_tokens[(p, i, j)])]
            assert [(x["token"], x["tag"]) for x in r[f"{kind}_tags"]] == want_tags


def test_all_combinations_and_pairs(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab)
    per = defaultdict(lambda: defaultdict(set))
    for p, i, j, k, kind, term, pos in m:
        per[(p, i)][kind].add(term)
    want = sorted((p, i, c, pr, d) for (p, i), ks in per.items()
                  for c in ks["chemical"] for pr in ks["protein"] for d in ks["disease"])
    got = rows(mining.find_triples_all_combinations(spark, folder), "doc_id", "para_idx",
               "chemical", "protein", "disease")
    assert got == want
    pairs = defaultdict(lambda: [set(), set()])
    for (p, i), ks in per.items():
        for a, b in (("chemical", "protein"), ("chemical", "disease"), ("protein", "disease")):
            for ta in ks[a]:
                for tb in ks[b]:
                    pairs[(f"{a}-{b}", ta, tb)][0].add((p, i))
                    pairs[(f"{a}-{b}", ta, tb)][1].add(p)
    want_p = sorted((*k, len(v[0]), len(v[1])) for k, v in pairs.items())
    got_p = rows(mining.pair_cooccurrence(spark, folder), "pair", "term_a", "term_b",
                 "n_paragraphs", "n_articles")
    assert got_p == want_p
