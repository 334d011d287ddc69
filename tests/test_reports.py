"""Report jobs against brute-force answers and their allowed error."""

from collections import Counter, defaultdict

import pytest

import brute
from litmine.plans import mining


@pytest.fixture(scope="module")
def ref(sf001):
    corpus = brute.Corpus(sf001)
    vocab = brute.vocabulary(brute.load(sf001, "descriptors"))
    return sf001, corpus, vocab


def _number(el):
    if el is None:
        return None
    t = "".join(el.itertext()).strip()
    return int(t) if t.isascii() and t.isdigit() else None


def test_article_metadata(spark, ref):
    folder, corpus, _ = ref
    got = {r["doc_id"]: r for r in mining.article_metadata(spark, folder).collect()}
    for p, (ok, paras, root) in corpus.parsed.items():
        if not ok:
            assert p not in got
            continue
        r = got[p]
        pmc = next((e for e in root.iter("article-id") if e.get("pub-id-type") == "pmc"), None)
        assert r["pmcid"] == _number(pmc)
        jt = next(root.iter("journal-title"), None)
        assert r["journal_title"] == ("".join(jt.itertext()).strip() if jt is not None else None)
        date = next(root.iter("pub-date"), None)
        year = date.find("year") if date is not None else None
        assert r["pub_year"] == _number(year)
        assert r["n_paragraphs"] == len(paras)


def test_approximate_counts(spark, ref):
    folder, corpus, vocab = ref
    docs = defaultdict(set)
    for p, i, j, k, kind, term, pos in brute.matches(corpus, vocab):
        docs[(kind, term)].add(p)
    got = {(r["kind"], r["term"]): r["approx_articles"]
           for r in mining.approx_term_article_counts(spark, folder).collect()}
    assert set(got) == set(docs)
    for key, d in docs.items():
        exact = len(d)
        assert abs(got[key] - exact) <= (3 if exact < 30 else 0.1 * exact)
    words = defaultdict(set)
    n_tok = Counter()
    for p, i, j, k, t in corpus.tokens():
        words[brute.journal(p)].add(t.lower())
        n_tok[brute.journal(p)] += 1
    for r in mining.approx_distinct_words_per_journal(spark, folder).collect():
        exact = len(words[r["journal"]])
        assert abs(r["approx_words"] - exact) <= 0.05 * exact
        assert r["n_tokens"] == n_tok[r["journal"]]


def test_length_quantiles(spark, ref):
    folder, corpus, _ = ref
    per = defaultdict(list)
    for p, (ok, paras, _) in corpus.parsed.items():
        if ok:
            per[brute.journal(p)].append(len(paras))
    for r in mining.article_length_quantiles(spark, folder).collect():
        xs = per[r["journal"]]
        assert r["n_articles"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(x < v for x in xs) / len(xs)
            upto = sum(x <= v for x in xs) / len(xs)
            assert below <= q + 0.01 and upto >= q - 0.01
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_unmatched_frequent_tokens(spark, ref):
    folder, corpus, vocab = ref
    terms = {t for _, t, _, _, _ in vocab}
    n, docs = Counter(), defaultdict(set)
    for p, i, j, k, t in corpus.tokens():
        if t.isascii() and t.isalpha() and t.islower() and t not in terms:
            n[t] += 1
            docs[t].add(p)
    order = sorted(n, key=lambda t: (-len(docs[t]), -n[t], t))[:100]
    want = [(i + 1, t, len(docs[t]), n[t]) for i, t in enumerate(order)]
    got = sorted((r["rank"], r["token"], r["n_articles"], r["n"])
                 for r in mining.unmatched_frequent_tokens(spark, folder).collect())
    assert got == want


def test_phrase_matches(spark, ref):
    folder, corpus, vocab = ref
    by_first = defaultdict(list)
    for kind, term, pos, _, _ in vocab:
        toks = brute.tokens(term) if term else []
        if toks:
            by_first[toks[0]].append((kind, term, pos, toks))
    sent_toks = defaultdict(list)
    for p, i, j, k, t in corpus.tokens():
        sent_toks[(p, i, j)].append(t)
    want = []
    for (p, i, j), toks in sent_toks.items():
        for k, t in enumerate(toks):
            for kind, term, pos, tt in by_first.get(t, []):
                if toks[k:k + len(tt)] == tt:
                    want.append((p, i, j, k, len(tt), kind, term, pos))
    got = sorted(tuple(r) for r in mining.match_phrases(spark, folder).collect())
    assert got == sorted(want)


def test_vocabulary_file_round_trip(spark, ref):
    folder, _, vocab = ref
    lists = {r["kind"]: r["terms"] for r in mining.build_vocabulary(spark, folder).collect()}
    for kind in ("chemical", "protein", "disease"):
        assert lists[kind] == [t for k, t, _, _, _ in vocab if k == kind]


def _date(root):
    import datetime
    d = next(root.iter("pub-date"), None)
    if d is None:
        return None, None
    y, m, dd = (_number(d.find(x)) for x in ("year", "month", "day"))
    try:
        full = datetime.date(y, m, dd) if None not in (y, m, dd) else None
    except ValueError:
        full = None
    return y, full


def test_dated_reports(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab)
    years = {p: _date(root)[0] for p, (ok, _, root) in corpus.parsed.items() if ok}
    dates = {p: _date(root)[1] for p, (ok, _, root) in corpus.parsed.items() if ok}
    per = defaultdict(set)
    for p, i, j, k, kind, term, pos in m:
        per[(years[p], kind, term)].add(p)
    want = sorted(((y if y is not None else -1), kind, t, len(d)) for (y, kind, t), d in per.items())
    got = sorted(((r["pub_year"] if r["pub_year"] is not None else -1), r["kind"], r["term"],
                  r["n_articles"]) for r in mining.mentions_by_year(spark, folder).collect())
    assert got == want
    first = defaultdict(list)
    for p, i, c, pr, d in brute.triples(m):
        first[(c, pr, d)].append(p)
    got_f = {(r["chemical"], r["protein"], r["disease"]): r
             for r in mining.first_seen_triples(spark, folder).collect()}
    assert set(got_f) == set(first)
    for key, docs in first.items():
        dated = sorted((dates[p], p) for p in set(docs) if dates[p] is not None)
        r = got_f[key]
        assert r["n_articles"] == len(set(docs))
        assert (r["first_date"], r["first_doc_id"]) == (dated[0] if dated else (None, None))


def test_journal_summary(spark, ref):
    folder, corpus, vocab = ref
    m = brute.matches(corpus, vocab)
    n_tri = Counter(brute.journal(p) for p, *_ in brute.triples(m))
    n_par = Counter(brute.journal(p) for p, *_ in corpus.paragraphs())
    n_sen = Counter(brute.journal(p) for p, *_ in corpus.sentences())
    files = Counter(brute.journal(p) for p in corpus.current)
    bad = Counter(brute.journal(p) for p, (ok, _, _) in corpus.parsed.items() if not ok)
    got = {r["journal"]: r for r in mining.journal_summary(spark, folder).collect()}
    assert set(got) == set(files)
    for j, r in got.items():
        assert (r["n_files"], r["n_unreadable"], r["n_paragraphs"], r["n_sentences"],
                r["n_triples"]) == (files[j], bad[j], n_par[j], n_sen[j], n_tri[j])


def test_term_cooccurrence_pmi(spark, ref):
    import math
    folder, corpus, vocab = ref
    per = defaultdict(lambda: defaultdict(set))
    term_paras = defaultdict(set)
    for p, i, j, k, kind, term, pos in brute.matches(corpus, vocab):
        per[(p, i)][kind].add(term)
        term_paras[(kind, term)].add((p, i))
    n_total = sum(1 for _ in corpus.paragraphs())
    pairs = defaultdict(set)
    for para, ks in per.items():
        for a, b in (("chemical", "protein"), ("chemical", "disease"), ("protein", "disease")):
            for ta in ks[a]:
                for tb in ks[b]:
                    pairs[(a, b, ta, tb)].add(para)
    got = {(r["pair"], r["term_a"], r["term_b"]): r["pmi"]
           for r in mining.term_cooccurrence_pmi(spark, folder).collect()}
    assert len(got) == len(pairs)
    for (a, b, ta, tb), paras in pairs.items():
        want = math.log(len(paras) * n_total / (len(term_paras[(a, ta)]) * len(term_paras[(b, tb)])))
        assert abs(got[(f"{a}-{b}", ta, tb)] - want) < 1e-9


def test_mentions_by_journal_year(spark, ref):
    folder, corpus, vocab = ref
    years = {p: _date(root)[0] for p, (ok, _, root) in corpus.parsed.items() if ok}
    per = defaultdict(lambda: [0, set(), set()])
    for p, i, j, k, kind, term, pos in brute.matches(corpus, vocab):
        key = (brute.journal(p), years[p] if years[p] is not None else -1, kind)
        per[key][0] += 1
        per[key][1].add(term)
        per[key][2].add(p)
    want = sorted((*k, v[0], len(v[1]), len(v[2])) for k, v in per.items())
    got = sorted((r["journal"], r["pub_year"] if r["pub_year"] is not None else -1, r["kind"],
                  r["n_mentions"], r["n_terms"], r["n_articles"])
                 for r in mining.mentions_by_journal_year(spark, folder).collect())
    assert got == want
