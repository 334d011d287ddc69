"""Relations, evidence, hidden links, term pages and re-mining against plain Python versions."""

import datetime
import itertools
from collections import Counter, defaultdict

import pytest

import brute
from litmine.functions.xmlparse import parse_article
from litmine.operators import joins
from litmine.operators import relations as R
from litmine.operators import wiki as W
from litmine.operators.evidence import evidence_keys
from litmine.plans import knowledge, mining, remining
from litmine.sources import schemas

KINDS = ("chemical", "protein", "disease")


@pytest.fixture(scope="module")
def ref(folder):
    corpus = brute.Corpus(folder)
    vocab = brute.vocabulary(brute.load(folder, "descriptors"))
    return folder, corpus, brute.matches(corpus, vocab), {(p, i, j): s for p, i, j, s in corpus.sentences()}


def date_of(root):
    """Date of the first pub-date element, or None if a part is missing or impossible."""
    element = next(root.iter("pub-date"), None)
    try:
        return datetime.date(*[int(element.find(part).text.strip()) for part in ("year", "month", "day")])
    except (AttributeError, ValueError, TypeError):
        return None


def test_knowledge_base(spark, ref):
    folder, corpus, matches, sentences = ref
    dates = {p: date_of(root) for p, (ok, _, root) in corpus.parsed.items() if ok}
    terms = defaultdict(lambda: defaultdict(set))
    for p, i, j, _, kind, term, _ in matches:
        terms[p, i, j][kind].add(term)
    found = defaultdict(list)
    for place, by_kind in terms.items():
        for a, b in itertools.combinations(KINDS, 2):
            for pair in itertools.product(by_kind[a], by_kind[b]):
                found[a, pair[0], b, pair[1]].append(place)
    want = {}
    for pair, places in found.items():
        first = min(places, key=lambda x: (dates[x[0]] is None, dates[x[0]] or datetime.date.min, x))
        known = [dates[p] for p, _, _ in places if dates[p]]
        want[pair] = (len({p for p, _, _ in places}), len({sentences[x] for x in places}), min(known, default=None),
                      first[0], sentences[first])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in knowledge.build_knowledge_base(spark, folder).collect()}
    assert got == want
    articles = {(r.pair, r.term_a, r.term_b): r.n_articles for r in mining.pair_cooccurrence(spark, folder).collect()}
    assert all(articles[f"{a}-{b}", x, y] >= row[0] for (a, x, b, y), row in got.items())
    nodes = {(r.kind, r.term): r.descriptor_uis for r in knowledge.knowledge_nodes(spark, folder).collect()}
    assert nodes.keys() == {(kind, term) for _, _, _, _, kind, term, _ in matches} and all(nodes.values())


def test_relations_read_their_matches_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"d{i}", 0, 0, bytearray(b"k"), kind, kind[0]) for i in range(10) for kind in ("chemical", "disease")]
    schema = "doc_id string, para_idx int, sent_idx int, text_key binary, kind string, term string"
    sentences = spark.createDataFrame([(f"d{i}", 0, 0, "c d") for i in range(10)],
                                      "doc_id string, para_idx int, sent_idx int, sentence string")
    dates = spark.createDataFrame([], "doc_id string, date date")
    found = R.relations(spark.createDataFrame(rows, schema).mapInArrow(count, schema), sentences, dates).collect()
    assert [(r.term_a, r.term_b, r.n_articles, r.n_sentences, r.evidence_doc_id) for r in found] == [("c", "d", 10, 1, "d0")]
    assert read.value == len(rows)


def test_evidence_counts(spark, ref):
    folder, _, matches, sentences = ref
    best = {}
    for p, i, j, _, kind, term, pos in matches:
        best[p, i, kind] = max(best.get((p, i, kind), (-1,)), (j, pos, term))
    texts, articles = defaultdict(set), defaultdict(set)
    for p, i in {(p, i) for p, i, _ in best}:
        chosen = [best.get((p, i, kind)) for kind in KINDS]
        if all(chosen):
            triple = tuple(c[2] for c in chosen)
            texts[triple] |= {sentences[p, i, c[0]] for c in chosen}
            articles[triple].add(p)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in knowledge.triple_evidence_counts(spark, folder).collect()}
    assert got == {t: (len(texts[t]), len(articles[t])) for t in texts}


def test_copied_evidence_counts_once(spark):
    # Made-up matches for the test: two articles hold the same sentence.
    rows = [(doc, 0, 0, b"same", kind, kind, 0) for doc in "ab" for kind in KINDS]
    matches = spark.createDataFrame(
        rows, "doc_id string, para_idx int, sent_idx int, text_key binary, kind string, term string, term_pos int")
    found = evidence_keys(matches).collect()
    assert sorted(r.doc_id for r in found) == ["a", "b"] and all(len(r.text_keys) == 1 for r in found)


def hidden(links, top=10):
    by = defaultdict(set)
    for pair, a, b in links:
        by[pair].add((a, b))
    shared = defaultdict(set)
    for chemical, protein in by["chemical-protein"]:
        for other, disease in by["protein-disease"]:
            if protein == other and (chemical, disease) not in by["chemical-disease"]:
                shared[disease, chemical].add(protein)
    out = []
    for disease in {d for d, _ in shared}:
        ranked = sorted((-len(proteins), c, sorted(proteins)) for (d, c), proteins in shared.items() if d == disease)
        out += [(disease, i + 1, c, -n, proteins) for i, (n, c, proteins) in enumerate(ranked[:top])]
    return sorted(out)


def test_hidden_links(spark, ref, monkeypatch):
    folder = ref[0]
    links = [(r.pair, r.term_a, r.term_b) for r in mining.pair_cooccurrence(spark, folder).collect()]
    assert sorted(map(tuple, knowledge.rank_hidden_links(spark, folder).collect())) == hidden(links)
    # A protein with more diseases than one part takes gives the same links.
    monkeypatch.setattr(R, "NEIGHBOURS_PER_PART", 2)
    table = spark.createDataFrame(links, "pair string, term_a string, term_b string")
    assert sorted(map(tuple, R.hidden_links(table).collect())) == hidden(links)


def test_sections(spark, ref):
    parsed = parse_article(b"""<article><front><abstract><p>a</p></abstract><p>o</p></front><body><fig><caption>
        <p>c<boxed><body><p>n</p></body></boxed></p></caption></fig><p>b</p></body></article>""")
    assert parsed["sections"] == ["abstract", "other", "caption", "body", "body"]
    totals = Counter()
    for r in knowledge.triples_by_section(spark, ref[0]).collect():
        totals[r.chemical, r.protein, r.disease] += r.n_paragraphs
    assert totals == {tuple(r)[:3]: r.n_paragraphs for r in mining.triple_counts(spark, ref[0]).collect()}


def test_redirects(spark):
    # Made-up pages for the test: a long chain, circles, missing targets and shared titles.
    pages = [(i, 0, f"Step {i}", f" step {i + 1}\n" if i < 40 else None) for i in range(41)]
    pages += [(50, 0, "Round", "Trip"), (51, 0, "Trip", "ROUND"), (52, 0, "Self", "self"), (53, 0, "Into", "round"),
              (54, 0, "Lost", "nowhere"), (55, 1, "Talk", None), (60, 0, "Twice", "Lost"), (62, 0, "twice", None),
              (61, 0, "TWICE", None), (61, 0, "TWICE", None), (63, 0, "to twice", "Twice")]
    dump = spark.createDataFrame([(*p, []) for p in pages], schemas.WIKI_DUMP)
    got = {r.name: (r.page_id, r.title, r.n_redirects) for r in W.resolved_titles(dump).collect()}
    want = {f"step {i}": (40, "Step 40", 40 - i) for i in range(41)}
    assert got == want | {"twice": (61, "TWICE", 0), "to twice": (61, "TWICE", 1)}


def test_terms_reach_pages(spark, ref):
    folder = ref[0]
    terms = {(k, t) for k, t, *_ in brute.vocabulary(brute.load(folder, "descriptors")) if t is not None}
    by_name, known = {}, {r["id"]: r for r in brute.load(folder, "wiki_dump") if r["ns"] == 0}
    for r in sorted(known.values(), key=lambda r: (r["redirect"] is not None, r["id"])):
        by_name.setdefault(r["title"].lower().strip(" \t\r\n"), r)
    want = set()
    for kind, term in terms:
        page, steps = by_name.get(term.strip(" \t\r\n")), 0
        while page and page["redirect"] is not None and steps <= len(known):
            page, steps = by_name.get(page["redirect"].lower().strip(" \t\r\n")), steps + 1
        if page and page["redirect"] is None:
            want.add((kind, term, page["id"], page["title"], steps))
    assert set(map(tuple, knowledge.link_terms_to_pages(spark, folder).collect())) == want


def test_lookup_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "small_side", lambda df: (df, False))
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [(f"k{i}", i) for i in range(5)] + [(None, 9)],
                                 "key string, n int")
    table = spark.createDataFrame([("hot", 1), ("k1", 2), ("unused", 3)], "key string, value int")
    got = Counter((r.key, r.value) for r in joins.look_up(rows, table, "key").collect())
    assert got == {("hot", 1): 50, ("k0", None): 1, ("k1", 2): 1, ("k2", None): 1, ("k3", None): 1, ("k4", None): 1,
                   (None, None): 1}


def test_matching_quality(spark, ref):
    folder = ref[0]
    rows = {(r["seq_id"], r["tok_idx"]): r for r in brute.load(folder, "tagged_tokens")}
    missing = {s for (s, _), r in rows.items() if r["label"] is None}
    sequences = defaultdict(list)
    for (s, _), r in sorted(rows.items()):
        if s not in missing:
            sequences[s].append((r["token"], r["label"]))
    vocab = [(k, t) for k, t, *_ in brute.vocabulary(brute.load(folder, "descriptors")) if t is not None]
    single, runs = defaultdict(set), defaultdict(set)
    for kind, term in vocab:
        single[term].add(kind)
        if parts := tuple(brute.tokens(term)):
            runs[parts[0]].add((kind, parts))
    marks = {"chemical": "CHEM", "protein": "PROT", "disease": "DIS"}
    counts = Counter()
    for s in sequences.values():
        found = {"exact": {(i, k) for i, (t, _) in enumerate(s) for k in single.get(t, ())},
                 "ignore_case": {(i, k) for i, (t, _) in enumerate(s) for k in single.get(t.lower(), ())},
                 "phrases": {(i + d, k) for i, (t, _) in enumerate(s) for k, parts in runs.get(t, ())
                             if tuple(x for x, _ in s[i:i + len(parts)]) == parts for d in range(len(parts))}}
        true = {(i, k) for i, (_, label) in enumerate(s) for k in KINDS if label in ("B-" + marks[k], "I-" + marks[k])}
        for rule, hits in found.items():
            for k in KINDS:
                mine, gold = {x for x in hits if x[1] == k}, {x for x in true if x[1] == k}
                counts[rule, k, 0] += len(mine & gold)
                counts[rule, k, 1] += len(mine - gold)
                counts[rule, k, 2] += len(gold - mine)
    got = knowledge.evaluate_matching(spark, folder).collect()
    assert len(got) == 9
    for r in got:
        correct, wrong, missed = (counts[r.rule, r.kind, i] for i in range(3))
        assert (r.n_correct, r.n_wrong, r.n_missed) == (correct, wrong, missed)
        assert r.precision == (correct / (correct + wrong) if correct + wrong else None)
        assert r.recall == (correct / (correct + missed) if correct + missed else None)


def test_remining_reads_only_listed_articles(spark, ref):
    folder, corpus, _, _ = ref
    got = {tuple(r) for r in remining.remine_listed_articles(spark, folder).collect()}
    first = datetime.datetime(2016, 1, 1, tzinfo=datetime.timezone.utc)
    listed = {r["path"] for r in corpus.rows if r["modification_time"] < first}
    saved = [r for r in brute.load(folder, "vocab_files") if r["file_name"].startswith("vocab/base_")
             and all(any(t is not None for t in r[x] or []) for x in ("chemicals", "proteins", "diseases"))]
    seeds = []
    if saved:
        newest = max(saved, key=lambda r: (r["saved_at"], r["file_name"]))
        for kind in KINDS:
            seeds += [(kind, t.lower(), i, None, None)
                      for i, t in enumerate(x for x in newest[kind + "s"] if x is not None)]
    neighbours = defaultdict(list)
    for term, word, _, cosine in brute.nearest(seeds, brute.load(folder, "word_vectors")):
        if cosine < remining.EXPANSION_THRESHOLD and word.isalpha() and word.islower():
            neighbours[term].append(word)
    vocab = []
    for kind in KINDS:
        own = [s for s in seeds if s[0] == kind]
        added = dict.fromkeys(word for s in own for word in neighbours[s[1]])
        vocab += own + [(kind, word, len(own) + i, None, None) for i, word in enumerate(added)]
    assert got == {r for r in brute.triples(brute.matches(corpus, vocab)) if r[0] in listed}


def paragraph_links(matches):
    """Distinct (pair, term_a, term_b) of terms that share a paragraph."""
    terms = defaultdict(lambda: defaultdict(set))
    for p, i, _, _, kind, term, _ in matches:
        terms[p, i][kind].add(term)
    return {(f"{a}-{b}", x, y) for by_kind in terms.values() for a, b in itertools.combinations(KINDS, 2)
            for x, y in itertools.product(by_kind[a], by_kind[b])}


def test_backtest(spark, ref):
    folder, corpus, matches, _ = ref
    dates = {p: date_of(root) for p, (ok, _, root) in corpus.parsed.items() if ok}
    cut = datetime.date(2016, 1, 1)
    old = [m for m in matches if dates[m[0]] and dates[m[0]] < cut]
    links = paragraph_links(old)
    later = {x[1:] for x in paragraph_links([m for m in matches if dates[m[0]] and dates[m[0]] >= cut]) if x[0] == "chemical-disease"}
    ranks = defaultdict(list)
    for disease, rank, chemical, *_ in hidden(links):
        ranks[rank].append((chemical, disease) in later)
    chemicals, diseases = ({m[5] for m in old if m[4] == kind} for kind in ("chemical", "disease"))
    unlinked = [pair for pair in itertools.product(chemicals, diseases) if ("chemical-disease", *pair) not in links]
    got = {r.rank: r for r in knowledge.backtest_hidden_links(spark, folder).collect()}
    assert {rank: (r.n_suggested, r.n_confirmed) for rank, r in got.items()} == {r: (len(x), sum(x)) for r, x in ranks.items()}
    for r in got.values():
        assert r.hit_rate == pytest.approx(r.n_confirmed / r.n_suggested)
        assert r.base_rate == pytest.approx(sum(pair in later for pair in unlinked) / len(unlinked))


def test_corroboration(spark, ref):
    folder = ref[0]
    by_term = defaultdict(set)
    for kind, term, *_ in brute.vocabulary(brute.load(folder, "descriptors")):
        by_term[term].add(kind)
    pages = Counter()
    for r in {r["id"]: r for r in brute.load(folder, "wiki_dump")}.values():
        texts = [(v["timestamp"], v["id"], v["text"]) for v in r["revision"] or [] if v["text"] is not None]
        if r["ns"] == 0 and r["redirect"] is None and texts:
            found = {(kind, t) for t in set(brute.tokens(max(texts)[2])) for kind in by_term.get(t, ())}
            pages.update((*a, *b) for a in found for b in found if KINDS.index(a[0]) < KINDS.index(b[0]))
    articles = {tuple(r)[:4]: r.n_articles for r in knowledge.build_knowledge_base(spark, folder).collect()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in knowledge.corroborate_relations(spark, folder).collect()}
    assert got == {pair: (articles.get(pair, 0), pages[pair]) for pair in articles.keys() | pages.keys()}


def test_vocabulary_preview(spark, ref):
    folder = ref[0]
    old, new = ({(r.doc_id, r.para_idx): tuple(r)[2:] for r in job(spark, folder).collect()}
                for job in (mining.mine_triples_saved_vocab, mining.mine_triples))
    none = (None,) * 3
    want = {place: ("lost" if place not in new else "gained" if place not in old else "changed",
                    *old.get(place, none), *new.get(place, none))
            for place in old.keys() | new.keys() if old.get(place) != new.get(place)}
    assert {(r.doc_id, r.para_idx): tuple(r)[2:] for r in knowledge.preview_vocabulary_update(spark, folder).collect()} == want
