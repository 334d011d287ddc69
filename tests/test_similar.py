"""Similar articles against scores of all pairs in plain Python."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from litmine.operators import similar
from litmine.plans import knowledge

MATCH = "doc_id string, kind string, term string, para_idx int, sent_idx int, tok_idx int"


def all_scores(places):
    """Score above 0 of each pair (a, b), both ways, from (doc, kind, term, place...) rows."""
    counts = defaultdict(Counter)
    for doc, kind, term, *_ in set(places):
        counts[doc][kind, term] += 1
    spread = Counter(t for terms in counts.values() for t in terms)
    weights = {doc: {t: n * math.log(len(counts) / spread[t]) for t, n in terms.items()} for doc, terms in counts.items()}
    norms = {doc: math.sqrt(sum(w * w for w in terms.values())) for doc, terms in weights.items()}
    scores = defaultdict(dict)
    for a, mine in weights.items():
        for b, other in weights.items():
            dot = sum(w * other.get(t, 0) for t, w in mine.items())
            if a != b and dot > 0:
                scores[a][b] = dot / norms[a] / norms[b]
    return scores


def check(rows, scores, recall):
    """The laws of the table hold, and it has this share of the best rows, equal scores being alike."""
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.rank)):
        assert r.score == pytest.approx(scores[r.doc_id][r.related_id], abs=1e-9)
        got[r.doc_id].append(r)
    hits = total = 0
    for doc, others in scores.items():
        best = sorted(others.values(), reverse=True)[:5]
        mine = got[doc]
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1)) and len({r.related_id for r in mine}) == len(mine)
        assert all(a.score >= b.score - 1e-9 for a, b in zip(mine, mine[1:]))
        hits += sum(r.score >= best[-1] - 1e-9 for r in mine)
        total += len(best)
    assert hits >= recall * total


@pytest.fixture(scope="module")
def matched(folder):
    matches = brute.matches(brute.Corpus(folder), brute.vocabulary(brute.load(folder, "descriptors")))
    return folder, [(p, kind, term, i, j, t) for p, i, j, t, kind, term, _ in matches]


def test_recommendations_are_the_best(spark, matched):
    folder, places = matched
    check(knowledge.recommend_articles(spark, folder).collect(), all_scores(places), 1)


def test_search_in_blocks_and_near_clusters(spark, monkeypatch):
    # Made-up articles for the test: 20 topics of 10 terms, and one topic with a third of all articles.
    places = []
    for doc in range(400):
        topic = 0 if doc % 3 == 0 else doc % 20
        places += [(f"d{doc}", "disease", f"t{topic}-{(doc * 7 + i * i) % 10}", 0, 0, i) for i in range(6)]
        places.append((f"d{doc}", "protein", "everywhere", 0, 1, 0))
    places += places[:50]  # repeated rows change nothing
    monkeypatch.setattr(similar, "BLOCK", 30)
    weights = similar.term_weights(spark.createDataFrame(places, MATCH))
    check(similar.most_similar(weights, cluster_size=20, probes=6).collect(), all_scores(places), 0.9)


def test_few_articles(spark):
    for places in ([], [("a", "disease", "x", 0, 0, 0)], [("a", "disease", "x", 0, 0, 0), ("b", "disease", "x", 0, 0, 0)]):
        assert similar.most_similar(similar.term_weights(spark.createDataFrame(places, MATCH))).collect() == []
