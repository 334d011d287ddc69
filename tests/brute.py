"""Brute-force versions of the mining jobs in plain Python, for comparison.

Written independently of the library: ElementTree instead of a streaming
parser, the ``regex`` module instead of JVM regular expressions, loops instead
of joins.  Slow, but obviously right on small tables.
"""

from __future__ import annotations

import math
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import regex

SENT_END = regex.compile(r"([.!?])[ \t\r\n]+")
ABBREV = regex.compile(r"(^|[ (])(Dr|Fig|al|vs|e\.g|i\.e)\.\x1f")
TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:[-./][\p{L}\p{N}]+)*|[^ \t\r\n\p{L}\p{N}]")


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def journal(path):
    return path.rsplit("/", 2)[-2]


def current_files(rows):
    best = {}
    for r in rows:
        p = r["path"]
        if p not in best or r["modification_time"] > best[p]["modification_time"]:
            best[p] = r
    return best


class _Entities(dict):
    pass


def parse(content):
    """(readable, paragraphs, root) with ElementTree."""
    if not content:
        return False, None, None
    parser = ET.XMLParser()
    try:
        parser.feed(content)
        root = parser.close()
    except Exception:
        return False, None, None
    paras = ["".join(p.itertext()) for p in root.iter("p")]
    return True, paras, root


def clean(text):
    text = regex.sub(r"[^\x00-\x7F]", "", text)
    return regex.sub(r"^[ \t\r\n]+|[ \t\r\n]+$", "", text)


def sentences(text):
    cut = SENT_END.sub(lambda m: m.group(1) + "\x1f", clean(text))
    cut = ABBREV.sub(lambda m: m.group(1) + m.group(2) + ". ", cut)
    return [(i, s) for i, s in enumerate(cut.split("\x1f")) if s != ""]


def tokens(sentence):
    return TOKEN.findall(sentence)


def vocabulary(descriptors):
    """(kind, term, term_pos, descriptor_ui, tree_number) in record order."""
    out = []
    pos = Counter()
    for r in sorted(descriptors, key=lambda r: r["record_pos"]):
        tl = (r["tree_number_list"] or {}).get("tree_number") or []
        for t in tl:
            if t is None:
                continue
            kind = ("protein" if t.startswith("D12") else "disease" if t.startswith("C")
                    else "chemical" if t.startswith("D") else None)
            if kind:
                name = r["descriptor_name"]["string"]
                out.append((kind, name.lower() if name is not None else None, pos[kind],
                            r["descriptor_ui"], t))
                pos[kind] += 1
                break
    return out


class Corpus:
    def __init__(self, folder):
        self.rows = load(folder, "article_files")
        self.current = current_files(self.rows)
        self.parsed = {p: parse(r["content"]) for p, r in self.current.items()}

    def paragraphs(self):
        for p, (ok, paras, _) in self.parsed.items():
            if ok:
                for i, t in enumerate(paras):
                    yield p, i, t

    def sentences(self):
        for p, i, t in self.paragraphs():
            for j, s in sentences(t):
                yield p, i, j, s

    def tokens(self):
        for p, i, j, s in self.sentences():
            for k, tok in enumerate(tokens(s)):
                yield p, i, j, k, tok


def matches(corpus, vocab, ignore_case=False):
    by_term = defaultdict(list)
    for kind, term, pos, _, _ in vocab:
        if term is not None:
            by_term[term].append((kind, pos))
    out = []
    for p, i, j, k, tok in corpus.tokens():
        key = tok.lower() if ignore_case else tok
        for kind, pos in by_term.get(key, []):
            out.append((p, i, j, k, kind, key, pos))
    return out


def triples(match_rows):
    best = {}
    for p, i, j, k, kind, term, pos in match_rows:
        key = (p, i, kind)
        if key not in best or (j, pos) > best[key][:2]:
            best[key] = (j, pos, term)
    paras = {(p, i) for p, i, _ in best}
    out = []
    for p, i in paras:
        got = [best.get((p, i, k)) for k in ("chemical", "protein", "disease")]
        if all(got):
            out.append((p, i, got[0][2], got[1][2], got[2][2]))
    return out


def nearest(vocab, word_vectors, k=3):
    vecs = {r["word"]: np.asarray(r["vector"], dtype=np.float64) for r in word_vectors}
    cand = {w: v for w, v in vecs.items() if np.any(v != 0)}
    words = sorted(cand)
    mat = np.asarray([cand[w] for w in words])
    norms = np.sqrt((mat * mat).sum(axis=1))
    terms = sorted({t for _, t, _, _, _ in vocab if t and " " not in t and t in cand})
    out = []
    for t in terms:
        v = cand[t]
        cos = (mat @ v) / (norms * math.sqrt(float(v @ v)))
        order = sorted((-round(c, 12), w) for c, w in zip(cos, words) if w != t)
        for rank, (negc, w) in enumerate(order[:k], start=1):
            out.append((t, w, rank, float(cos[words.index(w)])))
    return out


def near_duplicates(corpus, threshold=0.8):
    sets = {}
    for p, i, t in corpus.paragraphs():
        toks = [tok.lower() for _, s in sentences(t) for tok in tokens(s)]
        if len(toks) >= 10:
            sets[(p, i)] = {tuple(toks[k:k + 3]) for k in range(len(toks) - 2)}
    keys = sorted(sets)
    out = []
    for a in range(len(keys)):
        for b in range(a + 1, len(keys)):
            ka, kb = keys[a], keys[b]
            if ka[0] == kb[0]:
                continue
            sa, sb = sets[ka], sets[kb]
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out.append((ka[0], ka[1], kb[0], kb[1], j))
    return out


def best_tags(lexicon):
    per = defaultdict(dict)
    for r in lexicon:
        per[r["word"]][r["tag"]] = r["n"]
    return {w: sorted(t.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for w, t in per.items()}


def tag(token, best):
    if token in best:
        return best[token]
    return best.get(token.lower())


def _neighbour_fn(word_vectors, k=3):
    vecs = {r["word"]: np.asarray(r["vector"], dtype=np.float64) for r in word_vectors}
    cand = {w: v for w, v in vecs.items() if np.any(v != 0)}
    words = sorted(cand)
    mat = np.asarray([cand[w] for w in words])
    norms = np.sqrt((mat * mat).sum(axis=1))
    cache = {}

    def nb(t):
        if t not in cand:
            return []
        if t not in cache:
            v = cand[t]
            cos = (mat @ v) / (norms * math.sqrt(float(v @ v)))
            order = sorted((-round(c, 12), w, c) for c, w in zip(cos, words) if w != t)[:k]
            cache[t] = [(w, r, c) for r, (_, w, c) in enumerate(order, start=1)]
        return cache[t]
    return nb


def expansion_hops(vocab, word_vectors, threshold=0.15):
    """Rows (kind, term, term_pos, hop) of repeated neighbour expansion."""
    nb = _neighbour_fn(word_vectors)
    lower = regex.compile(r"\p{Ll}+")
    rows = [(kind, term, pos, 0) for kind, term, pos, _, _ in vocab]
    next_pos = defaultdict(int)
    frontier = defaultdict(list)
    for kind, term, pos, _, _ in vocab:
        next_pos[kind] = max(next_pos[kind], pos + 1)
        frontier[kind].append((pos, term))
    added = defaultdict(set)
    hop = 1
    while True:
        new_frontier = defaultdict(list)
        for kind in sorted(frontier):
            adds = []
            for pos, term in sorted(frontier[kind]):
                if term is None or " " in term:
                    continue
                for w, r, c in nb(term):
                    if c >= threshold and lower.fullmatch(w) and w not in added[kind] \
                            and w not in adds:
                        adds.append(w)
            for w in adds:
                rows.append((kind, w, next_pos[kind], hop))
                added[kind].add(w)
                new_frontier[kind].append((next_pos[kind], w))
                next_pos[kind] += 1
        if not any(new_frontier.values()):
            return rows
        frontier = new_frontier
        hop += 1
