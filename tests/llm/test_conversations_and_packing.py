"""Prefix tries, conversation repair and sequence packing against plain versions, on rows made up for the test."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from litmine.llm import conversation_repair, grouping, packing, prefix_trie, turn_grammar
from litmine.llm.bin_completion import best_fit, pack_lengths

TURNS = "conv_id long, turn long, role string, text string, node int, depth string"


def turns_of(spark, conversations):
    """A table of invented chat turns; clashing columns are there to be ignored."""
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)

    def below(node):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves = 0 if children else 1
        for child in children:
            more = below(child)
            saved, leaves = saved + more[0], leaves + more[1]
        return saved, leaves, len(children)

    return {(min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), below(node)[2], below(node)[1],
                                  below(node)[0]) for node, m in members.items()}


@pytest.mark.parametrize("slice_size", [1, 4096])
def test_trie_matches_plain_grouping(spark, monkeypatch, slice_size):
    monkeypatch.setattr(prefix_trie, "SLICE", slice_size)
    rng = random.Random(3)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", None), (None, "what is it")]
    conversations = {c: [rng.choice(said[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))] for c in range(60)}
    conversations |= {c: conversations[7] for c in range(100, 130)}  # copies
    conversations[200] = [said[i % 2] for i in range(70)]             # a long one
    nodes, ends = prefix_trie.prefix_trie(turns_of(spark, conversations), spark.createDataFrame([(7,), (300,)], "conv_id long"))
    conversations[300] = []
    got = nodes.collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
            for r in got} == trie(conversations) and len(got) == len(trie(conversations))
    depths = {r.node: r.depth for r in got}
    assert {r.conv_id: depths[r.node] for r in ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_nothing_gives_empty_results(spark):
    nothing = spark.createDataFrame([(None, 1, "user", "no id", 1, "x")], TURNS)
    for table in (*prefix_trie.prefix_trie(nothing), *conversation_repair.repair_conversations(nothing)):
        assert table.collect() == []
    pieces = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack(pieces).collect() == []


def cheapest(turns):
    """All edits of a short conversation, tried one by one."""
    roles = "suax"
    best = None
    letters = [(roles[i // 3], i % 3) for i in (ord(t) - ord("a") for t in turns)]
    for inserted in range(3):
        for audit in set(itertools.permutations("K" * len(turns) + "R" * len(turns) + "D" * len(turns) + "I" * inserted,
                                                len(turns) + inserted)):
            if audit.count("I") != inserted:
                continue
            options, cost, at = [""], 5 * inserted, 0
            for edit in audit:
                if edit != "I":
                    role, fault = letters[at]
                    at += 1
                    if fault == 2 and edit != "D":
                        break
                    cost += {"K": 0, "R": 1, "D": 2}[edit] + (5 if fault == 1 and edit != "D" else 0)
                options = [o + r for o in options for r in ("ua" if edit in "RI" else role if edit == "K" else [""])]
            else:
                if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                    best = min(best or (cost, "Z"), (cost, "".join(audit)))
    return best


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    rules = ["ah", "dg", "gd", "da", chr(0xE001) + chr(0xE002)]
    for _ in range(60):
        turns = "".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 4)))
        for grammar in (turn_grammar.Grammar([]), turn_grammar.Grammar(rules)):
            illegal, cost, audit = grammar.repair(turns)
            assert (cost, audit) == cheapest(turns), turns
            roles = ["suax"[(ord(t) - 97) // 3] for t in turns]
            assert illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))


def test_rules_never_change_a_long_repair():
    rng = random.Random(2)
    turns = "".join(rng.choice("dgdgdgbcehijkl") for _ in range(5000))
    rules = ["dg", chr(0xE000) * 2, chr(0xE001) + "b", "hi"]
    assert turn_grammar.Grammar(rules).repair(turns) == turn_grammar.Grammar([]).repair(turns)


def test_conversations_are_repaired(spark):
    conversations = {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")],
        2: [("user", "Hi."), ("user", "Hi."), ("assistant", "Hello!"), (None, None)],
        3: [("assistant", "Cut off"), ("tool", "Done.")],
        4: [("user", " \n")],
        5: [("user", f"Question {i}?") if i % 2 == 0 else ("assistant", f"Answer {i}.") for i in range(3000)],
    }
    reports, repaired = conversation_repair.repair_conversations(turns_of(spark, conversations))
    found = {r.conv_id: r for r in reports.collect()}
    assert [(found[c].blank, found[c].duplicate, found[c].truncated, found[c].illegal, found[c].cost, found[c].audit)
            for c in range(1, 5)] == [(0, 0, 0, 0, 0, "KKK"), (1, 1, 0, 2, 4, "KDKD"), (0, 0, 1, 1, 4, "DD"), (1, 0, 0, 0, 2, "D")]
    assert found[5].audit == "K" * 3000
    texts = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        texts[r.conv_id].append((r.role, r.text))
    assert texts == {1: conversations[1], 2: [("user", "Hi."), ("assistant", "Hello!")], 5: conversations[5]}


def test_running_totals_over_slices(spark):
    rows = spark.createDataFrame([("hot", i, i // 7) for i in range(100)] + [("one", 0, 0)], "key string, place int, slice int")
    got = {(r.key, r.place): r.total for r in grouping.running(rows, "key", ["place"], {"total": "place"}).collect()}
    assert got == {("hot", i): i * (i + 1) // 2 for i in range(100)} | {("one", 0): 0}


def bins_needed(lengths, capacity):
    """The least number of bins, by trying all placements."""
    def place(left, spaces, best):
        if len(spaces) >= best or not left:
            return min(best, len(spaces))
        for space in sorted(set(spaces)):
            if space >= left[0]:
                rest = list(spaces)
                rest.remove(space)
                best = place(left[1:], [*rest, space - left[0]], best)
        return place(left[1:], [*spaces, capacity - left[0]], best)
    return place(sorted(lengths, reverse=True), [], len(lengths) + 1) if lengths else 0


def test_packings_are_whole_and_minimal():
    rng = random.Random(4)
    for _ in range(150):
        capacity = rng.choice([10, 20, 50])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 8)))
        for pack in (best_fit, pack_lengths):
            packed, n_bins = Counter(), 0
            for filling, times in pack(dict(counts), capacity):
                assert sum(filling) <= capacity
                n_bins += times
                for length in filling:
                    packed[length] += times
            assert packed == counts
        assert n_bins == bins_needed(list(counts.elements()), capacity)


def test_word_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    pool = ["a", "Be", "it's", "'S", "<|endoftext|>", "é", "é", "Σ", "İ", "ͅ", " ", "\n", "\x1c", "\x85",
            "　", "中文", "1", "2", "!", "\U0001f600", "\U0001e4d0", "ſ", "K"]
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 9)))
        assert words.of_text(text) == words.encode(text), ascii(text)


def test_documents_are_packed_whole(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "one two"] + [" ".join(rng.choices(["alpha", "beta", "Gamma's"], k=rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] * 2, "doc_id long, text string, length string, row string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, sequence_tokens=100)
    packed = packing.pack(pieces, 100).collect()
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    ids = {i: words.encode(t or "") + np.array([1], "<u4").tobytes() for i, t in enumerate(texts)}
    assert Counter((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed) == Counter({
        (i, at // 400, zlib.crc32(whole[at:at + 400])): 2 for i, whole in ids.items() for at in range(0, len(whole), 400)})
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) == sum(times for _, times in pack_lengths(Counter(r.length for r in packed), 100))
