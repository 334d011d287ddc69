"""Training-data operators on small made-up rows, odd ones included, against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.llm import (
    decontamination,
    language,
    licenses,
    line_cleaning,
    main_text,
    mixing,
    near_copies,
    sharding,
    token_counts,
    url_templates,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, copy string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, near and exact copies, empty, null, blank and very long ones."""
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    return [" ".join(base) + ".", " ".join(near) + ".", " ".join(base) + ".", None, "", " \n\t", "One two.",
            "one two.", " ".join(prose(2, 30_000)) + ".", "a b c " * 80, "x | y | z\nhome | news | more",
            "Über çà et là.\nÜber çà et là."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "big" if i % 3 else None, "s", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_plain_counts(docs):
    for row in line_cleaning.judge_lines(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_cleaning_keeps_prose_and_drops_menus(spark):
    text = " ".join(prose(3, 60)) + ".\nHome | News | Sports | More"
    row = spark.createDataFrame([(1, text)], "doc_id long, text string")
    kept = line_cleaning.keep_clean_documents(row).first()
    assert kept["text"] == text.split("\n")[0]


def test_quoted_speech_and_dots_in_words_are_no_menu(spark):
    # Made-up lines.
    prose_lines = ["« Oui », dit-il. « Non », dit-elle.", "« Oui » dit-il « Non » dit-elle « Si » dit-il.",
                   "»Ja«, sagte er. »Nein«, sagte sie.", "La col·lecció és al col·legi.",
                   "The chance P(A | B) is not P(B | A), and " + "many people who should know better " * 4 + "mix them up."]
    menus = ["Home | News | About us.", "Home » News » What is new?", "• Home • News • More...", "Home\u00a0|\u00a0News\u00a0|\u00a0Help!"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(prose_lines + menus)], "doc_id long, text string")
    found = {r["doc_id"]: r["clean_text"] for r in line_cleaning.judge_lines(frame).collect()}
    assert [found[i] for i in range(len(found))] == prose_lines + [""] * len(menus)


def test_near_copies_match_all_pairs(docs):
    rows = near_copies.group_near_copies(docs).collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert found[0] == found[1] == found[2] == 0 and found[6] == found[7] == 6
    assert all(found[i] == i for i in (3, 4, 5, 8, 9, 10, 11)) and found[None] is None
    assert {r["doc_id"]: r["n_shingles"] for r in rows if r["doc_id"] in (3, 4, 5, 6)} == {3: 0, 4: 0, 5: 0, 6: 1}
    kept = {r["doc_id"] for r in near_copies.keep_one_of_each(docs).collect()}
    assert kept == set(range(12)) - {1, 2, 7} | {None}


def test_documents_with_a_common_passage_are_not_compared_in_pairs(spark, monkeypatch):
    # Made-up texts: 300 share a passage but have too much text of their own; the last two are near copies.
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [passage + "".join(f" own{d}x{i}" for i in range(30)) for d in range(300)]
    texts += [passage + " a b c d e", passage + " a b c d f"]
    compared = []
    blocks = near_copies._blocks
    monkeypatch.setattr(near_copies, "_blocks", lambda left: compared.append(
        left.select("node").distinct().count()) or blocks(left))
    monkeypatch.setattr(near_copies, "CROWD", 1000)  # no leaders: all that meet would go into blocks
    found = near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert groups == {d: min(d, 300) for d in range(302)}
    assert compared == [2]


def test_near_copies_of_random_variants(spark):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, rng.randint(12, 90))
        for _ in range(6):
            words = [w if rng.random() > 0.02 else "edited" for w in base]
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:  # smallest reachable id, by relaxation
        for a in range(len(rows)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in range(len(rows))):
            break
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, missing ids and clashing column names, on rows made up for the test."""
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(3, text, 1), (3, text, 2), (5, text + " end", 3), (None, text, 4), (None, other, 5), (None, other, 6),
            (7, None, 7), (7, None, 8), (8, " ", 9), (9, "one two", 10), (9, "three four", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({
        (3, text): 1, (None, other): 1, (7, None): 2, (8, " "): 1, (9, "one two"): 1, (9, "three four"): 1})


def test_shards_are_even_and_slots_gapless(spark, docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text")
                                    .otherwise(F.concat(F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")), "id")).alias("text"))
    rows = sharding.assign_shards(many, 8).toPandas()
    sums = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and sums.max() <= 1.02 * sums.min()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(docs, 3).count() == docs.count()


def test_mix_follows_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text"),
                                    F.when(F.col("id") < 4000, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    mixed = mixing.replicate(rows, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 1500) < 200 and abs(counts["b"] - 4500) < 350


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = token_counts.load_tokenizer(file.read())
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(texts):
        assert found[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_main_text_of_a_page_with_furniture(spark):
    # A made-up page.
    page = ("<body><nav><a href=1>Home</a></nav><div><h2>Title</h2><p>A long <b>first</b> paragraph &amp; more."
            "<p>The second one.</div><div class='comments'><p>What a long and pointless comment this is.</div></body>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Title A long first paragraph & more. The second one.", 2: "", None: ""}


def paragraphs(seed: int, n: int, size: int = 50) -> list[str]:
    return [" ".join(prose(seed + i, size)) + "." for i in range(n)]


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("part", ["section", "div"])
def test_main_text_holds_every_section(around, part):
    # Made-up pages.
    first, second, short = paragraphs(10, 4), paragraphs(20, 5), paragraphs(30, 1, 8)
    links = "<div><a href=1>Some other page</a> <a href=2>And one more page</a></div>"
    page = f"<body>{links}<{around}>" + "".join(
        f"<h2>Part {i}</h2><{part}>" + "".join(f"<p>{t}</p>" for t in texts) + f"</{part}>"
        for i, texts in enumerate([first, second, short])) + f"</{around}>{links}</body>"
    wanted = " ".join(["Part 0", *first, "Part 1", *second, "Part 2", *short])
    assert main_text.extract(page) == wanted


@pytest.mark.parametrize("around,item", [("ul", "li"), ("blockquote", "p"), ("ol", "li")])
def test_main_text_keeps_paragraphs_beside_a_long_list(around, item):
    # A made-up page.
    before, items, after = paragraphs(40, 2), paragraphs(50, 20), paragraphs(80, 1, 10)
    page = ("<body><div>" + "".join(f"<p>{t}</p>" for t in before) + f"<{around}>"
            + "".join(f"<{item}>{t}</{item}>" for t in items) + f"</{around}><p>{after[0]}</p></div></body>")
    assert main_text.extract(page) == " ".join(before + items + after)


@pytest.mark.parametrize("start,end", [
    ("<div class='site has-sidebar'>", "</div>"), ("<div class='post no-comments'>", "</div>"), ("<form>", "</form>"),
    ("<div class='site has-sidebar'><article>", "</article></div>"),
    ("<form><main><div class='no-share'>", "</div></main></form>")])
def test_main_text_inside_wrappers_named_like_furniture(start, end):
    # Made-up pages.
    texts = paragraphs(90, 5)
    article = "".join(f"<p>{t}</p>" for t in texts)
    aside = "<div class='sidebar'><p>Some words at the side.</p></div>"
    comments = "<div class='comments'>" + "<article class='comment'><p>I agree with all of it.</p></article>" * 3 + "</div>"
    assert main_text.extract(f"<body>{start}{aside}{article}{end}{comments}</body>") == " ".join(texts)


def test_main_text_leaves_out_comments_longer_than_the_article():
    # A made-up page.
    texts, comments = paragraphs(100, 3), paragraphs(110, 12)
    page = ("<body><article>" + "".join(f"<p>{t}</p>" for t in texts) + "</article><div class='comments'>"
            + "".join(f"<p>{t}</p>" for t in comments) + "</div></body>")
    assert main_text.extract(page) == " ".join(texts)


def test_license_phrases_and_notices(spark):
    rows = [(1, "Released under the MIT\nLicense. MIT license!"), (2, "Licensed under CC BY-NC 4.0."), (3, None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 3, 5, "mit")
    assert (found[2]["n_base"], found[2]["base_labels"], found[2]["labels"]) == (0, "", "cc-by-nc")
    assert (found[3]["n_words"], found[3]["first_word"], found[3]["score"]) == (0, None, 0.0)


@pytest.mark.parametrize("terms", ["", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"])
def test_license_variants_are_told_apart(terms):
    names = {"SA": "-ShareAlike", "NC": "-NonCommercial", "ND": "-NoDerivatives"}
    long = "".join(names[t] for t in terms.split("-") if t)
    index = licenses.NoticeIndex(licenses.order_notices(licenses.NOTICES, {}))
    for text in (f"Text here. Licensed under CC BY{terms} 4.0. More text follows after it.",
                 f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License."):
        assert set(index.labels(licenses.words_of(text))) == {"cc-by" + terms.lower()}
    apart = "Licensed under CC BY 4.0. " + "Some words between them. " * 5 + "Licensed under CC BY-NC 4.0."
    assert set(index.labels(licenses.words_of(apart))) == {"cc-by", "cc-by-nc"}


def test_split_benchmark_gives_the_same_hits(spark, monkeypatch):
    """Made-up items and edited passages: one index or four find the same."""
    items = [(i, " ".join(prose(100 + i % 7, 6) + prose(200 + i, 14))) for i in range(40)]
    rng, rows = random.Random(5), []
    for i in range(300):
        words = items[i % 40][1].split()
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(prose(i, 15) + words + prose(i + 1, 15))))
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one = set(map(tuple, decontamination.find_benchmark_items(docs, table).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 10)
    assert set(map(tuple, decontamination.find_benchmark_items(docs, table).collect())) == one and len(one) > 100


@pytest.mark.parametrize("line", [
    "「これは文章です。」", "یہ ایک جملہ ہے۔", "นี่คือประโยคภาษาไทย", "The method was described before.[1]", "This holds.²³"])
def test_prose_of_many_scripts_passes(spark, line):
    row = spark.createDataFrame([(line,)], "text string").select(line_cleaning.line_passes(F.col("text"))).first()
    assert row[0]


@pytest.mark.parametrize("part", ['<section id="related-work"><h2>Work</h2><p>{}</p></section>',
                                  '<h2 id="search">Search</h2><p>{}</p>'])
def test_ids_made_from_headings_are_no_furniture(part):
    text = "A sentence of the article that is long enough to count. " * 6
    page = f"<body><article><h1>Title</h1><p>{text}</p>{part.format(text)}<section id='comments'><p>Nice!</p></section></article></body>"
    got = main_text.extract(page)
    assert got.count("A sentence") == 12 and ("Work" in got or "Search" in got) and "Nice" not in got


def test_wand_finds_what_full_scoring_finds():
    items = [(i, " ".join(prose(i % 40, 25)) + f" w{i}", "") for i in range(300)]
    index = decontamination.BenchmarkIndex(items)
    for seed in range(60):
        terms = sorted({index.terms[w.encode()] for w in prose(seed, 18 + seed % 8) if w.encode() in index.terms})
        scores = np.zeros(len(items))
        for t in terms:
            scores[index.items[t]] += index.weights[t]
        assert set(index.search(terms, 0.5)) == set(np.flatnonzero(scores >= 0.5 - 1e-12).tolist())


def test_edited_benchmark_items_are_found(spark):
    # Made-up items with a short last sentence, and texts that hold them with that sentence changed or left out.
    questions = [" ".join(prose(200 + i, 30)) + "." for i in range(20)]
    items = spark.createDataFrame([(i, f"{q} Forty two apples.", q, "Forty two apples.") for i, q in enumerate(questions)],
                                  "item_id long, text string, question string, answer string")
    around = " ".join(prose(300, 80))
    docs = spark.createDataFrame([(0, f"{around} {questions[3]} Forty three apples. {around}"),
                                  (1, f"{around} {questions[4]} {around}"), (2, around),
                                  (3, f"{questions[5]} Forty two apples.")], "doc_id long, text string")

    def found(**columns):
        return {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, items, **columns).collect()}

    assert found() == {(0, 3), (1, 4), (3, 5)}
    assert found(question_col="question", answer_col="answer") == {(3, 5)}


def test_languages_of_held_out_texts(spark):
    english = "the quick brown fox jumps over the lazy dog and then runs through the woods with the others".split()
    german = "der schnelle braune Fuchs springt über den faulen Hund und läuft dann durch die Wälder mit den anderen".split()
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(german if i % 2 else english, k=12)), "de" if i % 2 else "en") for i in range(60)]
    frame = spark.createDataFrame([*rows, (60, None, None), (61, "12 !", None)], "key long, text string, lang string")
    prototypes = language.learn_prototypes(frame.where("key < 40"))
    found = {r["key"]: r["lang_pred"] for r in language.predict_language(frame, prototypes, "key").collect()}
    assert all(found[i] == lang for i, _, lang in rows[40:]) and found[60] == found[61] == "und"


def test_url_rules_and_templates(spark):
    urls = ["https://WWW.example.com/en/1", "http://a.example.com/en/2?x", "http://x.org/spam/1", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(f"http://x.org/{p}/{i}", p == "good") for p in ("good", "spam") for i in range(200)],
                                   "url string, good boolean")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_templates.judge_urls(pages, labels).collect()}
    assert found == {0: ("www.example.com", "www.example.com/en/", "allow"), 1: ("a.example.com", "example.com/en/", "block"),
                     2: ("x.org", None, "block"), 3: ("", None, "allow"), 4: ("", None, "allow")}


def test_empty_tables_give_empty_results(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert line_cleaning.judge_lines(nothing).count() == 0
    assert near_copies.group_near_copies(nothing).count() == 0
    assert sharding.assign_shards(nothing).count() == 0
    assert mixing.replicate(nothing).count() == 0
    assert token_counts.count_tokens(nothing, path).count() == 0
    assert licenses.scan_licenses(nothing).count() == 0
    assert language.predict_language(nothing, {}).count() == 0
    items = nothing.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_benchmark_items(nothing, items).count() == 0
