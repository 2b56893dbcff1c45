"""Operators that read texts, against brute-force versions on small rows.  All texts are made up for the tests."""

import math
import random
import time
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from countyhealth.llm import language_model
from countyhealth.llm.decontamination import find_benchmark_items
from countyhealth.llm.language_model import score_texts
from countyhealth.llm.languages import identify_languages, trigram_weights, trigrams
from countyhealth.llm.licenses import scan_licenses
from countyhealth.llm.main_text import extract_main_text, main_text
from countyhealth.llm.near_duplicates import near_duplicates

LONG = " ".join(f"w{i * 7 % 1000}" for i in range(60_000))
BASE = [f"word{i}" for i in range(60)]


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    near = [" ".join(BASE[:k] + ["other"] + BASE[k + 1:]) for k in range(0, 60, 6)]
    chain = [" ".join(f"c{i}" for i in range(s, s + 40)) for s in range(0, 30, 3)]
    texts = list(enumerate([None, "", " ", "One", "one", "one two", "ONE two", LONG, LONG + " end", " ".join(BASE), *near, *chain, *near[:3], "x " * 50, "x x x"]))
    for size in (2, 5):
        docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, id string").repartition(3)
        assert {tuple(r) for r in near_duplicates(docs, size=size).collect()} == components(texts, size, 80)
    assert near_duplicates(docs.where("false")).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).collect()] == [(None, 1, None, True)]


def test_benchmark_items_are_found_and_clean_texts_are_not(spark):
    items = [(1, " ".join(BASE[:30])), (2, "Short one here"), (3, None), (4, ""), (5, " ".join(BASE[:30]))]
    near = BASE[:30].copy()
    near[1] = "other"
    docs = [(1, "a b c " + " ".join(BASE[:30]) + " d"), (2, " ".join(BASE[:15])), (3, None), (4, ""), (5, "x SHORT one\nhere y"), (6, LONG), (7, " ".join(near))]
    found = find_benchmark_items(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, matches int"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.row.doc_id: [(m.item_id, m.start, m.n_words, round(m.similarity, 3)) for m in r.matches] for r in found.collect()}
    assert got == {1: [(1, 3, 30, 1.0), (5, 3, 30, 1.0)], 2: [], 3: [], 4: [], 5: [(2, 1, 3, 1.0)], 6: [], 7: [(1, 0, 30, round(24 / 28, 3)), (5, 0, 30, round(24 / 28, 3))]}


def test_license_notices(spark):
    texts = ["Text.\nReleased under the MIT License.\nMore " * 2, None, "", "license", LONG,
             "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at x"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    got = {r.row.id: [(m.license, m.start, m.n_words) for m in r.licenses] for r in rows}
    assert got == {0: [("MIT", 1, 5), ("MIT", 8, 5)], 1: [], 2: [], 3: [], 4: [], 5: [("Apache-2.0 header", 0, 30)]}


def test_short_notices_in_other_words(spark):
    texts = ["It is - released under the MIT License, see LICENSE", "(c) Someone. All rights reserved!", "Distributed under the MIT license", "released under the GPL License",
             "This text is licensed under the GNU Lesser General Public License, version 3.", "All of the rights are reserved"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    got = {r.row.id: [(m.license, m.start, m.n_words) for m in r.licenses] for r in rows}
    assert got == {0: [("MIT", 3, 5)], 1: [("All rights reserved", 2, 3)], 2: [("MIT", 0, 5)], 3: [], 4: [("LGPL-3.0", 0, 13)], 5: []}


def test_base_scores_are_exact_and_the_model_predicts_better(spark):
    texts = [(i, " ".join(f"{a} {b}" for a, b in zip("abcdefgh"[i % 4:], "ijklmnop"[i % 4:])), i % 5 == 0) for i in range(200)] + [
        (200, None, False), (201, "", True), (202, "New words", True), (None, "a i", False)]
    tokens = [[*(t or "").lower().split(), None] for _, t, _ in texts]
    counts = Counter(w for ws, (_, _, out) in zip(tokens, texts) if not out for w in ws)
    mass = sum(counts.values()) + len(counts) + 1
    docs = spark.createDataFrame(texts, "doc_id long, text string, out boolean").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, "doc_id", "text", F.col("out")).collect()}
    for (key, _, out), words in zip(texts, tokens):
        row = got[key]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / mass) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)
    assert score_texts(docs.where("false"), "doc_id", "text", F.col("out")).count() == 0


def test_next_token_probabilities_sum_to_one(spark):
    draw = random.Random(4)
    vocabulary = [f"v{int(draw.paretovariate(0.7))}" for _ in range(3000)]
    train = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 60))) for _ in range(1500)]
    known = sorted({w for t in train for w in t.split()})
    contexts = [*draw.sample(known, 12), "v1", "v2"]
    # After the unknown word "?" a word has its single share, so "? a b" and "? b" tell the probability of b after a.
    asked = ["?", *(f"? {b}" for b in [*known, "??"]), *(f"? {a} {b}" for a in contexts for b in [*known, "??"])]
    texts = [(i, t, False) for i, t in enumerate(train)] + [(10_000 + i, t, True) for i, t in enumerate(asked)]
    rows = score_texts(spark.createDataFrame(texts, "doc_id long, text string, out boolean"), "doc_id", "text", F.col("out")).where("held_out").collect()
    score = {asked[r.doc_id - 10_000]: r.score for r in rows}
    count = Counter(w for t in train for w in [*t.split(), ""])
    single = lambda w: (count[w] + 1) / (sum(count.values()) + len(count) + 1)
    for a in contexts:
        end = 10 ** (score[f"? {a}"] - score["?"]) * single("") / single(a)
        assert abs(end + sum(10 ** (score[f"? {a} {b}"] - score[f"? {b}"]) * single(b) / single(a) for b in [*known, "??"]) - 1) < 0.05


def test_every_pair_counts_and_slices_add_up(spark, monkeypatch):
    texts = [(i, f"a{i} b{i} c{i}", False) for i in range(300)] + [(300, "a1 b1 c1", True), (301, "a1 c2 b3", True)] + [
        (i, "often seen words", False) for i in range(302, 400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, out boolean").repartition(2)
    find = lambda: {r.doc_id: tuple(r) for r in score_texts(docs, "doc_id", "text", F.col("out")).collect()}
    whole = find()
    assert whole[300][-1] > whole[301][-1] + 1
    monkeypatch.setattr(language_model, "SLICE", 1)
    monkeypatch.setattr(language_model, "GATHERED", 100)
    assert find() == whole


def test_the_model_is_not_sent_to_all_tasks(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the model was broadcast")

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    docs = spark.createDataFrame([(1, "a b a b", False), (2, "a b", True), (3, "b a", True)], "doc_id long, text string, out boolean")
    score = {r.doc_id: r.score for r in score_texts(docs, "doc_id", "text", F.col("out")).collect()}
    assert score[2] > score[3]


def test_languages_fuse_text_and_declarations(spark):
    english, german = "the house and the garden with the old tree ", "das haus und der garten mit dem alten baum "
    rows = [(i, english * (1 + i % 3), "en", "a") for i in range(20)] + [(i, german * (1 + i % 3), "de", "b") for i in range(20, 40)]
    odd = [(40, german, None, "a"), (41, None, "en", "a"), (42, "123 !?", "en", None), (43, "", None, None), (44, "hotel", "de", "b"), (45, "hotel", "en", "a")]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string, source string")
    find = lambda d: {r.row.doc_id: (r.language, r.accepted) for r in identify_languages(d, F.col("text"), F.col("lang"), F.col("source")).collect()}
    want = {i: ("en" if i < 20 else "de", True) for i in range(40)} | {40: ("de", True), 41: (None, False), 42: (None, False), 43: (None, False), 44: ("de", True), 45: ("en", True)}
    assert find(docs) == want
    assert find(docs.where("false")) == {}


def test_rare_languages_are_learned(spark):
    docs = spark.range(11_010).select(F.when(F.col("id") < 10, "das haus").otherwise("the house").alias("text"), F.when(F.col("id") < 10, "de").otherwise("en").alias("declared"))
    names, weights = trigram_weights(docs)
    assert names == ["de", "en"]
    assert [int(weights[trigrams([text])[0]].sum(axis=0).argmax()) for text in (b"das haus", b"the house")] == [0, 1]


def test_articles_in_wrappers_with_noisy_names():
    assert main_text("<div class='content has-sidebar'><div><article><p>One two</article></div><div class=sidebar>No</div></div>", {}) == "One two"
    assert main_text("<div class=comments><article>No</article></div><nav><div><article>No</article></div></nav>", {}) == ""


def test_all_article_text_stays():
    table = "<table>" + "<tr>" + "<td></td>" * 5000 + "</tr></table>"
    for page in ("<article><h1>Title</h1><p>One two</p>%s<p>Three</p></article>", "<div><h1>Title</h1><p>One two</p>%s<p>Three</p></div>"):
        assert main_text(page % table, {}) == "Title\n\nOne two\n\nThree"
    assert main_text("<article><p class='share-price'>Up</p><div class='share-buttons'>No</div><p class=\"x related\">No</p></article>", {}) == "Up"
    assert main_text("<div class=main-menu>No</div><div id=main-content>Yes</div>", {}) == "Yes"


def test_deep_and_endless_elements_take_linear_time():
    begin = time.monotonic()
    assert main_text("<div>" * 100_000 + "deep" + "</p>" * 100_000, {}) == "deep"
    assert main_text("<button>a " * 50_000, {}).split() == ["a"] * 50_000
    assert time.monotonic() - begin < 20


def test_main_text_of_odd_pages(spark):
    page = "<nav><a>Menu</a></nav><article><h1>Title</h1><p>One &amp;\n two<br>three<div class=ad>Buy</div><p>Four</article><footer>End</footer>"
    assert main_text(page, {}) == "Title\n\nOne & two three\n\nFour"
    assert main_text("<div id=menu>a b</div><div><p>x y<p class=comment>no<p>z &lt;b&gt;</div><script>1<2", {}) == "x y\n\nz <b>"
    assert [main_text(p, {}) for p in (None, "", "<p>", "<<<", "a < b")] == ["", "", "", "<<<", "a < b"]
    assert main_text("<article>" + LONG, {}) == LONG
    rows = spark.createDataFrame([(1, page, 5), (2, None, 6)], "page_id int, html string, text int")
    assert {tuple(r) for r in extract_main_text(rows).select("page_id", "text").collect()} == {(1, "Title\n\nOne & two three\n\nFour"), (2, "")}
    assert extract_main_text(rows.where("false")).count() == 0


def test_languages_do_not_depend_on_the_size_of_the_corpus(spark):
    from countyhealth.llm.languages import identify_document_languages
    draw = random.Random(8)
    common = {"en": "the of and with from that this have which", "it": "della che sono gli perche questo anche nella", "de": "der die und nicht eine werden auch"}
    text = lambda code: " ".join(draw.choice(common[code].split()) for _ in range(60))
    few = [(k, text("it"), "it", "s") for k in range(6)] + [(10 + k, text("en"), draw.choice(["en", "en_US", "EN-gb"]), "s") for k in range(12)]
    few += [(30 + k, text("en"), "not a code", "s") for k in range(12)]
    many = few + [(100 + k, text("de"), "de", "s") for k in range(8000)]
    for rows in (few, many):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        got = {r.row.doc_id: r.language for r in identify_document_languages(docs).where("row.doc_id < 100").collect()}
        assert got == {k: "it" if k < 10 else "en" for k in got}
