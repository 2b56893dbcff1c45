"""Fingerprints, spelling variants and filter orders against brute force, on invented texts."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from countyhealth.llm.filter_audit import FILTERS, Trie, failed_filters, failures, order_report, range_starts
from countyhealth.llm.fingerprints import changed, fingerprint, likeness
from countyhealth.llm.spelling import spelling_variants


def test_fingerprints_are_equal_for_equal_paragraphs_and_can_be_updated(spark):
    long = "\n".join(f"line {i} of a very long text" for i in range(40_000))
    rows = [(1, "one two\nthree four", None, None), (2, "three four\none two", None, None), (3, "one two", "three four", None),
            (4, "one two\nfive\nthree four\nsix", None, "six\nfive"), (5, "one two\nthree four\n", None, None), (6, None, None, None),
            (7, "", None, None), (8, long, None, None), (9, long + "\nx", None, "x"), (10, "One two\nthree four", None, None)]
    docs = spark.createDataFrame(rows, "id int, text string, added string, removed string")
    got = {r.id: r.f for r in docs.select("id", changed(fingerprint("text"), "added", "removed").alias("f")).collect()}
    assert got[1] == got[2] == got[3] == got[4]
    assert got[6] == got[7] and got[8] == got[9]
    assert len({got[k] for k in (1, 5, 6, 8, 10)}) == 5


def test_likeness_follows_the_shared_share(spark):
    draw = random.Random(1)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    rows = []
    for share in (0, 25, 50, 75, 100):
        for _ in range(8):
            common = text(10 * share)
            rows.append((share, f"{common}\n{text(1000 - 10 * share)}", f"{text(1000 - 10 * share)}\n{common}"))
    rows += [(100, None, ""), (0, "", "a"), (100, "a", "a")]
    docs = spark.createDataFrame(rows, "share int, a string, b string")
    for r in docs.select("share", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect():
        assert abs(r.near - r.share / 100) < 0.3
    assert docs.where("false").select(likeness(fingerprint("a"), fingerprint("b"))).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    # Small slices, so that words of one block meet across slices.
    monkeypatch.setattr("countyhealth.llm.spelling.SLICE", 3)
    draw = random.Random(2)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 7))) for _ in range(250)] + ["x" * 3000, "x" * 2999, "ABÉab"]
    texts = [(" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=400)) + "1" + "x" * 3000, k) for k in range(8)]
    texts += [(None, 0), ("", 0), ("x" * 2999 + "-" + "x" * 2999 + "?" + "x" * 2999, 0)]
    docs = spark.createDataFrame(texts, "text string, word int")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(fold) for t, _ in texts for w in "".join(c if c.isalpha() else " " for c in t or "").split())
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    around = defaultdict(list)
    for a in counts:
        around[a] = [b for b in counts if near(a, b)]
    best = {w: min(around[w], key=lambda b: (-counts[b], b), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * n else None for (w, n), b in zip(counts.items(), best.values())}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert any(root(w) != form[w] for w in counts if form[w])
    assert spelling_variants(docs.where("false")).collect() == []


def test_trie_keeps_the_smallest_id_of_each_text():
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(2000)]
    trie, ends = Trie(), []
    for key, text in enumerate(texts):
        ends.append(trie.insert(text, -key))
    least = {text: -key for key, text in enumerate(texts)}
    assert [end.least for end in ends] == [least[text] for text in texts]


def test_ranges_tell_texts_with_a_long_common_start_apart(spark):
    rows = [(k, b"the same beginning " * 50 + str(k).encode() * 5) for k in range(3000)] + [(3000 + k, b"copy") for k in range(2000)]
    starts = range_starts(spark.createDataFrame(rows, "id long, text binary"), "id", "text", 100_000)
    held = Counter(sum(start <= text for start in starts) for _, text in rows[:3000])
    assert len(starts) > 10 and max(held.values()) < 3000 / 5


def test_filter_orders_equal_replaying_them(spark, monkeypatch):
    # Small tries, so that copies meet in several of them.
    monkeypatch.setattr("countyhealth.llm.filter_audit.RANGE", 3000)
    draw = random.Random(4)
    base = ["", "few words", "SHOUT " * 210, "a b # c", " ".join(f"w{k}" for k in range(250)), "tab\tand\vline\n" * 90, "é" * 500 + " A%"]
    rows = [(k, draw.choice(base) + draw.choice(["", "", " x", " &"]), draw.choice(["en", "de", None, ""]), "text") for k in range(400)]
    rows += [(400, None, "en", ""), (7, rows[7][1], "en", ""), (None, "few words", "de", ""), (None, "only here", "de", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, place string").repartition(7)
    marks = {k: (k % 3 == 0, k % 5 == 0) for k in range(0, 401, 2)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "id long, good boolean, toxic boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in order_report(failed_filters(docs).join(labels, "id", "left")).collect()}

    number = lambda key: float("inf") if key is None else key
    least = {}
    for key, text, *_ in rows:
        least[text or ""] = min(least.get(text or "", float("inf")), number(key))
    seen = [(lang or "", failures((text or "").encode()) | 16 * (number(key) > least[text or ""]), marks.get(key, (False, False))) for key, text, lang, _ in rows]
    assert {failed for _, failed, _ in seen} >= {0, 1, 17} and not failures(base[4].encode())
    for part in ("en", "de", ""):
        mine = [s for s in seen if s[0] == part]
        fails = lambda s, k: s[1] >> k & 1
        shapley, found = Counter(), {}
        for order in permutations(range(5)):
            left = mine
            for step, k in enumerate(order):
                gone, left = [s for s in left if fails(s, k)], [s for s in left if not fails(s, k)]
                shapley[k] += len(gone)
                found[order, step] = (len(left), len(gone), sum(fails(s, k) for s in mine) - len(gone), sum(s[1] == 1 << k for s in mine),
                                      sum(s[2][0] for s in gone), sum(s[2][1] for s in gone))
        for (order, step), counts in found.items():
            assert got.pop((part, "".join(FILTERS[k] for k in order), step + 1)) == (*counts, shapley[order[step]])
    assert not got
    assert failed_filters(docs.where("false")).count() == 0
