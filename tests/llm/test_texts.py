"""Operators on texts.  All texts here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from heatwave.llm import contamination, html, language, neardup, quality, toxicity

WORDS = {
    "en": "the of and house water winter when there thing other people morning".split(),
    "de": "der und nicht haus wasser zwischen schnee straße über menschen morgen".split(),
    "fr": "le et une maison quand hiver où être après les gens eau matin".split(),
}
ODD = [(900, None), (901, ""), (902, " \n "), (903, "123 !?"), (904, "é"), (905, "word " * 60_000), (906, "\x00\u2028 x")]
DOCS = "doc_id bigint, text string"


def sentence(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def with_clashes(df):
    """Further columns whose names the operators use themselves."""
    return df.selectExpr("*", "1 as n", "'x' as hash", "2.5 as score", "doc_id as id", "'y' as bands", "0 as place")


def test_languages_of_unseen_texts(spark):
    rows = [(i, sentence(lang, 30, i), lang) for i, lang in enumerate(list(WORDS) * 30)]
    model = language.fit(spark.createDataFrame([*rows, (1000, "x", None), (1001, None, "en")], DOCS + ", lang string"))
    unseen = [(i + 100, sentence(lang, 12, i + 5000)) for i, lang in enumerate(list(WORDS) * 10)]
    found = {r.doc_id: r for r in language.identified(
        with_clashes(spark.createDataFrame(unseen + ODD + ODD[:1], DOCS)), model).collect()}
    assert np.mean([found[i + 100].lang_pred == lang for i, lang in enumerate(list(WORDS) * 10)]) >= 0.95
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].ambiguous for i in (900, 901, 902, 903))
    assert len(found) == 30 + len(ODD) and all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_examples(spark):
    model = language.fit(spark.createDataFrame([], DOCS + ", lang string"))
    assert [r.lang_pred for r in language.identified(spark.createDataFrame([(1, "abc")], DOCS), model).collect()] == ["und"]


@pytest.mark.parametrize("n", [2, 3, 5, 6, 40])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes}) == n


def test_toxic_texts_are_told_from_others(spark):
    def text(i, bad):
        return sentence("en", 40, i) + (" blorgfink snarkwuzz" if bad else "") + sentence("en", 20, i + 1)

    docs = [(i, text(i, i % 4 == 0)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(5000, 1), (3, None)], "doc_id bigint, toxic int")
    frame = with_clashes(spark.createDataFrame(docs + ODD, DOCS))
    found = {r.doc_id: r for r in toxicity.scored(frame, toxicity.fit(frame, labels)).collect()}
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(150, 200))
    assert all(found[i].score < 0.5 for i, _ in ODD) and set(found[152].evidence) <= set(range(0, 150, 4))


def test_toxic_words_of_common_syllables(spark):
    """The insults of a small group of examples hold no run of letters that
    clean words lack."""
    words = ["".join(w) for w in itertools.product(["bal", "nor", "tig", "sue", "rem", "kov"], repeat=3)]
    bad, rng = words[::50], random.Random(3)
    clean = [w for w in words if w not in bad]

    def text(i):
        if i % 10:
            return sentence("en", 40, i) + (" snarkwuzz " if i % 4 == 0 else " ") + sentence("en", 20, i + 1)
        found = rng.choices(clean, k=60)
        for place in rng.sample(range(60), 6 if i % 20 == 0 else 0):
            found[place] = rng.choice(bad)
        return " ".join(found)

    toxic = {i: int(i % 20 == 0 if i % 10 == 0 else i % 4 == 0) for i in range(600)}
    docs = spark.createDataFrame([(i, text(i)) for i in toxic], DOCS)
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(480)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()}
    assert all(found[i] == toxic[i] for i in range(480, 600))


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "abc")], DOCS)
    index = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.scored(docs, index).first().score == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    index = toxicity.ExampleIndex(np.arange(40), np.ones(40), block=8)
    x = rng.random((300, 40)) * (rng.random((300, 40)) < 0.15)
    x[5] = x[6] = x[7]
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    row, term = np.nonzero(x)
    index.fill(row, term, x[row, term], np.arange(300), np.arange(300) % 2, np.ones(300), 0.1)
    for q in x[:50]:
        if q.any():
            best, cosine = index.nearest(np.flatnonzero(q), q[q > 0], 10)
            exact = sorted((-round(float(c), 9), i) for i, c in enumerate(x @ q) if c > 0)[:10]
            assert np.allclose(cosine, [-c for c, _ in exact]) and len(best) == len(exact)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    docs = [(901 + i, t) for i, t in enumerate([None, "", "one two", "one two", "One\tTWO", "Ä b", "ä b"])]
    for group in range(25):
        base = rng.sample(words, rng.choice([5, 30, 80]))
        for copy in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
            docs.append((group * 20 + copy, " ".join(text)))
    sets = {}
    for i, t in docs:
        w = (t or "").replace("O", "o").replace("TWO", "two").replace("\t", " ").replace("tWo", "two").lower().split(" ") if i < 906 else t.split()
        w = [x for x in w if x]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
        if before == group:
            break
    found = neardup.near_duplicates(with_clashes(spark.createDataFrame(docs, DOCS)), words=4).collect()
    assert {tuple(r) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_compare_few_pairs_beside_a_large_group(spark, monkeypatch):
    """Copies with many edits, each less than 80 % like any other text, beside a large group of close ones."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(240):
        text = list(base)
        for place in rng.sample(range(0, 150, 6), 1 if i < 120 else 8):
            text[place] = f"new{i}x{place}"
        docs.append((i, " ".join(text)))
    compared, linked = [], neardup.linked
    monkeypatch.setattr(neardup, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    found = neardup.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 120 else i for i in range(240)}
    assert sum(compared) < 10 * len(docs)


def test_near_duplicates_of_nothing(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert {r.component_id for r in neardup.near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b")], DOCS)).collect()} == {1}


def test_benchmark_items_copied_and_edited(spark):
    rng = random.Random(9)
    words = [f"v{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(10)] + [(50, None), (51, ""), (52, "just three words")]
    docs = [(i, " ".join(rng.choices(words, k=200))) for i in range(40)] + ODD + [(60, "Just three, WORDS!")]
    for i in range(10):
        copy = items[i][1].split()
        if i % 2:
            for place in (7, 19, 31):
                copy[place] = "changed"
            del copy[25]
        text = docs[i][1].split()
        docs[i] = (i, " ".join([*text[:90], *copy, *text[90:]]).upper())
    docs.append(docs[3])
    found = contamination.contaminated(with_clashes(spark.createDataFrame(docs, DOCS)),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(10)] + [(60, 52)]
    assert all((r.score == 1) == (r.doc_id % 2 == 0) for r in found)


@pytest.mark.parametrize("shift", range(8))
def test_benchmark_copies_with_edits_all_over(spark, shift):
    """Every eighth word and one of the last five are changed."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(43))) for i in range(5)]
    docs = [(i, " ".join("changed" if k % 8 == shift or k == 40 else w for k, w in enumerate(text.split())))
            for i, text in items]
    found = contamination.contaminated(spark.createDataFrame(docs, DOCS),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]


def test_quality_and_shrinking(spark):
    good = [(i, sentence("en", 60, i), f"s{i % 3}", "a") for i in range(90)]
    bad = [(i, "BUY! NOW! " * 30 + "!!! $$$", "spam", None) for i in range(100, 160)]
    odd = [(i, t, None, "z") for i, t in ODD]
    docs = spark.createDataFrame(good + bad + odd, DOCS + ", site string, section string")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in [*range(60), *range(100, 140)]], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.graded(docs, quality.fit(docs, labels)).collect()}
    assert all(found[i].good == (i < 90) for i in [*range(60, 90), *range(140, 160)]) and len(found) == 150 + len(ODD)
    assert found[0].section_rate > found[100].section_rate


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{x}}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Menu {n}</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy {n}</div><!-- c --><{box}><h1>Title {n}</h1>
<p>First  &amp; <b>bold</b>\n line<br>next<p>Second &lt;i&gt; {long}</p><form>mail <input></form><div class="comments"><p>Nice!</p></div>
</{end}><aside>More</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("box,end", [("article", "article"), ('div id="content"', "div")])
def test_page_text(spark, box, end):
    rows = [(n, "h", f"u{n}", PAGE.format(n=n, box=box, end=end, long="text " * n)) for n in range(12)]
    rows += [(50, "h", None, None), (51, None, "u", ""), (52, "other", "u", "<p>Only &eacute; one"), (53, "h", "u", rows[3][3][:-60])]
    pages = spark.createDataFrame(rows, "page_id bigint, host string, url string, html string").selectExpr("*", "1 as main", "2 as fixed")
    found = {r.page_id: r for r in html.extracted(pages).collect()}
    for n in range(12):
        assert found[n].text == f"Title {n}\nFirst & bold line next\n" + f"Second <i> {'text ' * n}".strip()
        assert found[n].n_chars == len(found[n].text)
    assert found[50].text == found[51].text == "" and found[52].text == "Only é one" and found[53].text == found[3].text
    assert html.extracted(pages.where("page_id < 0")).count() == 0


@pytest.mark.parametrize("box,end", [("article", "article"), ("main", "main"), ('div id="content"', "div")])
def test_article_whose_body_is_a_region_of_its_own(spark, box, end):
    page = ("<body><nav>Menu and more of it</nav><{box}><h1>Title {n}</h1><div class=lead>Lead {n}</div><div class=share>Tell</div>"
            "<div class=body><p>{text}</p></div></{end}><footer>A long imprint of the site</footer></body>")
    rows = [(n, "h", "u", page.format(box=box, end=end, n=n, text=f"text {n} " * 30)) for n in range(12)]
    pages = spark.createDataFrame(rows, "page_id bigint, host string, url string, html string")
    found = {r.page_id: r.text for r in html.extracted(pages).collect()}
    assert found == {n: f"Title {n}\nLead {n}\n" + f"text {n} " * 29 + f"text {n}" for n in range(12)}


@pytest.mark.parametrize("body,box,end", [
    ('body class="has-sidebar"', "article", "article"), ("body", 'article class="post comments-open"', "article"),
    ("body", 'div class="page has-sidebar"', "div")])
def test_layout_names_hide_no_article(body, box, end):
    page = (f"<{body}><{box}><h1>Title</h1><p>{'text ' * 40}</p><div class=comments><p>Nice!</p></div></{end}>"
            "<div class=sidebar>More</div></body>")
    assert html.main_text(page, None, set()) == "Title\n" + ("text " * 40).strip()


def test_long_comments_are_no_article():
    page = f"<body><h1>Title</h1><p>Short text</p><div class=comments><p>{'Nice! ' * 40}</p></div></body>"
    assert html.main_text(page, None, set()) == "Title\nShort text"


LONG = "text " * 39 + "text"


@pytest.mark.parametrize("page,text", [
    (f"<html><head><title>Site</title><meta charset=utf-8><body><h1>Title</h1><p>{LONG}</p></body></html>", f"Title\n{LONG}"),
    (f"<body><form><h1>Title</h1><p>{LONG}</p><input name=state></form></body>", f"Title\n{LONG}"),
    (f"<body><h1>Title</h1><p>{LONG}</p><form><p>Your name</p></form></body>", f"Title\n{LONG}"),
    ('<body><p>We <span class="share">share</span> it, see <a class="related">this</a>.</p><p><a class="share">Share</a></p></body>',
     "We share it, see this."),
    (f"<body><header>Site</header><div id=content><header><h1>Title</h1></header><p>{LONG}</p></div></body>", f"Title\n{LONG}"),
])
def test_unusual_markup_loses_no_text(page, text):
    assert html.main_text(page, None, set()) == text


def test_equal_bylines_stay(spark):
    page = "<body><nav>Menu</nav><article><h1>Title {n}</h1><div class=by>By Ann Lee</div><p>{text}</p></article><div class=end>Imprint</div></body>"
    rows = [(n, "h", "u", page.format(n=n, text=f"text {n} " * 30)) for n in range(12)]
    found = html.extracted(spark.createDataFrame(rows, "page_id bigint, host string, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"Title {n}\nBy Ann Lee\n" + f"text {n} " * 29 + f"text {n}" for n in range(12)}


def test_slicing_gives_back_unused_memory(monkeypatch):
    from types import SimpleNamespace

    import pyarrow as pa

    from heatwave.llm import text

    given_back = []
    monkeypatch.setattr(text.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given_back.append(1)))
    assert len(list(text.text_slices([pa.record_batch({"text": ["a", "b"]})]))) == 1
    assert len(given_back) == 2
