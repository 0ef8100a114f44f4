"""Quality rules, surrogates and page texts on small built rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from traffic_lake.llm import quality_rules, surrogates, wrappers


def test_word_counts_match_brute_force(documents):
    draw = random.Random(2)
    texts = {i: "".join(draw.choice(["a", "b", "cé", "#x", "a b c"]) + draw.choice([" ", "\n", "\t \n"]) for _ in range(i)) for i in range(60)}
    texts |= {70: None, 71: " \n ", 72: "one two", 73: "x y z " * 3000}
    for row in quality_rules.with_counts(documents(texts).drop("n_lines")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 400), (19, 1000), (90, 10000), (5, 5)]
    tails = spark.createDataFrame(cases, "seen long, n long").select(quality_rules.binomial_tail(F.col("seen"), F.col("n"), 0.02).alias("p")).collect()
    for (seen, n), row in zip(cases, tails):
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(0.02) + (n - k) * math.log(0.98)) for k in range(seen + 1))
        assert abs(row.p - (1.0 if seen >= n * 0.02 else exact)) < 1e-9


def test_rules_need_proof_and_spare_good_documents(documents, spark):
    good, poor = " ".join(f"w{i}" for i in range(60)), " ".join(f"#{i}#" for i in range(60))
    docs = documents({i: poor if i % 10 == 0 else good for i in range(2000)}).drop("kept", "n_lines")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(2000) if i % 10}
    # Twenty labels prove nothing, so nothing but the base limits rejects.
    assert quality_rules.judge(docs, labels.where("doc_id < 20")).where("kept").count() == 2000


def test_surrogates_keep_identity_and_format(documents):
    # Made-up personal data.
    texts = {
        1: "Ask Jo.12@mail.example.org or JO.12@MAIL.EXAMPLE.ORG, +49 (030) 555-0101",
        2: "+49-030-555-0101; 4000123412341234, 10.20.30.40, Mrs. Ada Berg and Mr Berg",
        3: None, 4: "", 5: "In 2024 we sold 12 units of v1.2.3.",
    }
    got = {r.doc_id: r.text for r in surrogates.replace_private_data(documents(texts), "key").collect()}
    assert (got[3], got[4], got[5]) == (None, "", texts[5])
    first, second = re.findall(r"\S+@[\w.]+", got[1])
    assert first.upper() == second and first != "Jo.12@mail.example.org"
    phones = [re.sub(r"\D", "", p) for p in (got[1].split("+")[1], got[2].split(";")[0])]
    assert phones[0] == phones[1] != "490305550101"
    assert re.search(r"Mrs\. (?:%s) (\w+) and Mr \1$" % "|".join(surrogates.GIVEN["f", "latin"].split()), got[2])
    assert not any(real in " ".join(filter(None, got.values())) for real in ("4000123412341234", "10.20.30.40", "Berg", "555-0101"))


def test_all_forms_of_phone_numbers_and_tokens_are_replaced(documents):
    # Made-up phone numbers and credentials.
    phones = ["+14155550123", "+49 170 1234567", "+33 6 12 34 56 78", "415 555 0123", "415.555.0123", "(415) 555-0123", "+1 (743) 555-3824", "06 12 34 56 78", "030 / 5550 1234", "+442079460958"]
    known = ["ghp_" + "a1B2c3D4e5" * 3, "AKIA" + "Q7R8S9T0" * 2, "sk-proj-" + "x9Y8z7" * 4, "eyJhbGciOiJ9a1b2c3d4.eyJzdWIiOiIx.c2lnbmF0dXJl"]
    said = ["token: q8w7e6r5t4", "api_key=Zx81-Cv72-Bn63", 'secret "p0o9i8u7y6"', "The key is m1n2b3v4"]
    plain = ["on 01.02.2024 12:30", "a key feature of 2024", "version 1.2.3 of 10 000 000", "1 000 000 000 people", "5+12345", "the keyboard mk2 sold"]
    texts = dict(enumerate([f"See {form}, please" for form in phones + known + said] + plain))
    got = {r.doc_id: r.text for r in surrogates.replace_private_data(documents(texts), "key").collect()}
    for at, form in enumerate(phones + known + said):
        secret = re.split(r"[ =\"]+", form.strip('"'))[-1] if form in said else form
        assert secret not in got[at], form
        assert re.sub(r"\d", "0", got[at]) == re.sub(r"\d", "0", texts[at]) or form not in phones, form
        assert form not in known or got[at].startswith(texts[at][:7]), form
    assert [got[at] for at in range(len(texts) - len(plain), len(texts))] == plain


def test_surrogates_stay_distinct(documents):
    # Made-up numbers: so many of one short format that first draws must collide.
    texts = {i: f"Mr {chr(65 + i // 26)}{chr(97 + i % 26)}" for i in range(300)}
    got = [r.text for r in surrogates.replace_private_data(documents(texts), "key").collect()]
    assert len(set(got)) == 300


def test_entities_are_told_from_parts_of_words(spark):
    # Made-up numbers, addresses and secrets, some inside longer words.
    found = {
        "call x+1 (212) 555-0100 or7+44 20 7946 0958": ["+1 (212) 555-0100", "+44 20 7946 0958"],
        "+me@site.example, a.b+c@site.example, .1.2.3.4 and 1.2.3.4": ["+me@site.example", "a.b+c@site.example", "1.2.3.4"],
        "key: +Ab3/9xQz7 but no key Ab3/9xQz7, secret=Ab3/9xQ": ["+Ab3/9xQz7", "Ab3/9xQz7"],
        "x030 1234567, Frau Kim, xMr Lee, Señor Ruiz Gil": ["Frau Kim", "Señor Ruiz Gil"],
        "deadbeefdeadbeefdeadbeefdeadbeef hf_abcdefgh12345678 Xhf_abcdefgh12345678": ["deadbeefdeadbeefdeadbeefdeadbeef", "hf_abcdefgh12345678"],
        "": [],
    }
    texts = spark.createDataFrame([(text,) for text in found], "text string")
    got = texts.select("text", F.regexp_extract_all("text", F.lit(surrogates.ENTITY), F.lit(0)).alias("found")).collect()
    assert {row.text: row.found for row in got} == found
    # Whether a word goes on is asked once for all entities that start a word, not once for each kind.
    assert surrogates.ENTITY.count(r"(?<![\p{L}\p{N}") == 1


PAGE = """<!DOCTYPE html><head><title>t</title></head><body><header>Site</header><nav><a>menu</a></nav>
<div class="{box}"><h1>Head {n}</h1><p>Fish &amp; <b>chi</b>ps&nbsp; {n}<br>more</p><script>var a = "</p>";</script>{extra}
<div class="comments"><p>First!</p></div></div><aside>side</aside><form><label>mail</label></form><footer>&copy;</footer>"""


def test_pages_lose_everything_but_the_article(spark):
    rows = [(n, "https://a.example/%d" % n, PAGE.format(n=n, box="post", extra="<p>last</p>" * (n % 3))) for n in range(6)]
    rows += [(10, None, "<p>plain"), (11, "https://b.example/", None), (12, "x", "a < b <i>c</i>"), (13, "https://a.example/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as container", "2 as host")
    got = {r.page_id: r.text for r in wrappers.extract_main_text(pages).collect()}
    assert all(got[n] == f"Head {n} Fish & chips {n} more" + " last" * (n % 3) for n in range(6))
    assert (got[10], got[11], got[12], got[13]) == ("plain", "", "a < b c", "")


def test_layout_classes_do_not_hide_the_article():
    page = '<body class="{}"><div class="{}"><article class="{}"><h1>Head</h1><p>Some longer text.</p></article></div><div class="sidebar">side</div></body>'
    for classes in (("single no-sidebar", "", ""), ("comments-open", "", ""), ("", "", "post has-comments"), ("", "page with-sidebar", "")):
        assert [text for _, text, out in wrappers.blocks(page.format(*classes)) if not out] == ["Head", "Some longer text."]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>Head</h1><section id='related-work'><h2>Related work</h2><p>Others did it.</p></section></article>", "Head Related work Others did it."),
        ("<article><h1>Head</h1><p>Body text of it</p><section id=search><p>How to find it</p></section></article>", "Head Body text of it How to find it"),
        ("<article><h1>Head</h1><p>Body text of some length</p><div id=related><a href=x>Other story</a></div></article>", "Head Body text of some length"),
        ("<article><p>Body text of some length</p><div class='related-posts'>Another</div><div class=google-ads>Buy</div></article>", "Body text of some length"),
        ("<article><p title=it's>One</p><p>Two</p><p title=that's>Three</p></article>", "One Two Three"),
        ('<article><p class="x"">One</p><p data-x="a > b">Two</p></article>', "One Two"),
        ("<article><svg class=i /><p>One</p></article>", "One"),
        ("<div><h1>Head</h1><p>Short.</p></div><div id='comments'><p>A comment that is much longer than the article</p></div>", "Head Short."),
        ("<div class=post><h1>Head</h1><div class='entry-content'><p>Long body of the article</p></div></div><div>else</div>", "Head Long body of the article"),
    ],
)
def test_whole_article_and_nothing_else(html, text):
    whole = f"<html><body><nav>menu</nav>{html}<footer>foot</footer></body></html>"
    assert wrappers.main_text(whole, "") == text


def test_headings_that_all_articles_of_a_host_share_stay(spark):
    page = "<body><div class=top>Our kitchen</div><article><h1>Dish {n}</h1><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2><p>Boil for {n} minutes</p></article></body>"
    rows = [(n, f"https://food.example/{n}", page.format(n=n)) for n in range(5)]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Dish {n} Ingredients {n} eggs Method Boil for {n} minutes" for n in range(5)}


def test_no_pages(spark):
    assert wrappers.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wording_of_the_host_and_ids_of_pages_do_not_reach_the_text(spark):
    page = """<body class="postid-{n}"><div class="top"><p>Welcome to our site</p></div><div id="post-{n}" class="post post-{n} tag-t{n}">
        <p>Read this first</p><h1>Head {n}</h1>{more}<p>Thanks for reading</p></div><div class="low"><p>All rights reserved, page {n}</p></div></body>"""
    rows = [(n, f"https://a.example/{n}", page.format(n=n, more=f"<p>Body of {n}</p>" * (1 + n % 3))) for n in range(8)]
    rows += [(n, f"https://b.example/{n}", page.format(n=1, more="<p>copy</p>")) for n in range(8, 12)]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[n] == f"Read this first Head {n}" + f" Body of {n}" * (1 + n % 3) + " Thanks for reading" for n in range(8))
    assert all(got[n] == "Read this first Head 1 copy Thanks for reading" for n in range(8, 12))


def test_alignment_makes_optional_and_repeated_groups():
    one = ["<body>", "#text", "<ul>", "#text", "</ul>", "</body>"]
    two = ["<body>", "<div.ad>", "#text", "</div.ad>", "#text", "<ul>", "#text", "</ul>", "</body>"]
    assert wrappers.aligned(one, two) == ["<body>", "(", "<div.ad>", "#text", "</div.ad>", ")?", *one[1:]]
    items = ["<li.x>", "#text", "</li.x>"]
    assert wrappers.folded(items * 5) == ["(", *items, ")+"]
