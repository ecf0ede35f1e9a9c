"""URL rules, page text and licence notices on made-up pages."""

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.llm import html_text, licenses, url_filter
from tests.llm.rows import ODD_TEXTS, documents, prose

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_verdicts(spark):
    expected = {
        "http://A.Example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com/de?x=/en/": ("example.com", "/de", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net?/es/": ("x.net", "", None, "allow"),
        "http://www.LISTED.org/a/?ref=z#top": ("www.listed.org", "/a/", None, "block"),
        "https://listed.org/a?page=2&utm_source=y": ("listed.org", "/a", None, "block"),
        "https://listed.org/a?page=3": ("listed.org", "/a", None, "allow"),
        "listed.org/a": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(expected)], "page_id long, url string, rule string")
    pages = pages.unionByName(pages)
    listed = spark.createDataFrame([("http://listed.org/a",), ("listed",), (None,), ("https://listed.org/a?page=2",)], "url string")
    got = url_filter.judge_urls(pages, RULES, listed).collect()
    assert sorted(got) == sorted([(i, *v) for i, v in enumerate(expected.values())] * 2, key=lambda r: r[0])
    assert url_filter.judge_urls(pages.filter(F.lit(False)), RULES, listed.filter(F.lit(False))).count() == 0


def test_filter_passes_every_listed_url_and_few_others(spark):
    urls = spark.range(20_000).select(F.concat(F.lit("h/"), "id").alias("canonical"))
    listed, blocks = urls.filter("canonical < 'h/2'"), 600
    bits = url_filter.bloom_filter(listed, blocks)
    hit = F.lit(True)
    for lane in url_filter.LANES:
        hit &= F.col(f"bits{lane}").bitwiseAND(url_filter._bit("canonical", lane)) != 0
    probed = urls.withColumn("block", url_filter._block("canonical", blocks)).join(bits, "block", "left").filter(hit)
    assert probed.join(listed, "canonical").count() == listed.count()
    assert probed.count() < listed.count() * 1.05


def page(*body):
    return f"<html><head><title>t</title></head><body>{''.join(body)}"


def test_article_without_furniture(spark):
    html = page("<header>Top</header><nav>Menu</nav><div class='content with-sidebar'><article><header><h1>Title &amp; more</h1></header>",
                "<p>One <a href='x'>two</a><br>three&nbsp;&copy;\n 4<p>Next<ul><li>a<li>b</ul><div class='ad'>buy</div>",
                "<aside>no</aside><form>mail</form><script>if(a<b){'</p>'}</script>tail<section id='comments'>hi</section></article>",
                "</div><footer>f</footer>")
    rows = [(1, "http://a/1", html), (2, None, None), (3, "http://a/3", ""), (4, "x", "plain &lt;b&gt; text <"),
            (5, "x", "<div>" * 3000 + "deep" + "</div>" * 3000), (5, "x", "<p>" + "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    assert got == [(1, "Title & more\nOne two three © 4\nNext\na\nb\ntail"), (2, ""), (3, ""), (4, "plain <b> text <"),
                   (5, "deep"), (5, ("long " * 50_000).strip())]
    assert html_text.extract_text(pages.filter(F.lit(False))).count() == 0


def test_article_text_survives_odd_markup():
    """Made-up markup faults and class names that only sound like furniture."""
    cases = {"<p>a <a href=\"x\"\">b</a> c</p><p title=it's>d</p><p>it's e</p>": "a b c\nd\nit's e",
             "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be</p>": "Let x=2 be",
             "<noscript>still here</noscript> <object>and here</object>": "still here and here",
             "<div class=related-work>a</div><div id='share-price'>b</div><div class='search-results'>c</div>": "a\nb\nc",
             "<div class='related-posts'>a</div><div class='socialShareButtons'>b</div><p>c</p><!-- <p>d</p> never closed": "c"}
    for html, text in cases.items():
        assert html_text.main_text(html_text.parse(f"<article>{html}")) == text
    begin = time.process_time()
    for html in ("<a " * 200_000, "text" + "<a " * 200_000 + ">", "<p>x" + "<!-" * 100_000):
        html_text.parse(html)
    assert time.process_time() - begin < 3


def test_popular_paragraph_stays_on_pages_without_article(spark):
    rows = [(i, f"http://site/{i}", page(f"<div><p>Text {i}</p>", "<p>A popular line.</p>" * (i < 5), "</div>")) for i in range(100)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Text 0\nA popular line." and got[9] == "Text 9"


def test_boxes_that_a_site_repeats_are_removed(spark):
    box = "<div class='x7'><p>About this site</p></div>"
    rows = [(i, f"http://site/{i}", page(box, f"<div><p>Text {i}</p></div>")) for i in range(8)]
    rows += [(8, "http://other/8", page(box, "<p>Text 8</p>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {**{i: f"Text {i}" for i in range(8)}, 8: "About this site\nText 8"}


def test_notice_in_every_article_is_removed_and_popular_paragraph_stays(spark):
    notice, popular, menu = "<p>We value your privacy.</p>", "<p>A popular line.</p>", "<div><p>Home</p><p>News</p></div>"
    rows = [(i, f"http://site/{i}", page(menu, f"<article><p>Text {i}</p>", popular * (i < 6), f"<table><td>0<td>{i}</table>" * (i % 2),
                                         notice, "</article>")) for i in range(60)]
    rows += [(60, "http://site/", page(menu, "<p>Welcome</p>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[0] == "Text 0\nA popular line." and got[8] == "Text 8" and got[9] == "Text 9\n0\n9" and got[60] == "Welcome"


def test_copies_of_a_page_are_no_template(spark):
    article = "<article><div><p>One story</p></div><section><p>Its end</p></section></article>"
    rows = [(i, f"http://site/a?from={i}", page(f"<nav>{i}</nav>", article)) for i in range(6)]
    rows += [(i, f"http://site/b?from={i}", page(f"<nav>{i}</nav>", "<div><p>No article</p></div>")) for i in range(6, 12)]
    # list pages show the story in full, each with another one
    rows += [(i, f"http://site/list/{i}", page(article, f"<article><p>Story {i}</p></article>")) for i in range(12, 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[0] == "One story\nIts end" and got[6] == "No article" and got[12].endswith("Story 12")


def test_license_notices(spark):
    mit = next(text for name, text in licenses.TEMPLATES if text.startswith("Permission is hereby"))
    changed = mit.replace("Software", "Library", 1).replace("free of charge, ", "")
    texts = [*ODD_TEXTS, prose(1, 80) + "\nReleased under the MIT license!\n" + prose(2, 50), prose(3, 30) + " " + changed,
             "the rights of the license and the work under the sun", "All rights reserved. Licensed under CC BY-NC 4.0."]
    found = licenses.scan_licenses(documents(spark, texts)).collect()
    n = len(ODD_TEXTS)
    assert sorted((r.doc_id, r.license) for r in found) == [(n, "MIT"), (n + 1, "MIT"), (n + 3, "CC-BY-NC-4.0"), (n + 3, "proprietary")]
    assert all(texts[r.doc_id][r.start:r.stop] == r.notice for r in found)
    assert licenses.scan_licenses(documents(spark, ["a"]).filter(F.lit(False))).count() == 0


def test_notices_are_told_from_their_relatives():
    free = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as " \
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons Attribution{} License."
    bsd = next(text for name, text in licenses.TEMPLATES if name == "BSD-3-Clause").replace("copyright holder", "University")
    notices = {work.format(" 4.0 International"): "CC-BY-4.0", work.format("-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
               work.format("-ShareAlike 4.0 International"): "CC-BY-SA-4.0",
               work.format("-Noncommercial-Share Alike 3.0 United States"): "CC-BY-NC-SA-3.0",
               work.format("-NoDerivs 3.0 Unported"): "CC-BY-ND-3.0", "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
               free.format("This library", "Lesser General", "2.1"): "LGPL-2.1-or-later", bsd: "BSD-3-Clause",
               free.format("This program", "Affero General", "3"): "AGPL-3.0-or-later",
               free.format("Example", "General", "2"): "GPL-2.0-or-later"}
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    assert {text: [m[0] for m in matcher.find(f"{prose(1, 30)} {text} {prose(2, 30)}")] for text in notices} \
        == {text: [name] for text, name in notices.items()}


def plain_notices(text, templates, likeness):
    """Every stretch of words is compared with every template; the best ones are taken first."""
    spans = [m.span() for m in licenses.WORD.finditer(text)]
    words, found, taken = [text[a:b].lower() for a, b in spans], [], []
    for name, template in templates:
        other = licenses.WORD.findall(template.lower())
        other = Counter(zip(other, other[1:]))
        for a in range(len(words)):
            for b in range(a + 2, len(words) + 1):
                own = Counter(zip(words[a:b], words[a + 1:b]))
                shared, both = (own & other).total(), own.total() + other.total()
                if 2 * shared / both >= likeness:
                    found.append((both - 3 * shared, -2 * shared / both, a, b, name))
    for _, dice, a, b, name in sorted(found):
        if all(b <= c or d <= a for c, d, *_ in taken):
            taken.append((a, b, name, -dice))
    return [(name, dice, spans[a][0], spans[b - 1][1]) for a, b, name, dice in sorted(taken)]


def test_notices_equal_a_plain_search():
    rng = random.Random(8)
    templates = [(f"L{i}", " ".join(rng.choices("abcde", k=rng.randint(3, 9)))) for i in range(6)]
    matcher, matches = licenses.Matcher(templates, 0.8), 0
    for _ in range(300):
        text = " ".join(rng.choices(["a", "B", "c", "d", "e", "İ", rng.choice(templates)[1]], k=rng.randint(0, 14)))
        got = matcher.find(text)
        assert got == plain_notices(text, templates, 0.8)
        matches += len(got)
    assert matches > 300


def test_notices_keep_their_places_behind_unusual_letters():
    changed = [c for c in map(chr, range(0x110000)) if len(licenses.lowered(c)) != 1]
    text = "İİİİ Released under the MIT license!"
    (name, _, start, stop), = licenses.Matcher(licenses.TEMPLATES, 0.8).find(text)
    assert changed == [] and name == "MIT" and text[start:stop] == "Released under the MIT license"


def test_long_texts_full_of_notices_take_time_in_proportion():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    half = " ".join(next(t for n, t in licenses.TEMPLATES if t.startswith("Permission is hereby")).split()[:25])

    def seconds(text):
        start = time.process_time()
        matcher.find(text)
        return time.process_time() - start

    for line in ("Released under the MIT license. ", half + " and so on. "):
        assert seconds(line * 1200) < 12 * seconds(line * 300) + 0.5
