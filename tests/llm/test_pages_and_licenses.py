"""License scans, archives and page texts."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from expected_outcomes.llm import html_text, licenses, url_filter, warc
from tests.llm.conftest import lower_ascii


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_license_phrases_and_passages(spark, docs, no_docs):
    mit = licenses.LICENSE_TEXTS[0][1]
    cut = mit.split()
    texts = {
        1: "The MIT-License, an Apache license; GNU General\nPublic License. mit license", 2: None, 3: "license",
        4: "intro words " + mit.upper() + " more words", 5: " ".join(cut[:20] + ["oddly"] + cut[21:]),
        6: " ".join(cut[:12]), 7: "Permission to walk is hereby given to nobody", 8: "mitlicense mit licenses",
        9: "padding " * 200_000 + "released under the mit license", 10: (mit + " ") * 3,
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: r for r in licenses.summary(*licenses.scan(frame)).collect()}
    for i, text in texts.items():
        n, places = phrase_places(text)
        starts = [s for s, _ in places]
        assert tuple(found[i])[1:6] == (n, len(places), min(starts, default=None), max(starts, default=None),
                                        ",".join(sorted({label for _, label in places}))), i
        assert 0 <= found[i]["score"] <= 1
    assert {i: found[i]["labels"] for i in (4, 5, 6, 7, 8, 10)} == {4: "mit", 5: "mit", 6: "", 7: "", 8: "", 10: "mit"}
    assert licenses.summary(*licenses.scan(docs)).count() == docs.count()
    assert licenses.summary(*licenses.scan(no_docs)).count() == 0


def test_short_notices_and_single_passages_name_their_license(spark):
    texts = [(f"Some words. Licensed under CC {short} 4.0.", f"cc-{short.lower()}") for short in licenses.CREATIVE_COMMONS]
    texts += [(f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"cc-{short.lower()}")
              for short, names in licenses.CREATIVE_COMMONS.items() for name in names]
    texts += [(text, label) for label, text in licenses.LICENSE_TEXTS if label in ("mit", "bsd", "isc")]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r["id"]: r["labels"] for r in licenses.summary(*licenses.scan(frame)).collect()}
    assert found == {i: label for i, (_, label) in enumerate(texts)}


def test_archives_read_back_what_was_written(spark, tmp_path):
    """Payloads that hold whole records, line ends and magic bytes are left whole."""
    record = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    payloads = [(1, "<p>a</p>"), (2, "<p>a</p>"), (3, None), (4, ""), (5, record * 3), (6, "WARC/1.1\r\n"), (7, "x" * 3_000_000),
                (8, "\r\n\r\nWARC/1.1\r\nContent-Length: 9999999\r\n\r\n"), (9, "ü🙂\x00"), (10, record * 3), (1, "<p>a</p>"),
                *((i, "many copies") for i in range(20, 80))]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h, "r") for i, h in payloads],
                                  "page_id long, url string, html string, run string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    first = {}
    for i, h in payloads:
        first[h or ""] = min(i, first.get(h or "", i))
    expected = Counter()
    for i, h in payloads:
        data, other = (h or "").encode(), first[h or ""]
        expected[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                 "response" if i == other else "revisit", None if i == other else other] += 1
    for split in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            found = warc.read_records(spark, path).select(
                warc.page_id(F.col("record_id")), "payload_bytes", "digest", "type", warc.page_id(F.col("refers_to"))).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert Counter(map(tuple, found)) == expected


def page(body: str, n: int) -> str:
    return (f"<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<header>Site</header><nav><ul><li><a href='/'>Home {n}</a></li></ul></nav><div class=\"ad\">Buy {n}</div>"
            f"{body}<aside>More</aside><footer>&copy; {n}</footer></body></html>")


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    bodies = {
        1: ("<article><h1>One &amp; only</h1><p>First\n  <b>bold</b>text</p><p>Second<br>line</p></article>",
            "One & only\n\nFirst boldtext\n\nSecond line"),
        2: ("<article><header><h1>Two</h1></header><p>Text &#8364;</p><ul><li>a</li><li>b</li></ul></article>",
            "Two\n\nText €\n\na\n\nb"),
        3: ("<article><div class='entry-header'><h1>Three</h1></div><p>1 &lt; 2</p><section class='comments'><p>Nice!</p></section></article>",
            "Three\n\n1 < 2"),
        4: ("<article><p>Four</p><form>Subscribe<input></form><div id=\"newsletter\">Sign up</div></article>"
            "<div class='comment-list'><p>First!</p></div>", "Four"),
        5: ("<article><p>Unclosed<p>Five <!-- hidden --></article>", "Unclosed\n\nFive"),
        6: ("<article></article>", ""),
        7: ("<article>" + "<p>Long text</p>" * 5000 + "</article>", "\n\n".join(["Long text"] * 5000)),
    }
    rows = [(i, f"http://h{i % 2}.com/{i}", page(b, i), "h", "w") for i, (b, _) in bodies.items()]
    rows += [(8, None, None, "h", "w"), (9, "http://h1.com/9", "", "h", "w"), (10, "http://h1.com/x", "<<<>&&", "h", "w"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    found = html_text.main_text(pages, url_filter.host_of(F.col("url"))).collect()
    assert len(found) == len(rows)
    texts = {r["id"]: r["text"] for r in found}
    assert {i: texts[i] for i in bodies} == {i: t for i, (_, t) in bodies.items()}
    assert texts[8] == texts[9] == ""
    assert html_text.main_text(pages.limit(0), F.lit("h")).count() == 0


def test_wrappers_mark_slots_and_optional_groups():
    pages = [page(f"<article><h1>Title {n}</h1><p>Same</p>{'<p>x</p>' * n}</article>", n) for n in (1, 2, 3)]
    pages.append(page("<article><h1>Title 4</h1><p>Same</p><table><tr><td>cell</td></tr></table></article>", 4))
    wrapper = html_text.infer(pages)
    assert any(w["optional"] for w in wrapper) and any(w["slot"] for w in wrapper)
    assert any(isinstance(w["key"], tuple) and w["key"][0] == "+" for w in wrapper)


def test_pages_that_name_their_article_count_in_the_wrapper(spark):
    pages = spark.createDataFrame([(page(f"<article><h1>Title {n}</h1><p>Text {n}</p></article>", n),) for n in range(4)], "html string")
    (host, wrapper), = html_text.wrappers(pages, F.lit("h")).collect()
    assert host == "h" and "<article" in wrapper


def test_main_text_of_a_host_with_mixed_layouts(spark):
    """Pages with and without an <article>; what plain blocks repeat on every page is template."""
    def laid_out(n: int) -> tuple[str, str]:
        text = "\n\n".join([f"Title {n}", *(f"Paragraph {i} of {n}" for i in range(1 + n % 3))])
        blocks = "".join(f"<p>{b}</p>" for b in text.split("\n\n"))
        body = f"<article>{blocks}</article>" if n % 4 == 0 else f"<div>{blocks}<p>Read us daily</p></div>"
        return f"<html><body><div>The Daily Page</div>{body}<div>All rights reserved</div></body></html>", text

    made = {n: laid_out(n) for n in range(60)}
    pages = spark.createDataFrame([(n, f"http://mixed.com/{n}", h) for n, (h, _) in made.items()],
                                  "page_id long, url string, html string").repartition(4)
    found = {r["id"]: r["text"] for r in html_text.main_text(pages, url_filter.host_of(F.col("url"))).collect()}
    assert found == {n: text for n, (_, text) in made.items()}


def test_copies_are_not_template():
    plain = "<html><body><div><h1>Title</h1><p>Text</p></div></body></html>"
    places = html_text.infer([plain] * 20)
    assert not any(p["template"] for p in places)


def test_alignment_is_longest_also_when_cut_into_parts(monkeypatch):
    one, other = list("abcabbaxyzzyabcab") * 3, list("cbabacyxzabzcb") * 4
    whole = html_text.align(one, other)
    monkeypatch.setattr(html_text, "CELLS", 8)
    parts = html_text.align(one, other)
    for pairs in (whole, parts):
        assert [i for i, _ in pairs if i is not None] == list(range(len(one)))
        assert [j for _, j in pairs if j is not None] == list(range(len(other)))
        assert all(one[i] == other[j] for i, j in pairs if None not in (i, j))
    assert sum(None not in p for p in whole) == sum(None not in p for p in parts)


def test_layout_classes_around_an_article_do_not_drop_it():
    article = "<article class='post share-enabled'><p>Text</p>{}</article>"
    for around in ("<div class=\"content has-sidebar\">{}</div>", "<div class='sidebar'>{}</div>", "<form id=comments>{}</form>",
                   "<main><div class='social menu'>{}</div></main>", "<div class='no-comments'>{}</div>"):
        assert html_text.extract(around.format(article.format("")), None) == "Text", around
    for within in ("<div class='box ad'>Buy</div>", "<section id='comments'><article><p>Nice!</p></article></section>", "<nav>Next</nav>"):
        assert html_text.extract(article.format(within), None) == "Text", within
    assert html_text.extract("<div class='has-sidebar'><p>Text</p><div class='sidebar'>More</div></div>", None) == "Text"


def test_elements_end_where_html_ends_them():
    cases = {
        '<article><p class="notice">Cookies!<p>Real text<p>More</article>': "Real text\n\nMore",
        '<article><ul><li class="ad">Buy<li>One<li>Two</ul></article>': "One\n\nTwo",
        '<article><table><tr><td class="ad">Buy<td>Cell<tr><td>Next</table></article>': "Cell\n\nNext",
        '<article><p>a <span class="ad">Buy <b>now</b></span> b</p><p>c</p></article>': "a b\n\nc",
        '<article><p><span class="ad">Buy</p><p>c</p></article>': "c",
        "<article><p>x &amp<b>;</b></article>": "x &;",
        "<article>Text</div></span></p></article>": "Text",
    }
    assert {p: html_text.extract(p, None) for p in cases} == cases


def test_headings_that_articles_share_stay(spark):
    """However many pages a host has."""
    for tag in ("article", "div"):
        made = {n: f"T {n}\n\nIngredients\n\nItem {n}\n\nMethod\n\nDo {n} and so on for a while" for n in range(40)}
        rows = [(n, f"http://recipes{n % 2 if n < 9 else 2}.com/{n}",
                 f"<body><nav>Home</nav><{tag}>" + "".join(f"<p>{b}" for b in t.split("\n\n")) + f"</{tag}></body>") for n, t in made.items()]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
        found = {r["id"]: r["text"] for r in html_text.main_text(pages, url_filter.host_of(F.col("url"))).collect()}
        if tag == "article":
            assert found == made
        else:
            # Without a named article, what all pages repeat can't be told from their template.
            assert all({f"T {n}", f"Item {n}"} <= set(t.split("\n\n")) for n, t in found.items())


def test_articles_are_found_without_their_tag(spark, data_root):
    """The same texts come out if the pages don't name their article and adverts."""
    named = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    plain = named.withColumn("html", F.replace(F.regexp_replace("html", "(</?)article>", "$1div>"), F.lit(' class="ad"'), F.lit("")))
    host = url_filter.host_of(F.col("url"))
    one, other = (html_text.main_text(t, host).select("id", F.col("text").alias(n)) for t, n in ((named, "named"), (plain.repartition(7), "plain")))
    share = one.join(other, "id").agg(F.avg((F.col("named") == F.col("plain")).cast("int"))).first()[0]
    assert share >= 0.95


def test_many_open_elements_take_no_longer_than_their_number():
    import time

    begun = time.monotonic()
    assert html_text.extract("<article>" + "<p>x" * 100_000, None).count("x") == 100_000
    assert html_text.extract("<div>x</b></q></nav>" * 100_000, None).count("x") == 100_000
    assert time.monotonic() - begun < 30
