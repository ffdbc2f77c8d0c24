"""Vector search against brute force, and page text against the texts that pages were made from."""

from __future__ import annotations

import html
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from outreach.llm import page_text, vector_search
from outreach.llm.components import connected_components


@pytest.mark.parametrize("query_rows", [vector_search.QUERY_ROWS, 4])
def test_search_matches_brute_force(spark, monkeypatch, query_rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (6, 8))
    vectors = [(centres[i % 6] + rng.integers(-30, 30, 8)).tolist() for i in range(700)]
    vectors += [vectors[1]] * 250 + [[0] * 8, vectors[0][:5]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(9_000, None, "x"), (None, vectors[2], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>, pivot string")
    got = vector_search.top_matches(df, "vec_id", F.col("v"), F.col("vec_id") % 50 == 0).collect()
    full = np.array([v + [0] * (8 - len(v)) for v in vectors])
    want = []
    for q in range(0, len(vectors), 50):
        best = sorted((-int(s), i) for i, s in enumerate(full @ full[q]) if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want
    assert vector_search.top_matches(df.limit(0), "vec_id", F.col("v"), F.lit(True)).count() == 0


def test_search_works_on_few_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOT_SAMPLE", 1)
    df = spark.range(3_000).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 3, F.lit(1).cast("long")).alias("v"))
    got = vector_search.top_matches(df, "vec_id", F.col("v"), F.col("vec_id") == 0, k=2).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1, 1), (0, 2, 2, 1)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (300, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 200, 200: 200}


@pytest.mark.parametrize("numbers", [page_text.BROADCAST_NUMBERS, 0])
def test_articles_are_found_with_and_without_template(spark, monkeypatch, numbers):
    monkeypatch.setattr(page_text, "BROADCAST_NUMBERS", numbers)
    # Pages made up for this test: one host marks its article, the other has only plain divisions.
    def body(i):
        return [f"Title {i} & more", f"First  paragraph of text {i} " + "lorem " * 40, "Same line on all pages.", f"Last {i}."]

    def page(i: int, tag: str) -> str:
        blocks = "".join(f"<p>{html.escape(b)}" for b in body(i))
        return (f"<!DOCTYPE html><html><head><title>t{i}</title><script>var a='<p>no</p>';</script></head><body>"
                f"<div class='top-menu'><a href=/>Home</a></div><div id=cookie-notice>We use cookies</div>"
                f"<{tag}>{blocks}</{tag.split()[0]}><div class=comments><p>A reader says {i}</div>"
                f"<footer>&copy; {i}</footer></body></html>")
    rows = [(i, f"https://{h}.example.com/{i}", page(i, tag), "x") for h, tag, ids in
            (("a", "article", range(6)), ("b", "div class=story", range(6, 12))) for i in ids]
    odd = [(50, None, None, None), (51, "", "", None), (52, "nothing", "plain &lt;text&gt; only", None), (53, "https://c.example.com/",
           "<article><p>cut off <b>he", None), rows[0]]
    df = spark.createDataFrame(rows + odd, "page_id long, url string, html string, host string")
    got = page_text.extract_main_text(df, "page_id", "url", "html").collect()
    assert len(got) == len(rows) + len(odd)
    texts = {r["page_id"]: r["text"] for r in got}
    for i in range(12):
        assert texts[i] == "\n\n".join(" ".join(b.split()) for b in body(i))
    assert (texts[50], texts[51], texts[52], texts[53]) == ("", "", "plain <text> only", "cut off he")
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert page_text.extract_main_text(df.limit(0), "page_id", "url", "html").count() == 0


def test_wrappers_named_after_asides_keep_their_article():
    # Pages made up for this test.
    for page in ("<body class='has-sidebar'><p>Text</p><div class=sidebar>Links</div></body>",
                 "<body><div class='content-with-sidebar'><p>Text</p><div class=sidebar>Links</div></div></body>",
                 "<body><form><div class='sidebar-left'><article>Text</article><div class=sidebar>Links</div></div></form></body>",
                 "<article>Text</article><div class=comments><article>A much longer comment</article></div>"):
        assert page_text.main_blocks(page, {}) == ["Text"]


def test_text_in_several_regions_is_kept_whole():
    lead, body = "Lead. " * 25, "Body. " * 75
    assert page_text.main_blocks(f"<body><div class=lead>{lead}</div><div class=story>{body}</div></body>", {}) == [
        lead.strip(), body.strip()]
    assert page_text.main_blocks("<main><div><article>One</article></div><section><article>Two, longer</article></section></main>",
                                 {}) == ["One", "Two, longer"]


def test_names_of_side_matter_must_say_nothing_else():
    # Pages made up for this test.
    for name in ("login-design", "search-tips", "social-history", "share-price"):
        page = f"<article><h1>Title</h1><section class='{name}'><p>Body text</p></section><div class='comment-list'>Me too</div></article>"
        assert page_text.main_blocks(page, {}) == ["Title", "Body text"]


@pytest.mark.parametrize("numbers", [page_text.BROADCAST_NUMBERS, 0])
def test_template_slots_hold_no_main_text(spark, monkeypatch, numbers):
    monkeypatch.setattr(page_text, "BROADCAST_NUMBERS", numbers)

    # Pages made up for this test: nothing but plain divisions with names that say nothing.
    def page(i: int) -> str:
        extra = "<div class=x7>Seen on some pages</div>" if i % 2 else ""
        items = "".join(f"<ul class=x5><li>Point {k} of {i}</ul>" for k in range(i % 4))
        return (f"<html><body><div class=x1><div class=x2>Home</div><div class=x2>All texts</div></div>{extra}"
                f"<div class=x3>Buy now!</div><div class=x4><h1>Text {i}</h1><p>Long story {i}<p>The same license everywhere.{items}</div>"
                f"<div class=x6>{'All rights reserved. ' * 20}</div></body></html>")

    rows = [(i, f"http://h.example.com/{i}", page(i)) for i in range(8)] + [(20 + i, f"http://copies.example.com/{i}", page(1)) for i in range(5)]
    got = {r["page_id"]: r["text"].split("\n\n") for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()}
    for i in range(8):
        assert got[i] == [f"Text {i}", f"Long story {i}", "The same license everywhere.", *[f"Point {k} of {i}" for k in range(i % 4)]]
    # Copies of one page do not show what is template.
    assert all({"Text 1", "Long story 1", "Point 0 of 1"} <= set(got[20 + i]) for i in range(5))


def test_classes_need_one_order_and_one_place():
    one, other = (page_text.read_page(t) for t in ("<div id=a></div><div id=b></div>", "<div id=b></div><div id=a></div>"))
    template = dict.fromkeys(one.key[1:], 1)
    assert page_text.class_places(one, template)[1] != page_text.class_places(other, template)[1]
    uneven = page_text.read_page("<div id=a></div><div id=b></div><div id=b></div><div id=a></div>")
    assert page_text.class_places(uneven, template) == {1: None}


def test_deep_and_broken_pages_take_little_time():
    start = time.perf_counter()
    assert len(page_text.main_blocks("<div>x" * 10_000, {}, frozenset([1]))) == 10_000
    page = page_text.read_page("<div>" * 10_000 + "</section>" * 10_000)
    page_text.class_places(page, dict.fromkeys(page.key, 7))
    assert time.perf_counter() - start < 5
