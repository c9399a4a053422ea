"""Operators on web pages and embeddings, compared with plain calculations."""

import math

import numpy as np
from pyspark.sql import functions as F

from paymatch.llm import neighbours
from paymatch.llm.neighbours import nearest_neighbours
from paymatch.llm.page_text import extract_text, main_text
from paymatch.llm.url_filter import judge_urls

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="page">
<header>Top <a href="/">home</a></header><nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, do you agree with all of them?</div>
<div class="layout"><main><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;text<br>goes   on.<p>Second, with a <a href="/c">link</a>.
<blockquote>Quoted.</blockquote><ul><li>Point</li></ul></main><aside>Side</aside></div>
<section id="comments"><p>Readers say a lot of things down here, more than the article does.</p></section><footer>End</footer>"""


def test_main_text():
    assert main_text(PAGE) == "A & B\nFirst bold text goes on.\nSecond, with a link.\nQuoted.\nPoint"
    assert [main_text(x) for x in (None, "", "<p>", "<nav>menu</nav>")] == [""] * 4
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_article_over_several_sections():
    def section(word, paragraphs, length):
        return "<div>" + f"<p>{word * (length // len(word))}</p>" * paragraphs + "</div>"

    page = ("<body><div>Hello guest</div><h1>Title</h1>" + section("one", 5, 500) + section("two", 5, 500)
            + section("three", 2, 150) + "<div><h2>End</h2><p>Short.</p></div><div>All rights reserved</div></body>")
    lines = main_text(page).split("\n")
    assert [line[:5] for line in lines] == ["Title"] + ["oneon"] * 5 + ["twotw"] * 5 + ["three"] * 2 + ["End", "Short"]
    assert main_text("<body><div></div></body>") == ""


def test_wrappers_and_open_heads_keep_the_article():
    article = "<article><h1>Title</h1><p>Text.</p></article>"
    comments = f"<div id='comments'><article><p>{'Reply. ' * 50}</p></article></div>"
    for start in ("<div class='has-sidebar'>", "<div class='content-sidebar-wrap'>", "<div class='no-comments'><main>", "<form id='page'>"):
        assert main_text(f"<body>{start}{article}{comments}") == "Title\nText."
    assert main_text(f"<body>{article}{comments}") == "Title\nText."
    assert main_text("<div class='page-search'><p>Most of the text.</p></div><div class='share'>Share</div>") == "Most of the text."
    for page in ("<head><title>T</title><body><p>Text.", "<head><title>T</title><p>Text.", "<head><title>T</title>Text."):
        assert main_text(page) == "Text."


def test_every_page_gets_a_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "x"), (3, "", None)], "page_id long, html string, text string")
    rows = extract_text(pages).collect()
    assert sorted((r["page_id"], len(r["main_text"]) > 0) for r in rows) == [(1, True), (1, True), (2, False), (3, False)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"),
                                   ("a.com", "/x/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.com/x/1": ("a.com/x/", "block"), "https://w.a.com/x/?q": ("w.a.com/x/", "allow"),
            "http://v.a.com/X/": ("com/", "allow"), "http://ba.com/x/": ("com/", "allow"), "http://a.com": (None, "allow"),
            "a.com/x/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "ftp://a.org/x/": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    judged = judge_urls(pages, rules)
    assert {r["url"]: (r["rule"], r["verdict"]) for r in judged.collect()} == urls
    assert judge_urls(pages, rules.limit(0), otherwise="block").where("verdict = 'block'").count() == len(urls)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 16)).astype(np.float32)
    points[100:140] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [1.0] * 15 + [math.nan]), (9004, [1.0] * 15 + [None]), (9005, [1.0] * 3), (9100, None)]
    vectors = spark.createDataFrame(rows + bad + rows[:5], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0)).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    exact = points.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 50):
        distance = np.sqrt(np.square(exact - exact[query]).sum(1))
        distance[query] = np.inf
        wanted = np.lexsort([np.arange(3000), distance])[:10]
        assert sorted(found[query]) == list(range(1, 11))
        assert all(score == distance[v] for v, score in found[query].values())
        hits += len({v for v, _ in found[query].values()} & set(wanted.tolist()))
    assert len(found) == 60 and hits >= 0.9 * 600
    assert [found[100][i][0] for i in range(1, 11)] == list(range(101, 111))
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_outliers_and_small_groups_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)  # many lists for few vectors
    rng = np.random.default_rng(3)
    groups = np.repeat(rng.standard_normal((40, 8)) * 30, 5, 0) + rng.standard_normal((200, 8)) * 0.01
    clusters = np.repeat(rng.standard_normal((6, 8)) * 10, 200, 0) + rng.standard_normal((1200, 8))
    points = np.vstack([groups, rng.standard_normal((40, 8)) * 60, clusters])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id < 240 or vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(found) == 240 + 60 and {len(v) for v in found.values()} == {10}
    hits = 0
    for query, near in found.items():
        distance = np.square(points - points[query]).sum(1)
        distance[query] = np.inf
        hits += len(near & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 3000, hits
