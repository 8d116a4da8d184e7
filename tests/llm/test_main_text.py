"""Main text of made-up pages."""

import random

from cabtrace.llm.main_text import blocks, extract_main_text

SCHEMA = "page_id bigint, url string, html string, text int, part string"


def extract(spark, pages, **options):
    rows = [(i, url, html, 0, "x") for i, url, html in pages]
    return {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_structure(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body class="with-menu"><header>Site</header>
    <nav><ul><li>Home</ul></nav><script>var x = "</p>"; y</script><!-- no > --><div id="cookie-notice">Cookies</div>
    <article><header><h1>A &amp; B</h1></header><p>One <b>tw</b>o<br>three&nbsp;&lt;4&gt;<p>Unclosed <img alt="a > b"> end
    <div class="comments">Nice!</div><form>Send</form></article><aside>More</aside><footer>&copy;</footer></body></html>"""
    got = extract(spark, [(1, "https://a.example/x", html), (2, "https://a.example/y", None), (3, None, ""), (4, "odd", "just text")])
    assert got == {1: ("A & B One two three <4> Unclosed end", 36), 2: ("", 0), 3: ("", 0), 4: ("just text", 9)}


def test_text_repeated_on_the_host_goes(spark):
    rng = random.Random(1)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(40)]
    common = "all rights reserved by the owners of this fine site"
    pages = [(i, f"http://u@Host.example:80/{i}", f"<div>{common}</div><div>{t}</div><p>{common}") for i, t in enumerate(own)]
    assert extract(spark, pages) == {i: (t, len(t)) for i, t in enumerate(own)}
    lone = [(99, "http://other.example/", f"<p>{common}</p><p>{common}</p>")]
    assert extract(spark, lone)[99][0] == f"{common} {common}"


def test_text_on_two_pages_of_a_large_host_goes(spark):
    pages = [(i, "http://large.example/", f"<p>{' '.join(f'w{i}x{k}' for k in range(12))}</p>") for i in range(6000)]
    shared = {i: f"shared by two pages only in run number {i % 20}" for i in range(40)}
    marked = [(i, url, html + f"<p>{shared[i]}</p>" if i in shared else html) for i, url, html in pages]
    assert extract(spark, marked) == extract(spark, pages)


def test_copied_articles_stay(spark):
    html = "<article>" + "the same long article on several pages of one host " * 3 + "</article>"
    assert len(set(extract(spark, [(i, "http://a.example/", html) for i in range(5)]).values())) == 1
    assert extract(spark, [(1, "http://a.example/", html)] * 2)[1][1] > 100


def test_repeats_match_plain_search(spark):
    rng = random.Random(6)
    pages = [[rng.choice("abcdef") for _ in range(rng.choice([0, 2, 20, 60]))] for _ in range(12)]
    got = extract(spark, [(i, "http://a.example/", " ".join(p)) for i, p in enumerate(pages)], words=4)
    for i, page in enumerate(pages):
        others = {tuple(p[a : a + 4]) for j, p in enumerate(pages) if j != i for a in range(len(p) - 3)}
        covered = [any(tuple(page[a : a + 4]) in others for a in range(max(0, k - 3), min(k, len(page) - 4) + 1)) for k in range(len(page))]
        assert got[i][0] == " ".join(w for w, c in zip(page, covered) if not c)


def test_long_page_and_no_pages(spark):
    assert len(blocks("<p>word " * 50_000)) == 50_000
    assert extract(spark, []) == {}


def test_names_that_only_resemble_those_of_menus_and_notices(spark):
    inside = """<article class="navy"><p id="related-work">Work</p><div class="notice-period">Notice</div>
    <p>See <a class="share" href="/">this</a> page</p><div class="ad-slot">Buy</div><div id="disqus_thread">Me too</div></article>"""
    around = '<div class="main-content banner-free"><p>All of it</p><ul class="site-menu left"><li>Home</ul></div>'
    got = extract(spark, [(1, "http://a.example/", inside), (2, "http://b.example/", around)])
    assert [got[i][0] for i in (1, 2)] == ["Work Notice See this page", "All of it"]


def test_copies_of_a_whole_page_keep_its_text(spark):
    text = "a page without any article element that stands on this host twice"
    pages = [(i, f"http://a.example/{i}", f"<p>{text}</p>") for i in (1, 2)]
    other = (3, "http://a.example/3", "<p>another page of the same host with other words in it</p>")
    assert {i: t for i, (t, _) in extract(spark, [*pages, other]).items()} == {1: text, 2: text, 3: other[2][3:-4]}


def test_long_page_through_the_whole_job(spark):
    words = " ".join(f"w{i}" for i in range(200_000))
    assert extract(spark, [(1, "http://a.example/", f"<p>{words}</p>")])[1] == (words, len(words))
