"""Pages, URL rules and vector search. Pages and addresses are made up."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from tablesync.llm import html_text, nearest, url_rules


def test_main_text_of_a_page_with_everything_around_it():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <header>Site name</header><nav><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this site work for you, and for nobody else at all.</p></div>
    <article><header><h1>Cats &amp; dogs</h1></header><p>A <b>bold</b>
       claim,<br>made&nbsp;twice.<p>Short.<div class=ad>Buy now</div><form><input>Your mail</form>
    <p>1 &lt; 2 &copy <!-- no > comment --> end</p><section id="comments"><p>First! I liked this article very much.</p></section></article>
    <aside>See also</aside><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Cats & dogs\nA bold claim, made twice.\nShort.\n1 < 2 © end"


def test_names_of_wrappers_do_not_cost_the_article():
    body = "Rivers carry sand and gravel from the hills down to the sea, and leave most of it on the way. " * 6
    around = '<div class="site-footer">Made by us for you</div><div id="comments"><article><p>Nice one!</article></div>'
    for start in ("<div class='with-sidebar'><article>", "<article><div class='elementor-widget-container'>",
                  "<div class='sidebar'><main>", "<div class='widget'><div>", "<body class='search comments'><div>"):
        assert html_text.main_text(f"{start}<p>{body}</p></div></article></main></div>{around}") == body.strip(), start


def test_side_matter_inside_the_article_goes_however_long_it_is():
    body, comment = "Rivers carry sand down to the sea.", "I liked this very much, and so did everybody I know. " * 9
    for name in ("user-comments", "comments", "commentList", "related-posts", "ad-container", "main-nav", "site-header", "share-buttons",
                 "post-tags", "cookie-notice", "newsletter_signup", "sponsored-content", "replies", "Breadcrumbs", "wp-social-icons"):
        page = f"<html><body class=single><article><h1>Sand</h1><p>{body}</p><div class='{name}'>{f'<p>{comment}</p>' * 8}</div></article>"
        assert html_text.main_text(page) == f"Sand\n{body}", name
        threads = f"<article><h1>Sand</h1><p>{body}</p></article><div id='{name}'>{f'<article><p>{comment}</p></article>' * 8}</div>"
        assert html_text.main_text(threads) == f"Sand\n{body}", name


def test_quotes_in_tags_are_read_as_browsers_do():
    for tag in ("<p class=it's>", "<p title='a > b'>", '<p title="it\'s > that">', "<p it's fine>", "<p a = 'x>y' b=\"c\">", "<p a=b'c d='>'>"):
        assert html_text.main_text(f"<article>{tag}Text 'here'.</p><p>\"More\"</p></article>") == "Text 'here'.\n\"More\"", tag
    assert html_text.main_text("<article><p>Text<a href='") == "Text"


def test_pages_of_several_megabytes_take_seconds():
    cells = "".join(f"<tr><td>{i}<td><a href=/{i}>more</a><td>word number {i}." for i in range(60_000))
    start = time.perf_counter()
    for page in (f"<table>{cells}</table>", "<a " * 1_000_000, "<svg><svg></svg>x" * 200_000, "<b><hr>x" * 200_000,
                 "<div>" * 300_000 + "</i>" * 300_000, "<!x" * 1_000_000, "<p a='" * 500_000):
        html_text.main_text(page)
    assert time.perf_counter() - start < 60


def test_silent_elements_end_where_they_should():
    for page, text in (
            ("One <svg class='icon'/>two", "One two"),
            ("One <svg><svg/><svg><text>x</text></svg>y</svg>two", "One two"),
            ("One <datalist id=a><option>x<option>y</datalist>two", "One two"),
            ("One <select><option>x<option>y</select>two", "One two"),
            ("One <button>two", "One two"),
            ("One <option>x</option>two", "One two"),
            ("So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds", "So a=2 holds"),
            ("So <math><semantics><mi>a</mi><annotation>\\a</annotation></semantics></math> holds", "So a holds")):
        assert html_text.main_text(f"<article><p>{page}</p></article>") == text, page


def test_broken_and_odd_pages(spark):
    assert html_text.main_text("<article><p>Cut off &am") == "Cut off &am"
    assert html_text.main_text("</div></p><article>x<script>never closed") == "x"
    pages = spark.createDataFrame([(None,), ("",), ("<",), ("<article>" + "<div>" * 3000 + "deep",)], "html string")
    assert [r[0] for r in pages.select(html_text.extracted_text()).collect()][:2] == ["", ""]


def test_cut_is_minimal():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 7)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        price = lambda side: (sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s)
                              + sum(w for a, b, w in edges if side[a] != side[b]))
        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert abs(price(html_text.content_cut(costs, edges)) - best) < 1e-6


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "example.org", "/es/a"), ("block", "example.org", "/es/ab/"),
         ("block", "com", "/de/"), ("allow", "a.com", ""), ("block", "Shop.a.com", "/x")]


def _judge(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v == "allow", h.lower() + p, v) for v, h, p in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_longest_rule_wins_as_in_a_plain_scan(spark):
    hosts = ["example.org", "www.Example.ORG", "xexample.org", "org", "a.com", "b.a.com", "shop.a.com", "b.shop.a.com", "com", "", "a..com", "É.com"]
    paths = ["", "/", "/es/", "/es/abc", "/es/ab/c", "/es/a/../b", "/de/1", "/x?y=/de/", "#/de/", "/ES/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "x://", "a://b://c/de/", "http://a.com/\n/de/"]
    pages = spark.createDataFrame([(i // 2, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, row int")
    rules = url_rules.rule_table(pages, RULES)
    found = url_rules.judge(pages, rules, lanes=3)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i // 2, *_judge(u))) for i, u in enumerate(urls))
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert not re.search("Python|Pandas|Arrow", found._jdf.queryExecution().executedPlan().toString())


def test_only_crowded_domains_repeat_their_rules(spark):
    pages = spark.range(3000).selectExpr(
        "id as page_id", "if(id % 3 = 0, concat('http://big.net/', id), concat('http://h', id, '.site', id, '.org/a/', id)) as url")
    many = spark.range(20_000).selectExpr("'block' as verdict", "concat('site', id, '.org') as host", "'/a/1' as path")
    rules = many.unionByName(url_rules.rule_table(pages, [("block", "big.net", "/1"), ("allow", "big.net", "/12")]))
    entries = pages.select(F.explode(url_rules.domains(url_rules.url_parts()[0])).alias("domain"))
    crowded = url_rules._crowded(entries, 3000, 30)
    assert {r["domain"]: r["lanes"] for r in crowded.collect()} == {"net": 10, "net.big": 10, "org": 20}
    assert url_rules._stacks(rules, crowded).count() == 20_000 + 2 * 10
    blocked = {r["page_id"] for r in url_rules.judge(pages, rules, lanes=30).where("verdict = 'block'").collect()}
    assert blocked == {i for i in range(3000) if str(i).startswith("1") and (i % 3 or not str(i).startswith("12"))}


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.integers(-2, 3, (700, 4)) / 8] + [[0.5] * 4] * 200
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.1, None, 0.1, 0.1], "x"), (902, [float("nan")] * 4, "x"), (903, [float("inf")] * 4, "x"),
           (None, [9.0] * 4, "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(3).checkpoint()
    found = sorted(map(tuple, nearest.top_k(table, "vec_id % 50 = 0").collect()))
    whole = np.floor(256 * np.array(vectors))
    expected = []
    for i in range(0, 900, 50):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        expected += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert found == expected
    assert nearest.top_k(table.limit(0), "vec_id % 50 = 0").count() == 0
    few = nearest.top_k(table.where("vec_id in (0, 1, 2)"), "vec_id = 0").collect()
    assert sorted((r["rank"], r["vec_id"]) for r in few)[-1][0] == 2
