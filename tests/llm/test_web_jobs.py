"""URL rules, vector links and page texts against plain Python."""

import time

import numpy as np

from tablekit.llm.main_text import extract_main_text, main_text
from tablekit.llm.url_rules import SITE_RULES, judge_urls
from tablekit.llm.vector_dedup import linked_vectors

URLS = [
    "https://WWW.Example.com/en/a?b#c",
    "http://example.com/en/",
    "http://example.com/en",
    "http://a.b.example.com/en/x/y",
    "http://notexample.com/en/x",
    "ftp://x.net/es/1",
    "http://net/fr/#",
    "http://x.com",
    "http://x.com?q=/en/",
    "http://x.org/a://b.com/en/",
    "://com/",
    "no scheme.com/",
    "http://É.com/É/z",
    "http://shop.org/deal-77/x",
    "",
    None,
    "http://example.com/en/",
]


def judged(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    rules = [*SITE_RULES, ("shop.org", "/deal-7", "block"), ("org", "/", "allow"), (None, "/", "block")]
    urls = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, table).collect()}
    assert got == {i: judged(u, rules[:-1]) for i, u in enumerate(URLS)}
    assert judge_urls(urls, table.limit(0)).where("verdict = 'allow'").count() == len(URLS)
    assert judge_urls(urls.limit(0), table).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in rng.choice([0.02, 0.12, 0.2], 14)]
    near = rng.standard_normal(16)
    vectors += [(near + rng.standard_normal(16) * 0.1).tolist() for _ in range(700)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]], [0.0] * 16, None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, []]
    rows = [(i, v, None if i % 50 == 49 else i % 2 if i < 840 else 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(6)
    got = {r.id: (r.n_links, r.component) for r in linked_vectors(table).collect()}
    usable = [i for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    matrix = np.array([vectors[i] for i in usable])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in usable])
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.array(usable)
    while True:
        lower = np.minimum(component, np.where(linked, component[None, :], 1 << 40).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    want = {i: (0, i) for i, _, _ in rows}
    want |= {i: (int(n), int(c)) for i, n, c in zip(usable, linked.sum(axis=1), component, strict=True)}
    assert got == want
    assert linked.sum() > 100_000
    assert linked_vectors(table.limit(0)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="ad-free">
<header><a href="/">Site name, home.</a></header><nav><ul><li>One</li><li>Two</li></ul></nav>
<div class="cookie-notice">We use cookies, and more. Accept them, please.</div>
<main><div class="post"><h2>A &amp; B</h2><p>First  part, with <b>bold</b>&nbsp;text;<br>next line.
<p>Second one: <a href="#">a link</a>, and 3 &lt; 4.</p><ul><li>item</li></ul><pre>code
 here</pre></div><script>if (a < b) "</p>"</script>
<section id="comments"><p>Nice article, thanks! I like it, really.</p></section></main>
<aside><p>Read more, often, and again.</p></aside><form><p>Your mail, please.</p></form>
<footer>&copy; all rights, reserved.</footer></body></html>"""


def test_article_text():
    want = "A & B\nFirst part, with bold text; next line.\nSecond one: a link, and 3 < 4.\nitem\ncode here"
    assert main_text(PAGE) == want
    plain = PAGE.replace("<main>", "<div>").replace("</main>", "</div>")
    assert main_text(plain) == want


def test_article_directly_in_the_body():
    blocks = [("h1", "Title"), *[("p", f"Part {i}, " + "some more text " * 17 + "ends.") for i in range(5)]]
    blocks[2:2] = [("h2", "First heading")]
    blocks[5:5] = [("h2", "Second heading"), *[("li", f"item {i}") for i in range(4)]]
    page = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks).replace("<li>item 0", "<ul><li>item 0").replace("item 3</li>", "item 3</li></ul>")
    want = "\n".join(text for _, text in blocks)
    assert main_text(f"<html><body><nav>Menu</nav>{page}<footer>Imprint</footer></body></html>") == want
    assert main_text(page) == want


def test_headings_and_sections_named_by_their_titles():
    text = "A sentence, with some words. " * 8
    article = f"""<h2 id="search-engines">Search engines</h2><p>{text}</p><h2 class="section-header" id="search">Search</h2>
<section id="related-work"><h3 id="market-share">Market share</h3><p>{text}</p></section>"""
    want = ["Search engines", text.strip(), "Search", "Market share", text.strip()]
    boxes = '<section class="related"><p>Read this, too.</p></section><div class="share-links"><p>Post it, now.</p></div>'
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><{tag}>{article}{boxes}</{tag}></body>").split("\n") == want


def test_pages_without_text(spark):
    pages = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "just words", "x"), (5, "<b>" * 3000 + "deep", "x"), (6, "<nav>menu</nav>", "x"), (7, "<a title='" * 2000, "x")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert {i: t for i, t in got.items() if i != 7} == {1: "", 2: "", 3: "<p", 4: "just words", 5: "deep", 6: ""}
    assert extract_main_text(table.limit(0)).count() == 0


def test_pages_with_very_many_open_tags():
    for page, want in {
        "<div>" * 100_000 + "deep": "deep",
        "<div>" * 20_000 + "</span>" * 20_000 + "deep": "deep",
        "<i>" * 20_000 + "<p>x</p>" * 20_000: "\n".join("x" * 20_000),
    }.items():
        began = time.monotonic()
        assert main_text(page) == want
        assert time.monotonic() - began < 20


def test_urls_of_very_many_folders_and_labels(spark):
    long = [("http://a.com/b/" + "x/" * 100_000, "a.com/b/"), ("http://" + "w." * 50_000 + "a.com/b/c", "a.com/b/"), ("http://a.com/", None)]
    urls = spark.createDataFrame(long, "url string, want string")
    rules = spark.createDataFrame([("a.com", "/b/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    began = time.monotonic()
    assert [r.rule == r.want for r in judge_urls(urls, rules).collect()] == [True] * 3
    assert time.monotonic() - began < 60
    assert judge_urls(urls, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == 3
