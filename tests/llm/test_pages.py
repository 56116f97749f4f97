"""Page texts and archives on made-up pages."""

import hashlib
import time

from orderlens.llm.html import best_path, extract_pages, main_text
from orderlens.llm.warc import archived_pages

ASIDE = ('<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, a lot of them, really.</div>'
         '<form>Name <input></form><aside>More to read</aside>')


def page(body: str, end: str = "") -> str:
    return (f'<!DOCTYPE html><html><head><title>t</title><script>var p = "</p>";</script></head><body>{ASIDE}'
            f'<div class="post post-17">{body}</div><section id="comments"><p>{"I disagree. " * 40}</p></section>'
            f'<footer>&copy; 2020</footer>{end}')


def test_reads_the_article_alone():
    html = page("<h1>A  &amp;\n B</h1><p>One<b>two</b><br>three<p>four <!-- no --> five<ul><li>six</ul>")
    assert main_text(html, []) == "A & B\nOnetwo three\nfour five\nsix"
    assert best_path(html).endswith("div.post")


def test_left_out_elements_end_without_end_tags():
    menu = '<ul><li class="menu-item">Home<li class="menu-item">About</ul><div class="post">article</div>'
    assert main_text(menu, []) == "article"
    assert main_text('<div><p class="share">Share</div><div>article</div>', []) == "article"
    items = '<div><ul><li class="share">Share<li>one<ul><li>two</ul><li>three</ul></div>'
    assert main_text(items, []) == "one\ntwo\nthree"
    assert main_text('<table><tr><td class="sidebar">More<td>article<tr><td>end</table>', []) == "article\nend"
    for start in ("<body><p>", "<p>", "<b>", ""):
        assert main_text(f"<html><head><meta charset=utf-8><title>t</title>\n{start}article", []) == "article"


def test_classes_of_wrappers_hide_no_article():
    aside = '<div class="sidebar"><div>More to read</div></div><div id="comments"><div>I disagree.</div></div>'
    post = f'<div class="post"><p>{"Words of the article. " * 5}</p></div>'
    text = ("Words of the article. " * 5).strip()
    for name in ("fixed-header", "comments-open", "has-sidebar"):
        for tag in ("body", "main", "article"):
            assert main_text(f'<{tag} class="{name}">{post}{aside}</{tag}>', []) == text
        assert main_text(f'<body><div class="{name}">{post}{aside}</div>', []) == text
        assert main_text(f'<p>Hello</p><div class="{name}"><main>Hi.</main>{aside}</div>', []).endswith("Hi.")
    nested = f'<div class="fixed-header"><div class="layout with-sidebar">{post}{aside}</div></div>'
    assert main_text(nested, []) == text
    assert main_text(f'{post}<article class="comment"><p>{"I disagree. " * 40}</p></article>', []) == text


def test_articles_in_several_containers_are_whole():
    body, more = ("Words of the article. " * 20).strip(), ("More of it. " * 15).strip()
    box = '<div class="box"><p>Buy this now.</p></div>'
    entry = f'<div class="post"><h1>Title</h1><p>Lead</p><div class="entry"><p>{body}</p></div></div>'
    assert main_text(f"<body>{entry}{box}", []) == f"Title\nLead\n{body}"
    for tag in ("section", "div"):
        halves = f'<{tag} class="one"><p>{body}</p></{tag}><{tag} class="two"><p>{more}</p></{tag}>'
        assert main_text(f'<body><div class="post">{halves}</div>{box}', []) == f"{body}\n{more}"
    short = f'<section class="one"><p>{body}</p></section><section class="two"><p>End.</p></section>'
    assert main_text(f"<body><div>{short}</div>{box}", []) == f"{body}\nEnd."
    top = '<div class="top"><h1>Title</h1></div>'
    lead = f'<div class="post">{top}<div class="lead">Lead</div><div class="entry"><p>{body}</p></div></div>'
    assert main_text(f"<body>{lead}{box}", []) == f"Title\nLead\n{body}"
    assert main_text(f'<body>{top}<div class="entry">{body}</div>{box}', []) == f"Title\n{body}"
    deep = f'<article>{top}<div><div class="entry"><p>{body}</p></div></div></article>'
    assert main_text(f"<body>{deep}{box}", []) == f"Title\n{body}"


def test_short_pages_follow_their_host(spark):
    box = f'<div class="box"><p>{"Buy this now. " * 5}</p></div>'
    rows = [(k, "http://a.example/x", page(f"<p>{'Words of the article. ' * 20}</p>", box), "clash") for k in range(5)]
    rows += [(5, "http://a.example/y", page("<p>Hi.</p>", box), None), (6, None, None, None), (7, "odd", "", None),
             (8, "http://b.example/", "plain &lt;text&gt; only", None), (8, "http://b.example/", "<p>cut off <a hre", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r.page_id, r.text) for r in extract_pages(pages).collect())
    assert found[5:] == [(5, "Hi."), (6, ""), (7, ""), (8, "cut off"), (8, "plain <text> only")]
    assert extract_pages(pages.limit(0)).count() == 0


def test_archives_give_back_payloads(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    html = {1: long, 2: None, 3: long, 4: "short", 5: "short", 6: "", 7: long}
    rows = [(k, "http://a.example/p q\r\nX: y" if k % 2 else None, v, "clash") for k, v in html.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert found.keys() == html.keys()
    for k, v in html.items():
        payload = (v or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 7) if k in (1, 3) else ("response", None))


def test_a_page_inside_a_form_keeps_its_article():
    page = ('<body><form id="aspnetForm"><div class="menu"><a href="/">Home</a></div><div class="content"><h1>T</h1><p>One.</p>'
            '<p>Two.</p></div><div class="footer">Imprint</div></form></body>')
    assert main_text(page, []) == "T\nOne.\nTwo."
    page = '<body><div><h1>T</h1><p>One long article.</p><form><div><p>Your name</p><input></div></form></div></body>'
    assert main_text(page, []) == "T\nOne long article."


def test_a_quote_that_never_ends_leaves_no_markup():
    assert main_text('<p>one</p><a title="x>two</a><p>three</p>', []) == "one\ntwo\nthree"


def test_deep_nesting_is_read_whole_and_quickly():
    began = time.process_time()
    text = main_text("".join(f"<div>w{k}" for k in range(20_000)), [])
    assert text.split("\n") == [f"w{k}" for k in range(20_000)]
    assert time.process_time() - began < 10
