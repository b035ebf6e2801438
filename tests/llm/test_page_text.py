"""The pages in these tests are made up."""

import random

from pyspark.sql import functions as F

from metrospark.llm.page_layouts import training_pages
from metrospark.llm.page_nodes import Page, kept_nodes, text_of
from metrospark.llm.page_text import extract_text, features, main_texts, model

PAGE = """<html><head><title>No</title><style>p{}</style><script>if (a<b) "</p>"</script></head><body>
<div class="cookie-banner">We use cookies. <button>OK</button></div><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<article><h1>The  river &amp; the&nbsp;stone</h1><p>One<b>two</b> three,<br>four.
 Five &amp;amp; six.<p>A second paragraph, longer than the first one, with <a href=/x>a link</a> in it.
<div class="share">Share this on <a href=/>Other</a></div><ul><li>first item of the list</li><li>second item of the list</ul></article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I liked this article very much, thank you for it.</p></div></section>
<form class="newsletter"><p>Sign up now</p><input></form><footer>&copy; Someone</footer></body></html>"""
TEXT = """The river & the stone
Onetwo three, four. Five &amp; six.
A second paragraph, longer than the first one, with a link in it.
first item of the list
second item of the list"""


def test_article_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<div>" * 3000 + "x"), (1, "u", PAGE)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = extract_text(frame).collect()
    assert len(got) == len(rows)
    assert all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    assert texts[1] == TEXT
    assert texts[2] == texts[3] == ""
    assert extract_text(frame.limit(0)).collect() == []


def test_hidden_notice_before_the_article():
    notices = ["<div hidden><p>Please wait.</p></div>", "<p hidden>Please wait."]
    pages = [PAGE.replace("<article>", f"{notice}<article>") for notice in notices]
    assert main_texts(pages, model()) == [TEXT, TEXT]


def test_head_without_end():
    page = PAGE.replace("</head><body>", "")
    assert page != PAGE
    assert main_texts([page], model()) == [TEXT]
    for start in ("Some ", "<b>Some</b> ", "<p>Some "):
        parsed = Page(f"<head><title>No</title>\n<noscript><img src=x></noscript><meta name=a>{start}text")
        assert text_of(parsed, [True] * len(parsed.rows)) == "Some text"


def test_unseen_layouts():
    right = 0
    for html in training_pages(200, seed=77):
        page = Page(html, training=True)
        kept = kept_nodes(page, model().log_odds(features(page)))
        assert all(kept[r[0]] for r, k in zip(page.rows[1:], kept[1:]) if k)
        truth = kept.copy()
        truth[:] = [r[-1] for r in page.rows]
        right += text_of(page, kept) == text_of(page, truth)
    assert right >= 190


def test_any_text_is_a_page():
    odd = ["<![foo[x]]>", "<![ x>", "<![CDATA[x]]>", "<!>", "<!x", "</ x>", "<?x", "&#99999999999;", "&#xD800;", "<a b=\"", "<!--", "\0"]
    odd += [f"<div data-article={value}>" for value in ("news-12", "9" * 5000, "-1", '""')]
    assert main_texts([PAGE.replace("<article>", f"{mark}<article>") for mark in odd[:3]], model()) == [TEXT] * 3
    assert main_texts([PAGE.replace("<article>", f"{mark}<article>") for mark in odd[-4:]], model()) == [TEXT] * 4
    rng = random.Random(5)
    parts = [*odd, *"<>/!-[]&;=\"' ", "<p", "<table>", "</td>", "<script>", "</head>", "<title>", "hidden", "word"]
    pages = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(3000)]
    pages += [rng.randbytes(300).decode("latin-1") for _ in range(500)]
    assert len(main_texts(pages + odd, model())) == len(pages + odd)
