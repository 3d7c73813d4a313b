"""Main text extraction: the cut against all labellings, and pages made up for the tests."""

import itertools
import random

from textvec.llm import main_text

MENU = '<ul class="x"><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
BODY = [
    "The first paragraph goes on for a while, as paragraphs do, and it ends here.",
    "A second one follows it with some more words & signs, so that it counts as text.",
    "Short.",
    "The last paragraph closes the article with one more thought on the matter.",
]
PARAGRAPHS = f"<h1>A  title\n here</h1><p>{BODY[0]}<p>{BODY[1].replace('&', '&amp;')}</p><blockquote>{BODY[2]}</blockquote><ul><li>one item<li>two</ul><p>{BODY[3]}</p>"
TEXT = "\n".join(["A title here", *BODY[:3], "one item", "two", BODY[3]])
REST = f"<div id=cookie-notice>We use cookies, as you know, and we have to say it.</div>"
COMMENT = "<div class='comment-list'><p>I think, as a reader, that this article is far too long for me.</p></div>"


def test_cut_is_minimal():
    random.seed(1)
    for _ in range(500):
        n = random.randint(1, 8)
        lean = [random.choice([-1, 1]) * random.randint(1, 6) / 2 for _ in range(n)]
        ties = [(a, b, random.randint(1, 6) / 2) for a in range(n) for b in range(a + 1, n) if random.random() < 0.5]
        cost = lambda side: sum(abs(v) for v, s in zip(lean, side) if (v > 0) != s) + sum(w for a, b, w in ties if side[a] != side[b])
        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.minimum_cut(lean, ties)) == least == cost(main_text.source_side(lean, ties))


def test_marked_page():
    page = f"<title>T</title><header>{MENU}</header>{REST}<article>{PARAGRAPHS}{COMMENT}</article><aside>{BODY[0]}</aside><footer>&copy; us, the makers of this.</footer>"
    assert main_text.main_text(page) == TEXT


def test_page_without_marks():
    page = f"<div>{MENU}</div><div><!-- <p>{BODY[0]} --><script>var t = '</p>{BODY[1]}'</script>{PARAGRAPHS}</div>{COMMENT}<div>{MENU}</div>"
    assert main_text.main_text(page) == TEXT


def test_odd_pages():
    assert [main_text.main_text(t) for t in (None, "", "<", "<p", "<!-- ", "<script>x", "</p></div>", "<a href='x")] == ["", "", *map(main_text.main_text, ("<", "<p")), "", "", "", main_text.main_text("<a href='x")]
    deep = "<div>" * 3000 + f"<p>{BODY[0]}" + "</div>" * 3000
    assert main_text.main_text(deep) == BODY[0]
    assert main_text.main_text("<div>word</b></p>" * 50_000).count("word") in (0, 50_000)
    assert main_text.main_text(f"<article>{'<p>' + BODY[0]} " * 20_000) == "\n".join([BODY[0]] * 20_000)


def test_every_page_gives_a_row(spark):
    page = f"<nav>{MENU}</nav><article>{PARAGRAPHS}</article>"
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "v", "", None), (1, "u", page, "x"), (None, "w", MENU, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2)
    got = main_text.extract_main_text(pages).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", TEXT, len(TEXT)), (2, None, "", 0), (3, "v", "", 0), (1, "u", TEXT, len(TEXT)), (None, "w", "", 0)], key=str)
    assert main_text.extract_main_text(pages.filter("false")).count() == 0
