"""Block reading, held-out accuracy of the model, and whole pages."""

from __future__ import annotations

import itertools
import random

import pytest

from quantlake.llm import blocks, pages

LONG = "This sentence stands for a paragraph of the article, and it is long enough to look like one."


@pytest.fixture(scope="module")
def field():
    return pages.default_field()


def test_held_out_layouts(field):
    rng = random.Random(99)
    found = [(field.decode(pages.features(b)), labels) for b, labels in (pages.labelled_page(rng) for _ in range(300))]
    right = [a == b for guess, labels in found for a, b in zip(guess, labels, strict=True)]
    assert sum(right) > 0.99 * len(right)


def test_decoding_finds_the_best_labelling(field):
    rng = random.Random(3)
    for _ in range(40):
        shown = pages.features(pages.labelled_page(rng)[0])[:9]
        score = field.scores(shown)

        def value(labels, score=score, shown=shown):
            return sum(s for s, x in zip(score, labels, strict=True) if x) + sum(
                field.steps[pages.BESIDE in shown[n]][a][b] for n, (a, b) in enumerate(itertools.pairwise(labels), 1))

        best = max(map(value, itertools.product([0, 1], repeat=len(shown))))
        assert value([int(x) for x in field.decode(shown)]) == pytest.approx(best)


def test_reading_blocks():
    page = ("<head><title>no</title><script>var a = '<p>';</script></head><!-- <p>no --><p>a &amp;amp; <b>b\n c</b>&nbsp;d"
            "<p>e<br>f<a href='x>y'>link</a><ul><li>one<li>two</ul>tail &lt;<div cla")
    found = blocks.read_blocks(page)
    assert [b.text for b in found] == ["a &amp; b c d", "e flink", "one", "two", "tail <"]
    assert [b.linked for b in found] == [0, 4, 0, 0, 0]
    assert [[t for t, _ in b.around] for b in found] == [["p"], ["p"], ["ul", "li"], ["ul", "li"], []]
    assert blocks.read_blocks(None) == blocks.read_blocks("") == blocks.read_blocks("<div></div>") == []


def test_whole_pages(spark, field):
    html = (f"<body><nav><ul><li><a>Home</a></li></ul></nav><div class='cookie-notice'>{LONG}</div>"
            f"<article><h1>Title</h1><p>{LONG}</p><div class='ad'>{LONG}</div><p>Yes.</p>"
            f"<section class='comments'><p>{LONG}</p></section></article><footer>&copy; us</footer></body>")
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", "<nav>Menu</nav>", "x")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), field)
    want = f"Title\n{LONG}\nYes."
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, want), (1, want), (2, ""), (3, "")]


def test_quotes_inside_plain_attribute_values():
    found = blocks.read_blocks("<p title=it's>one</p><p data-id=ad class = 'x y'>two</p><p title=\"a'b>c\" id=z>three</p><p a='>four")
    assert [b.text for b in found] == ["one", "two", "three", "four"]
    assert [b.around[-1][1] for b in found] == [(), ("x", "y"), ("z",), ()]


def test_pages_of_site_software_that_the_model_has_not_seen():
    """Each written example is read by a model trained without it."""
    wrong, count = [], 0
    for name, page in pages.PAGES.items():
        found, labels = pages.marked_page(page)
        field = pages.default_field({n: p for n, p in pages.PAGES.items() if n != name}, pages=300)
        guess = field.decode(pages.features(found))
        wrong += [(name, b.text) for b, g, w in zip(found, guess, labels, strict=True) if g != w]
        count += len(found)
    assert len(wrong) <= 0.1 * count, wrong


def test_written_examples_come_out_whole(field):
    for name, page in pages.PAGES.items():
        found, labels = pages.marked_page(page)
        assert field.decode(pages.features(found)) == labels, name


def test_pages_that_are_easily_cut(field):
    """An attribute with an apostrophe, a form around the page, an unknown container and comments of an outside service."""
    parts = f"<h1>Title</h1><p title=it's>{LONG}</p><p>{LONG}</p><p>Short end</p>"
    comments = f"<div id='disqus_thread'><p>{LONG}</p><p>{LONG}</p></div>"
    want = f"Title\n{LONG}\n{LONG}\nShort end"
    menu, foot = "<nav><a>Home</a><a>News</a></nav>", "<footer>Imprint</footer>"
    for page in (f"{menu}<article>{parts}</article>{foot}", f"<form id=f>{menu}<main>{parts}</main>{foot}</form>",
                 f"{menu}<div class='c-prose'>{parts}</div>{foot}", f"{menu}<article>{parts}</article>{comments}{foot}"):
        assert pages.main_text(f"<body>{page}</body>", field) == want
