"""Main text of web pages: the block reader, the labeller's gradients and its accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from wattline.llm import block_labeller, main_text
from wattline.llm.html_blocks import page_blocks
from wattline.llm.practice_pages import practice_pages


def texts(html):
    return [block.text for block in page_blocks(html)]


@pytest.mark.parametrize(
    "html, want",
    [
        (None, []),
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("<p>a <b>bold</b>\n\t word&nbsp;<p>next<br>line</p>tail", ["a bold word", "next line", "tail"]),
        ("<head><title>t</title></head><script>var a='<p>x</p>';</script><p>y</p>", ["y"]),
        ("<ul><li>one<li>two<ul><li>inner</ul></ul>", ["one", "two", "inner"]),
        ("<div>a</span></div></p><!-- <p>no</p> -->b &lt;i&gt; &am", ["a", "b <i> &am"]),
        ("<table><tr><td>1<td>2<tr><th>3</table>", ["1", "2", "3"]),
    ],
)
def test_blocks(html, want):
    assert texts(html) == want


def test_deep_and_long_pages():
    assert texts("<div>" * 20_000 + "deep" + "</b>" * 20_000) == ["deep"]
    assert texts("<p>" + "word " * 200_000) == [" ".join(["word"] * 200_000)]


def test_gradients_are_slopes_of_the_loss():
    pages = [page_blocks(html)[:6] for html in practice_pages(3)]
    pages[0] = pages[0][:2]
    vectors = [np.stack([block_labeller.block_vector(b) for b in page]).astype(np.float64) for page in pages]
    labels = [np.array([float(b.marked) for b in page]) for page in pages]
    weights = block_labeller.first_weights(np.random.default_rng(2))

    def loss():
        total = 0.0
        for page, chance in zip(labels, block_labeller.main_text_chances(pages, weights)):
            total -= np.log(np.where(page == 1, chance, 1 - chance)).sum()
        return total / sum(map(len, pages))

    slopes = block_labeller.gradients(vectors, labels, weights)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weights[name][place]
        weights[name][place] = before + 0.01
        high = loss()
        weights[name][place] = before - 0.01
        low = loss()
        weights[name][place] = before
        assert (high - low) / 0.02 == pytest.approx(slope[place], rel=0.05, abs=1e-4), name


@pytest.fixture(scope="module")
def weights():
    return main_text.fit_labeller()


def test_accuracy_on_pages_not_trained_on(weights):
    pages = [page_blocks(html) for html in practice_pages(200, first_seed=1_000_000)]
    right = [
        ((chance >= 0.5) == [b.marked for b in page])
        for page, chance in zip(pages, block_labeller.main_text_chances(pages, weights))
    ]
    assert np.concatenate(right).mean() > 0.99
    assert np.mean([page.all() for page in right]) > 0.9


# Made-up pages, written by hand in layouts of real sites.
NEWS = """<!doctype html><html><head><title>Dam opened</title></head><body class="home">
<div id="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<header class="site-header"><a href="/">The Valley Post</a><nav><ul><li><a href="/n">News</a></li></ul></nav></header>
<main><article class="post"><h1>Dam opened after ten years</h1>
<p>The new dam was opened on Monday. It holds &gt; 3&nbsp;million litres.</p>
<div class="ad">Cheap flights to the coast.</div>
<p>Work had begun ten years ago.</p></article></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Road closed again</a></li></ul></aside>
<section id="comments"><h2>Comments</h2><div class="comment"><b>Ann</b><p>I was there, it was a great day.</p></div></section>
<footer><p>© The Valley Post. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = """Dam opened after ten years
The new dam was opened on Monday. It holds > 3 million litres.
Work had begun ten years ago."""


def test_rows(spark, weights):
    rows = [(1, NEWS, "x", "old"), (2, None, "y", "old"), (3, "", None, None), (None, NEWS, "x", "old"), (1, NEWS, "x", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, _url string, text string").repartition(2)
    out = main_text.extract_main_text(pages, weights)
    assert out.columns == ["page_id", "_url", "text"]
    got = sorted((r["page_id"] or 0, r["text"]) for r in out.collect())
    assert got == [(0, NEWS_TEXT), (1, NEWS_TEXT), (1, NEWS_TEXT), (2, ""), (3, "")]
    assert main_text.extract_main_text(pages.limit(0), weights).collect() == []
