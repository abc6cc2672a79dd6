"""Tests for HTML block segmentation, LSTM gradients, and main-text extraction on unseen pages."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, add_conflicting_columns
from tillroll.llm import lstm, queries
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.extraction import extract_main_text, train_block_labeller
from tillroll.llm.html_blocks import Page
from tillroll.llm.tables import read_pages
from tillroll.workspace import create_small_table

# The article, reader comments and sites below are synthetic test data.
TITLE = "The ferry returns to the old harbour"
PARAGRAPHS = (
    "After two winters in the yard, the island ferry tied up at the old harbour again on Monday morning.",
    "Its engines were rebuilt, and the saloon has new benches, which the crew varnished themselves over the spring.",
    "The first crossing of the season leaves at seven, weather permitting, and tickets are sold on board as before.",
)
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
WRAPPED_ARTICLE_HTML = ARTICLE_HTML.replace("<p>", '<div class="k5"><p>').replace(
    "</p>", "</p></div>"
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Front", "Sport", "Weather")
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I took that boat to school for six years and I am very glad to see it back where it belongs.</p>"
COPYRIGHT_HTML = (
    "<p>Island Post, Quay Street 4. No part may be copied without leave.</p>"
)
LAYOUTS = {
    "landmarks": f"<header><h2>Island Post</h2><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>2 replies</h2>{f"<article>{COMMENT_HTML}</article>" * 2}</section></main>'
    f"<aside>{COMMENT_HTML}</aside><form><p>Get our letter every week.</p><input></form><footer>{COPYRIGHT_HTML}</footer>",
    "class names": f'<div class="cookieBanner">This site stores small files on your device.</div><div id="menu">{NAV_LINKS_HTML}'
    f"""</div><div class="post">{ARTICLE_HTML.replace("</p>", '</p><div class="advert">Cheap rope by the yard.</div>', 1)}"""
    f'<div class="comments"><div class="comment">{COMMENT_HTML}</div></div></div><div class="footer">{COPYRIGHT_HTML}</div>',
    "no hints": f'<div class="k1">{NAV_LINKS_HTML}</div><div class="k2">{ARTICLE_HTML}</div><div class="k3">'
    f'{f"<div><div>Ann</div>{COMMENT_HTML}</div>" * 3}</div><div class="k4">{NAV_LINKS_HTML}{COPYRIGHT_HTML}</div>',
    "boxed paragraphs": f'{NAV_LINKS_HTML}<div class="post">{WRAPPED_ARTICLE_HTML}</div><div class="footer">{COPYRIGHT_HTML}</div>',
    "table": f"<table><tr><td colspan=2>Island Post<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{COPYRIGHT_HTML}</table>",
}


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<p> e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        (
            "<P title='1 > 0'>&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;!</P>",
            ["<p> &amp; éA !"],
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><style>p{}</style>a<!-- <p>no -->b',
            ["ab"],
        ),
        (
            "<div>a<div>b</div>c</span></li></div>1 < 2 <img src='x>y'",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<svg/>a<select><option>no</select><title>b<script>no", ["ab"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=[
        "white space",
        "references",
        "not text",
        "ill-formed",
        "unclosed",
        "endless number",
    ],
)
def test_splits_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    paths, words = (
        lstm.Bags(rng.integers(5, size=14), lengths_to_offsets([2, 0, 3, 1, 4, 2, 2]))
        for _ in range(2)
    )
    batch = lstm.Sequences(
        paths, words, rng.normal(size=(7, 3)), lengths_to_offsets([4, 0, 1, 2])
    )
    weights = {
        name: rng.normal(0, 0.3, param.shape)
        for name, param in lstm.init_weights(5, 5, 3, rng).items()
    }
    grad_logits = rng.normal(size=7)
    for name, gradient in (
        lstm.ForwardPass(weights, batch).gradients(grad_logits).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        logits_plus, logits_minus = (
            lstm.ForwardPass(
                weights | {name: weights[name] + sign * step}, batch
            ).logits
            for sign in (1, -1)
        )
        assert grad_logits @ (logits_plus - logits_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        ), name


@pytest.fixture(scope="module")
def labeller(spark, small_data):
    return train_block_labeller(read_pages(spark, small_data))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(labeller, layout):
    assert labeller.extract(pa.array([LAYOUTS[layout]]))[0] == [
        "\n".join((TITLE, *PARAGRAPHS))
    ]


def test_handles_edge_case_pages(shuffling_spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 1_500}</article><footer>{COPYRIGHT_HTML}"
    html_inputs = [
        None,
        "",
        "<html><script>x</script>",
        f"<nav>{NAV_LINKS_HTML}",
        f"{'<div>' * 5_000}<article>{ARTICLE_HTML}",
        long_page,
    ]
    pages = add_conflicting_columns(
        create_small_table(
            shuffling_spark, enumerate(html_inputs * 2), "page_id int, html string"
        ),
        "text",
    )
    article_text = "\n".join((TITLE, *PARAGRAPHS))
    expected = ["", "", "", "", article_text, "\n".join([article_text] * 1_500)] * 2
    actual = collect_sorted_by_id(extract_main_text(pages, labeller), "page_id")
    assert [row.n_chars for row in actual] == list(map(len, expected))
    assert [row.text for row in actual] == expected
    assert (
        extract_main_text(
            pages.limit(0), train_block_labeller(pages.limit(0), composed_pages=20)
        ).collect()
        == []
    )


def test_query_extracts_articles_from_pages_outside_training_sample(spark, large_data):
    def extract_expected_text(html):
        blocks = re.split(
            "<p>|<h1>", html[html.index("<article>") : html.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    rows = (
        queries.page_main_texts(spark, large_data)
        .join(read_pages(spark, large_data), "page_id")
        .collect()
    )
    assert (
        len(rows) == 2_500
        and np.mean([row.text == extract_expected_text(row.html) for row in rows])
        >= 0.999
    )
