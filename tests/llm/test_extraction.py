"""Tests for main text extraction from web pages. The inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import queries
from tillwise.llm.block_network import BlockNetwork, Sequences
from tillwise.llm.extraction import extract_main_text, fit_block_labeller
from tillwise.llm.html_blocks import parse_blocks

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE, FIRST, SHORT, LAST, OTHER = (
    generate_text(seed, n_words) for seed, n_words in enumerate([6, 70, 2, 40, 45])
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SHORT}<p>{LAST}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "named": f"""<body class="sidebar-left"><div id="masthead">The Daily</div>
        <div class="cookie-banner"><p>{OTHER}</p></div><div class="page has-sidebar">
        <div class="entryContent">{ARTICLE_HTML}</div><div id="sidebar"><p>{OTHER}</p>{NAV_LINKS_HTML}</div></div>
        <div id="comments"><h3>2 comments</h3><div class="comment"><p>{OTHER}</p></div></div>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><h2>{SHORT}</h2><blockquote>{LAST}</blockquote>
        <form><p>Get our letter</p><button>Send</button></form><p hidden>{OTHER}</p>
        <section class="comments"><article><p>{OTHER}</p></article></section></article>""",
    "nameless": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3">{NAV_LINKS_HTML}</div><div class="x4">&copy; 2021 All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a>Contact</a> | <a>Terms</a></table>",
    "one form": f'<form>{NAV_LINKS_HTML}<div id="main">{ARTICLE_HTML}</div><div id="footer">{OTHER}</div></form>',
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(sample_table):
    return fit_block_labeller(sample_table("pages"))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&nbsp;&copy x", ["<b> &amp; é © x"]),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<div title="1 > 0">a<div>b</div>c</span></div></div>d', ["a", "b", "c", "d"]),
        (
            "<svg><svg></svg><text>x</text></svg><select><option>y</select>1 < 2",
            ["1 < 2"],
        ),
        ("<h1>a</h2>b<![if x]>c<![unknown[ d ]]><hr>e", ["a", "bc", "e"]),
    ],
)
def test_parse_blocks_handles_edge_case_markup(markup, expected):
    assert [block.text for block in parse_blocks(markup)] == expected


def test_blocks_record_dom_path_and_link_density():
    first, second = parse_blocks('<nav id="mainMenu"><ul><li><a>go</a>od</nav><p>text')
    assert (first.path, first.link_share) == (
        {"nav", ".main", ".menu", "ul", "li"},
        0.5,
    )
    assert (second.tag, second.path, second.climb) == ("p", {"p"}, 3)


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![]-='\" x9", "<p", "</p>", "<li>", "<a", "<svg", "</"]
        )
    )
)
def test_parse_blocks_tolerates_malformed_markup(parts):
    assert all(
        block.text == block.text.strip() != "" for block in parse_blocks("".join(parts))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BlockNetwork(5)
    network.weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in network.weights.items()
    }
    batch = Sequences(
        rng.integers(5, size=12), rng.random(12), np.full(6, 2), np.array([2, 0, 4])
    )
    labels = np.array([1, 0, 1, np.nan, 0, 1])

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        logits = network.log_odds(batch)
        network.weights[name] -= delta
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in network.slopes(batch, labels).items():
        epsilon = rng.normal(0, 1e-6, gradient.shape)
        difference = (
            compute_perturbed_loss(name, epsilon)
            - compute_perturbed_loss(name, -epsilon)
        ) / 2
        assert difference == pytest.approx((gradient * epsilon).sum(), rel=1e-4, abs=0)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    (text,) = labeller.main_texts(pa.array([LAYOUTS[layout]]))
    assert text.split("\n\n") == [TITLE, FIRST, SHORT, LAST]


def test_extracts_article_from_every_sample_page(spark, sample, sample_table):
    def extract_article(markup):
        inner_html = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block
        )

    expected = [
        (page_id, url, extract_article(markup))
        for page_id, url, markup in collect_rows(sample_table("pages"))
    ]
    assert collect_multiset(queries.page_texts(spark, sample)) == collect_multiset(
        [(*row, len(row[2])) for row in expected]
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark, labeller):
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        *[(4, "<article><p>🍕 é", "🍕 é")] * 2,
        (5, "<div>" * 20_000 + f"<article><p>{FIRST}", FIRST),
        (None, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, markup) for page_id, markup, _ in cases],
        )
    )
    result_df = extract_main_text(pages_df, labeller).select(
        "page_id", "text", "n_chars", "`a.b`"
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(page_id, text, len(text), "mine") for page_id, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    minimal_labeller = fit_block_labeller(pages_df, composed_pages=20, steps=2)
    assert collect_rows(extract_main_text(pages_df, minimal_labeller)) == []
