"""Tests that the style tree learns each host's boilerplate and that articles are extracted intact."""

import html
import math
import re
import time

import pytest

from riskloom.llm import queries
from riskloom.llm.html_outline import Outline
from riskloom.llm.style_tree import (
    DEFAULT_PRUNING,
    PruningConfig,
    build_style_tree,
    extract_main_text,
    prune_page,
)
from tests.llm.support import (
    LONG_TEXT,
    to_row_multiset,
    make_pages_df,
    generate_text,
    read_table_rows,
)


def make_non_semantic_page(seed):
    """Return an HTML page without semantic markup, along with its expected article text."""
    article_blocks = [
        generate_text(seed, 6),
        generate_text(seed + 100),
        "Shared closing line.",
        generate_text(seed + 200, 4),
    ]
    markup = (
        f"<div class=a>Welcome to our site. {generate_text(1, 150)}</div><div class=b><div>Offer {seed % 2} of the day</div>"
        f"<div class=c><h2>{article_blocks[0]}</h2><p>{article_blocks[1]}<p>{article_blocks[2]}</p><div>Pass it on!</div>"
        f"<ul><li>{article_blocks[3]}</ul></div><div>{generate_text(2, 40)}<div>Visitor {seed}</div></div></div>Small print"
    )
    return markup, "\n".join(article_blocks)


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_entropy_removes_host_boilerplate_without_markup_hints(spark, request, plan):
    request.getfixturevalue(plan)
    rows = [
        (n, f"https://Site.test/{n}", make_non_semantic_page(n)[0]) for n in range(20)
    ]
    rows += [
        (n, f"https://site.test/{n}", make_non_semantic_page(0)[0])
        for n in range(20, 60)
    ]
    other_host_row = (
        60,
        "https://other.test/",
        "<div class=a>Welcome to our site.</div>Small print",
    )
    texts_df = extract_main_text(
        make_pages_df(spark, [*rows, other_host_row]), PruningConfig(trust_markup=False)
    ).select("page_id", "text")
    expected = {n: make_non_semantic_page(n if n < 20 else 0)[1] for n in range(60)}
    assert dict(texts_df.collect()) == expected | {
        60: "Welcome to our site.\nSmall print"
    }


def test_node_importance_matches_hand_computed_values(spark):
    bodies = ["<p>aa</p>", "<p>aa</p>", "<p>bb</p>", "<h2>cc</h2>"]
    rows = [
        (n, "http://a.test/", f"<div>{body}</div>{n}") for n, body in enumerate(bodies)
    ]
    node_id = Outline("a.test", rows[0][2]).branches[1].node
    actual = (
        build_style_tree(make_pages_df(spark, rows)).filter(f"node = {node_id}").first()
    )
    assert actual.presentation == pytest.approx(
        0.1 * -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    )
    assert actual.content == pytest.approx((3 * 0.75 + 1) / 4)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x41;\n\t c<b>d</b> <i>e<p>f<br>g",
            "a &amp; b éA cd e\nf\ng",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><form>f</form><p>text</p><footer>f</footer>",
            "text",
        ),
        (
            '<div id="cookieBanner">c</div><div class="ad-slot">a</div><div class="read">text</div>',
            "text",
        ),
        (
            "teaser<article><header><h1>Title</h1></header>text<div class=comments><p>c</div></article>",
            "Title\ntext",
        ),
        (
            "<form><div class='page sidebar-left'><main><p>text</p></main></div></form>",
            "text",
        ),
        (
            "<p>text<button>Go</button><span hidden>x</span><p style='display: none'>y",
            "text",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><p>See <a href=/y>it</a> now.",
            "See it now.",
        ),
        (
            "<article><table><tr><td>1<td>2<tr><td>3</table></div>4</article><p",
            "1\n2\n3\n4",
        ),
        (
            "<div>Buy now</div><div><div><h1>Title</h1></div><div>Longest text</div></div>Nice!",
            "Title\nLongest text",
        ),
        (
            "<section><h1>Title</h1>Longest text</section><section>More</section>Nice!",
            "Title\nLongest text\nMore",
        ),
        ("<nav>only a menu</nav>", ""),
        ("text<script>never closed", "text"),
    ],
)
def test_extracts_single_page_using_markup_hints(markup, text):
    assert prune_page(Outline("a.test", markup), {}, DEFAULT_PRUNING) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", "<", "<!--", '<a x="', "<script ", "&#1", "1"]
)
def test_parses_pathological_markup_within_time_limit(piece):
    start_time = time.process_time()
    assert prune_page(
        Outline("a.test", "text &#" + piece * 30_000), {}, DEFAULT_PRUNING
    ).startswith("text")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None, None),
        (2, "x", ""),
        *[(3, "http://a.test", "<p>same")] * 2,
        (None, "", f"<p>{LONG_TEXT}"),
    ]
    expected = [
        (1, None, ""),
        (2, "x", ""),
        *[(3, "http://a.test", "same")] * 2,
        (None, "", LONG_TEXT),
    ]
    assert to_row_multiset(
        extract_main_text(make_pages_df(spark, rows))
    ) == to_row_multiset(expected)


def test_html_extraction_query_returns_article_blocks(spark, data):
    def extract_article_text(markup):
        parts = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = [
        (page_id, url, extract_article_text(markup))
        for page_id, url, markup in read_table_rows(
            data, "pages", "page_id", "url", "html"
        )
    ]
    assert to_row_multiset(queries.html_extraction(spark, data)) == to_row_multiset(
        (*row, len(row[2])) for row in expected
    )
