"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import math
import re

import pandas as pd
import pytest

from racketlab.llm.html_text import composite_density, extract_main_text, main_text
from racketlab.llm.reports import page_texts
from tests.llm.support import documents, generate_text, add_conflicting_columns

PARAGRAPHS = [generate_text(seed, 60) for seed in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["The title", *PARAGRAPHS])
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))


def test_composite_density_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert (
        composite_density(10, 1, 10, 1, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_extracts_article_by_density_without_semantic_markup():
    page = f"""<body><div><ul>{LINKS}</ul></div><div>Sign in today</div>
        <div><div><h1>The title</h1><div>{BODY}</div></div><div><b>More</b><ul>{LINKS}</ul>Buy now</div></div>
        <div>&copy; Example <a href="/about">About</a></div></body>"""
    assert main_text(page) == ARTICLE


def test_density_threshold_keeps_second_content_block():
    page = f"<ul>{LINKS}</ul><div><h1>The title</h1>{BODY}</div><div>Sale!</div><div>{BODY}</div><ul>{LINKS}</ul>"
    assert main_text(page) == " ".join([ARTICLE, *PARAGRAPHS])


def test_density_threshold_applies_inside_article_tag():
    nav_blocks = (
        '<div><a href="/">Home</a> /</div>',
        '<div><a href="#top">Top</a> ^</div>',
    )
    content = f"<h1>The title</h1><div>{BODY}</div><p>No.</p><div>{BODY}</div>"
    assert main_text(f"<article>{content.join(nav_blocks)}</article>") == " ".join(
        [ARTICLE, "No.", *PARAGRAPHS]
    )


def test_extracts_sample_articles_without_tag_or_class_hints(data):
    for page in pd.read_parquet(f"{data}/pages.parquet").html:
        page_without_hints = re.sub(
            r' class="[^"]*"',
            "",
            re.sub("<(/?)(article|nav|footer)>", r"<\1div>", page),
        )
        assert main_text(page) in main_text(page_without_hints)


def test_removes_marked_boilerplate_regardless_of_density():
    noise = f"<p>{generate_text(9, 400)}</p>"
    page = f"""<title>Site</title><style>p {{}}</style><script>var end = "</p>";</script>
        <header><h1>Site name</h1></header><div id="cookieNotice">{noise}</div><nav>{LINKS}</nav>
        <article><header><h1>The title</h1><span>by someone</span></header><div>{BODY}<!-- note -->
        <div class="inline-ad">{noise}</div><p hidden>unseen</p><ul>{LINKS}</ul></div>
        <form><label>Mail<input></label></form><section class="comments"><article>{noise}</article></section></article>
        <aside>{noise}</aside><div role="contentinfo">{noise}</div>"""
    assert main_text(page) == ARTICLE


def test_form_or_layout_class_wrapping_page_is_not_boilerplate():
    page = f'<form><div class="with-sidebar"><div><h1>The title</h1>{BODY}</div><aside>Side</aside></div></form>'
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="post tag-social">{}</div>',
        '<article class="post tag-social">{}</article>',
        '<div class="has-sidebar"><div>{}</div><div class="sidebar">NOISE</div></div>',
        '<form><div>{}</div><div class="promo">NOISE</div></form>',
        '<form><div class="sidebar-left"><article>{}</article></div></form><div>A slogan of a few words</div>',
        '<div class="post comments-open">{}</div><div id="comments">NOISE NOISE NOISE</div>',
        '<article class="post comments-open">{}<ol class="comment-list"><li>NOISE NOISE NOISE</ol></article>',
        '<div class="has-header">{}</div>',
    ],
)
def test_boilerplate_hints_do_not_remove_article_or_its_ancestors(layout):
    page = layout.replace("NOISE", f"<p>{generate_text(9, 300)}</p>").format(
        f"<h2>The title</h2>{BODY}"
    )
    assert main_text(f"<nav>{LINKS}</nav>{page}<footer>Imprint</footer>") == ARTICLE


def test_prefers_short_article_tag_over_long_suspected_boilerplate():
    assert (
        main_text(
            f'<article><p>Closed today.</p></article><div class="related">{BODY * 9}</div>'
        )
        == "Closed today."
    )


def test_keeps_low_density_blocks_directly_under_article_tag():
    page = f"<article><h2>The title</h2><p>A lead.</p><div>{BODY}</div><p>The end.</p></article>"
    assert main_text(page) == " ".join(
        ["The title", "A lead.", *PARAGRAPHS, "The end."]
    )


@pytest.mark.parametrize("tag", ["main", "div"])
def test_keeps_short_closing_section(tag):
    closing_text = generate_text(8, 30)
    page = f"<ul>{LINKS * 4}</ul><{tag}><section>{BODY * 3}</section><section><p>{closing_text}</p></section></{tag}>"
    assert main_text(page) == " ".join([*PARAGRAPHS * 3, closing_text])


def test_comment_class_in_code_block_is_not_boilerplate():
    code = '<pre><code>x = 1 <span class="comment"># one</span></code></pre>'
    assert (
        main_text(f"<article><h1>The title</h1>{BODY}{code}</article>")
        == f"{ARTICLE} x = 1 # one"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; un<b>bro</b>ken\n\t x<br>y<p>z",
            "a&b <i> é😀 unbroken x y z",
        ),
        (
            "<article><p><b>open<br><p>next</b> one</p></i></div>tail</article>",
            "open next one tail",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            "a b c d e",
        ),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>x<![bogus[ y ]]>&#" + "9" * 5000 + ";", "x�"),
        ("<script>never closed", ""),
        ("<nav>only a menu</nav>", ""),
        ('<div class="cookie-notice">We use cookies.</div>', ""),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_html(page, expected):
    assert main_text(page) == expected


def test_sample_page_text_matches_article_content(spark, data):
    pages_pdf = pd.read_parquet(f"{data}/pages.parquet").merge(
        page_texts(spark, data).toPandas()
    )
    for page in pages_pdf.itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert page.n_chars == len(page.text)


def test_handles_edge_case_pages_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, BODY * 2000)]
    pages_df = add_conflicting_columns(
        documents(spark, rows, "page_id bigint, html string")
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        "",
        "",
        "a",
        "a",
        " ".join(PARAGRAPHS * 2000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
