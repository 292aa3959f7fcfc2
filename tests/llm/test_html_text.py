import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockrisk.llm import queries
from stockrisk.llm.html_text import extract_main_text, gaussian_smooth, main_text
from stockrisk.sources.layers import read_table
from tests.llm.corpus import to_multiset, generate_text

# All pages, notices and reader comments below are synthetic test data.
BLOCKS = [
    "Short.",
    generate_text(1, 70),
    generate_text(2, 45),
    "Yes.",
    generate_text(3, 90),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>\n" for block in BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(20 + n, 25)}</p></div>" for n in range(12)
)
NOTICE = generate_text(40, 30)
SMALL_PRINT = generate_text(41, 15)
FRAGMENTS = (
    "<p> </p> <div> </div> <a href> <li> <td> <tr> <h1> <svg> <![ </ x &".split()
)
FRAGMENTS += "<main> </main> <article> </article> <form> <nav> </nav> <header> </h1> <h2> Comments".split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOTICE}</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1><p>by someone</p></header>{PARAGRAPHS}
        <section id="comments">{COMMENTS}</section></article></main>
        <aside><p>{generate_text(42, 400)}</p></aside><footer>{SMALL_PRINT}</footer>""",
    "telling classes": f"""<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div class="ad-slot">{NOTICE}</div>{PARAGRAPHS}
        <form><label>Mail</label><input name=mail><button>Send</button></form></div>
        <div class="sidebar"><p>{generate_text(42, 400)}</p></div></div>""",
    "no hints": f"""<div class="a">{NOTICE}</div><div class="b">{MENU}</div>
        <div class="c"><h1>Title</h1>{PARAGRAPHS}{MENU}</div>
        <div class="d">{COMMENTS}</div><div class="e">{SMALL_PRINT}</div>""",
    "all in the body": f"""<div>{MENU}</div><div class="a">{SMALL_PRINT}</div><h1>Title</h1>{PARAGRAPHS}
        <div>{COMMENTS}</div><div class="e">{SMALL_PRINT}</div>""",
    "comments as articles": f"""<article><h1>Title</h1><div class="lead"><p>{BLOCKS[0]}</p></div>
        <div class="text">{"<p>".join(["", *BLOCKS[1:]])}</div>
        <article><p>{NOTICE}</p></article></article>""",
    "layout table": f"""<table><tr><td>{MENU}<td><h2>Title</h2>{"<br><br>".join(BLOCKS)}
        <tr><td colspan=2>{SMALL_PRINT}</table>""",
    "a form around everything": f"""<form>{MENU}<div><h1>Title</h1>
        {"".join(f"<div>{block}</div>" for block in BLOCKS)}</div>
        <div id="footer">{SMALL_PRINT}</div></form>""",
    "in parts": f"""{MENU}<div><h1>Title</h1><div class="part">{"<p>".join(["", *BLOCKS[:3]])}</div>
        <div class="x">{SMALL_PRINT}</div><div class="part">{"<p>".join(["", *BLOCKS[3:]])}</div></div>""",
    "a headline with an anchor": f"""<article><h1 id="search-and-share">Title</h1>{PARAGRAPHS}</article>""",
    "a layout class around everything": f"""<div class="layout-sidebar-left"><div class="post"><h2>Title</h2>
        {PARAGRAPHS}</div><div class="sidebar">{MENU}</div></div><div>{SMALL_PRINT}</div>""",
    "more comments than article": f"""<div class="content-sidebar-wrap"><article><h1>Title</h1>{PARAGRAPHS}
        </article></div><div id="comments">{COMMENTS * 5}</div>""",
    "classes that tell a state": f"""<article class="comments-open"><h2>Title</h2>
        <div class="text share-enabled">{PARAGRAPHS}</div></article>""",
    "a headline in its own box": f"""{MENU}<div><div class="t"><h1>Title</h1></div>
        <div class="ad">{NOTICE}</div><div class="b">{PARAGRAPHS}</div></div><div>{SMALL_PRINT}</div>""",
    "a headline above the article": f"""<main><header><h1>Title</h1></header>
        <article>{PARAGRAPHS}</article></main><div><p>{generate_text(42, 4_000)}</p></div>""",
    "a site name as the only h1": f"""<div><div><h1>Site</h1></div>{MENU}
        <div class="c"><h2>Title</h2>{PARAGRAPHS}</div></div>""",
    "a box per paragraph": f"""{MENU}<div id="x"><h1>Title</h1>
        {"".join(f"<div><div><p>{block}</p></div></div>" for block in BLOCKS)}</div><div>{NOTICE}</div>""",
    "unlike parts": f"""{MENU}<div><h1>Title</h1><div class="q">{"<p>".join(["", *BLOCKS[:3]])}</div>
        <div class="z">{"<p>".join(["", *BLOCKS[3:]])}</div><div class="d">{COMMENTS}</div></div>""",
    "comments known by their heading": f"""<article><h1>Title</h1>{PARAGRAPHS}
        <section><h2>Comments (12)</h2>{COMMENTS}</section></article>""",
    "boxes of links in the article": f"""<article><h1>Title</h1><div><p><a href="/">{NOTICE}</a></p></div>
        {PARAGRAPHS}<div><h3>More</h3>{MENU}</div></article>""",
    "labels and compound names": f"""<article><h1>Title</h1><div aria-label="Advertisement">{NOTICE}</div>
        <div class="adbox">{NOTICE}</div>{PARAGRAPHS}<ol class="commentlist"><li>{NOTICE}</ol></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == ["Title", *BLOCKS]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;\n\tb&#233;&#x21; <i>c</i>d &lt;p&gt; </p>", "a & bé! cd <p>"),
        (
            '<script>x = "</p>"</script><style>p {}</style><p>a<!-- b --><span hidden>c</span></p>',
            "a",
        ),
        (
            '<article><p>See</p><p><a href="/">this page</a></p></article>',
            "See\nthis page",
        ),
        ("<article><ul><li>one<li>two</ul><pre>a   b</pre></article>", "one\ntwo\na b"),
        ("<p>a<![odd[ b ]]></p></div></body><p>c", "a\nc"),
        pytest.param("<p>a < b</p>" + "<a " * 20_000, "a < b", id="unfinished tags"),
        pytest.param(
            f"<p>a&#{'9' * 5_000};</p>",
            "a\N{REPLACEMENT CHARACTER}",
            id="absurd reference",
        ),
        ("plain text", "plain text"),
        (
            f"<div>{NOTICE}</div><article><p>Hi.</p></article><div>{SMALL_PRINT}</div>",
            "Hi.",
        ),
        (f"<nav>{MENU}</nav><footer>{SMALL_PRINT}</footer>", ""),
        ("", ""),
    ],
)
def test_extracts_text_from_html_snippets(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text(" ".join(fragments))


def test_gaussian_smooth_preserves_constant_and_spreads_impulse():
    np.testing.assert_allclose(gaussian_smooth(np.full(3, 7.0), 2), 7)
    smoothed = gaussian_smooth(np.eye(21)[10], 1)
    assert smoothed[9] / smoothed[10] == pytest.approx(
        np.exp(-0.5)
    ) and smoothed.sum() == pytest.approx(1)


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 3_000 + f"<p>{BLOCKS[1]}" * 3_000
    rows = [
        (1, None, "own"),
        (None, "<p>a", None),
        (None, "<p>a", None),
        (2, long_page, "own"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [(1, ""), (None, "a"), (None, "a"), (2, "\n".join([BLOCKS[1]] * 3_000))]
    assert to_multiset(extract_main_text(pages_df), "*") == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, sample_dir), "*") == to_multiset(
        expected
    )
