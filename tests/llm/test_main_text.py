"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tagtide.llm.jobs import page_texts
from tagtide.llm.main_text import extract_main_text, extract_article_text
from tagtide.llm.tables import PAGES
from tests.compare import rows
from tests.llm.corpus import random_text, table

A, B, C = (f"{random_text(n, 15)}, {random_text(n + 10, 15)}." for n in range(3))
NOISE = f"<p>{random_text(9, 30)}, and so on, and so on.</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 8)}, more</a>' for n in range(20))

CASES = {
    "semantic elements": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Head</h1>"
        f"</header><p>{A}<aside>{NOISE}</aside><p>{B}<footer>{NOISE}</footer></article></main>"
        f"<footer>{NOISE * 9}</footer>",
        ["Head", A, B],
    ),
    "class names": (
        f'<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div><div class=post>'
        f"<p>{A}</p><div class='ad-slot'>{NOISE}</div><p>{B}</p><div class='shadow read'>{C}</div>"
        f'</div><div id="comments"><article>{NOISE * 30}</article></div></div>',
        [A, B, C],
    ),
    "no hints but link density": (
        f"<div><ul>{LINKS}</ul></div><div><h2>Head</h2><p>{A}<p>Short.<p>{B}<ul>{LINKS}</ul></div>"
        "<div>All ours</div>",
        ["Head", A, "Short.", B],
    ),
    "siblings of the best container": (
        f"<div><h1>Head</h1><div><p>{A}<p>{B}<p>{A}</div><div><a href=x>{C}</a></div>"
        f"<section><p>{C}</section><p>End.</div>",
        ["Head", A, B, A, C, "End."],
    ),
    "meaningless class names": (
        f'<div class="k1">{NOISE}</div><div class="k2"><h1>Head</h1><p>{A}<p>{B}</div><div '
        f'class="k3">{NOISE}</div><div class="k2"><p>End.</div><div class="k4">'
        f"{f'<div><b>Someone</b>{NOISE}</div>' * 4}</div>{NOISE}",
        ["Head", A, B, "End."],
    ),
    "mixed and compound names": (
        f'<div class="main-header"><h1>Site</h1></div><div class="post comments-open"><h1>Head</h1>'
        f'<p>{A}<div class="cookiebar">{NOISE}</div></div><div id="usercomments">{NOISE * 9}</div>',
        ["Head", A],
    ),
    "mostly a list": (
        f"<div>Intro<ol><li>{A}<li>{B}<li>{C}</ol></div>",
        ["Intro", A, B, C],
    ),
    "a layout table": (
        f"<table><tr><td colspan=2>Site<tr><td><ul>{LINKS}</ul><td><h1>Head</h1>{A}<br>{B}"
        "<td>Buy this<tr><td>All ours</table>",
        ["Head", A, B],
    ),
    "names that only sound like furniture": (
        f'<article><h2 id="related-work">Related</h2><p>{A}<pre><span class="comment"># x</span>',
        ["Related", A, "# x"],
    ),
    "sections of an article": (
        f"<article><h1>Head</h1><div><section>{f'<p>{A}' * 30}</section></div><section><p>End."
        f"</section></article><div>{NOISE * 3}</div>",
        ["Head", *[A] * 30, "End."],
    ),
    "a form around the page": (
        f"<form><div><h1>Head</h1><p>{A}<p>{B}<button>Send</button></div></form>",
        ["Head", A, B],
    ),
    "forms and hidden parts": (
        f"<article><p>{A}</p><form>{NOISE}<textarea></form></textarea></form><p hidden>x<p "
        f'style="display: none">y<div role="navigation">z</div><p>{B}<svg><path/>w</svg></article>',
        [A, B],
    ),
    "lists, tables and quotes": (
        f"<article><p>{A}<ul><li>one<ul><li>two</ul><li>three</ul><table><tr><td>a<td>b<tr><td>c"
        "</table><blockquote>quoted</blockquote><pre>x\n  y</pre>loose<br>ends</article>",
        [A, "one", "two", "three", "a", "b", "c", "quoted", "x y", "loose", "ends"],
    ),
    "inline markup and references": (
        '<P title="a>b">un<B>bro</B>ken <a href=x>link</a>\n'
        " &amp;amp; &lt;p&gt;&nbsp;&#x1F642; 1 < 2"
        '<script>"</p><p>no"</script><!-- <p>no --> end</span><style>p{}',
        ["unbroken link &amp; <p> 🙂 1 < 2 end"],
    ),
    "furniture alone": (
        f"<title>Title</title><nav>{NOISE}</nav><div><ul>{LINKS}</ul></div>",
        [],
    ),
    "plain text": ("just  text", ["just text"]),
    "deep nesting": ("<div><b>" * 30_000 + A, [A]),
    "endless markup": (f"<p>{A}&#{'0' * 5000}65;" + "<a b='c" * 30_000, [f"{A}A"]),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_article_without_boilerplate(case):
    page, expected_blocks = CASES[case]
    assert extract_article_text(page) == "\n".join(expected_blocks)


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{A}" * 20_000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>🙂"),
        (3, "u", long_page),
    ] * 2
    texts = ["", "", "🙂", "\n".join([A] * 20_000)] * 2
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert (
        list(map(tuple, extract_main_text(table(spark, pages, PAGES.ddl)).collect()))
        == expected
    )
    assert extract_main_text(table(spark, [], PAGES.ddl)).isEmpty()


def test_job_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    ]
    assert rows(page_texts(spark, sample_dir), "page_id", "text") == expected
