"""Tests for main text extraction from HTML. All pages and sites here are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from larkspur.llm import queries
from larkspur.llm.batches import lengths_to_offsets
from larkspur.llm.extraction import extract_main_text, find_repeated_runs
from larkspur.llm.html_blocks import HtmlBlockParser, select_article_blocks
from larkspur.plans.bounded import inline_table
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def make_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        inline_table(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain\n text &amp;amp; &#233;&#x1F600; 1 < 2", "plain text &amp; é😀 1 < 2"),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->shown",
            "shown",
        ),
        ("<P>b<b>ol</b>d<br>next", "bold next"),
        (
            "<header>h</header><nav>n</nav><p title='a>b'>one<p>two<aside>s</aside><form>f</form><footer>f",
            "one two",
        ),
        (
            "<p>out<article><header><h1>A</h1></header><p>b<div class='ad-slot'>buy</div><p>c</article>",
            "A b c",
        ),
        (
            "<article><p>body</p><section id='userComments'><article>first!</article></section></article>",
            "body",
        ),
        (
            "<article><p>see <a href=x>it</a><span hidden>no</span> now<button>like</button></article>",
            "see it now",
        ),
        (
            "<form><div class='has-sidebar'><main><p>wrapped</p></main></div></form>",
            "wrapped",
        ),
        (
            "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><div><h1>Title</h1><p>The body</div>",
            "Title The body",
        ),
        (
            "<div class=a><h2>Head</h2><p>a long story</p></div><div class=b><p>stray</p></div>",
            "Head a long story",
        ),
        (
            "<div class='layout-sidebar'><p>side<article><p>wrapped<footer>by me</footer></article></div>",
            "wrapped",
        ),
        (
            "<div><p>Intro</p><ul><li>a long list<li>and goes on</ul></div>",
            "Intro a long list and goes on",
        ),
        (
            "<div class=c1><h1>A</h1><p>short story</div><div class=c2><p>a reader's longer say</div>",
            "A short story",
        ),
        (
            "<main><p>Lead</p><section><p>and a long section</p></section></main>",
            "Lead and a long section",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_from_single_page(page, text):
    blocks = HtmlBlockParser().blocks(page)
    assert (
        " ".join(
            block.text for block in select_article_blocks(blocks, [0] * len(blocks), 1)
        )
        == text
    )


def test_suffix_array_counts_pages_per_repeated_run():
    rng = np.random.default_rng(0)
    pages = [
        rng.integers(3, size=size).astype(np.uint64)
        for size in rng.integers(40, size=30)
    ]
    page_counts = Counter(
        run
        for page in pages
        for run in {tuple(page[i : i + 5]) for i in range(len(page) - 4)}
    )
    tokens = np.concatenate(pages)
    positions, counts = find_repeated_runs(
        tokens, lengths_to_offsets(list(map(len, pages))), np.ones(30, int), 5
    )
    assert {tuple(tokens[i : i + 5]): n for i, n in zip(positions, counts)} == {
        r: n for r, n in page_counts.items() if n > 1
    }


@pytest.mark.parametrize("part_bytes", [1 << 20, 12_000])
def test_removes_template_without_markup_hints_and_keeps_duplicate_articles(
    spark, part_bytes
):
    header = generate_text(-1, 12)
    footer = generate_text(-2, 9)
    shared_paragraph = generate_text(-3, 10)
    rows, expected = [], []
    for i in range(60):
        article = generate_text(100 + (i // 2 if i < 6 else i), 60)
        paragraphs = [
            article,
            shared_paragraph if i % 4 == 0 else generate_text(500 + i, 20),
        ]
        body = "".join(f"<p>{text}</p>" for text in (header, *paragraphs, footer))
        rows.append(
            (
                i,
                f"https://user@Site.example:80/{i}",
                f"<div>{generate_text(900 + i % 5, 8)}</div>{body}",
            )
        )
        expected.append((i, " ".join(paragraphs)))
    rows.append((99, "https://other.example/", f"<p>{header}</p>"))
    actual = extract_main_text(make_pages_df(spark, rows), part_bytes=part_bytes)
    assert_rows(actual.select("page_id", "text"), [*expected, (99, header)])


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000, 150])
def test_template_threshold_is_exact_regardless_of_host_partitioning(spark, part_bytes):
    at_threshold = generate_text(-1, 12)
    below_threshold = generate_text(-2, 12)
    duplicate_article = generate_text(-3, 30)
    lines = (
        [at_threshold] * 6
        + [below_threshold] * 5
        + [generate_text(500 + i, 12) for i in range(37)]
    )
    bodies = [
        f"<p>{generate_text(100 + i, 30)}</p><div>{line}</div>"
        for i, line in enumerate(lines)
    ] + [f"<p>{duplicate_article}"] * 12
    rows = [(i, f"https://site.example/{i}", body) for i, body in enumerate(bodies)]
    actual = extract_main_text(make_pages_df(spark, rows), part_bytes=part_bytes)
    assert_rows(
        actual.select("page_id", "n_template_chars"),
        [(i, len(at_threshold) * (i < 6)) for i in range(60)],
    )


def test_handles_empty_host_partitions_caused_by_oversized_page(spark):
    menu = generate_text(-1, 12)
    articles = [
        generate_text(0, 20_000),
        *(generate_text(100 + i, 40) for i in range(30)),
    ]
    rows = [
        (i, f"https://site.example/{i}", f"<div>{menu}</div><p>{article}")
        for i, article in enumerate(articles)
    ]
    actual = extract_main_text(make_pages_df(spark, rows), part_bytes=5000)
    assert_rows(actual.select("page_id", "text"), list(enumerate(articles)))


def test_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, None, "<p>no url"),
        (None, "%%", "x"),
        *[(4, url, f"<p>{long_text}")] * 9,
    ]
    expected = [
        (1, url, ""),
        (2, url, ""),
        (3, None, "no url"),
        (None, "%%", "x"),
        *[(4, url, long_text)] * 9,
    ]
    assert_rows(
        extract_main_text(make_pages_df(spark, rows)).drop("n_template_chars"), expected
    )


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_page_texts_report_matches_reference_and_reuses_shuffle(spark, small_data):
    expected = []
    for page_id, url, page in read_table_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<.*?>", " ", "".join(re.findall("(?s)<article>.*</article>", page or ""))
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    report = queries.page_texts(spark, small_data)
    actual = report.collect()
    assert_rows([row[:4] for row in actual], expected)
    assert any(
        row.n_template_chars for row in actual
    ) and "ReusedExchange" in get_physical_plan(report)
