"""Test main text extraction on handwritten and sample HTML pages."""

import html
import random
import re

import numpy as np
import pytest

from feedyard.llm.__main__ import main
from feedyard.llm.html_text import find_dense_runs, extract_main_text, extract_page_text
from feedyard.llm.queries import line_block_main_text
from tests.llm.support import with_conflicting_columns
from tests.support import sort_records, read_feed_records, create_df, rows, sample_dir

LONG_PARAGRAPH = "A paragraph that is long enough to make the sum of a window surge on its own, with room to spare."
MENU_HTML = "<ul>" + '<li><a href="/x">Another page of this site</a>' * 30 + "</ul>"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "plain &amp;lt; text &#233;&eacute; &bogus; 1 < 2",
            "plain &lt; text éé &bogus; 1 < 2",
        ),
        ("<P>in<B>line</B>\n\t tags<BR>and<p>blocks", "inline tags and blocks"),
        (
            "<script>x = '</p><p>no'</script><!-- <p>no --><style>p {}</style><p title='a > b'>yes",
            "yes",
        ),
        ("<p>yes<script>never closed <p>no", "yes"),
        ("<p hidden>no<p style='display: none'>no<p>yes</div></span>", "yes"),
        (
            f"<nav>{LONG_PARAGRAPH}</nav><div class=ad>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}",
            "",
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div><article><h1>Hi</h1></article><div>{LONG_PARAGRAPH}</div>",
            "Hi",
        ),
        (
            "<header>no</header><article><header><h1>Title</h1></header>a<div class=top-ad>no</div><div>b",
            "Title a b",
        ),
        (
            f"<article><p><a href=x>linked</a></p>{MENU_HTML}</article><div id=comments><article>{LONG_PARAGRAPH}",
            "linked",
        ),
        (
            f"<body class=sidebar><form><label>no</label><article class=has-comments>yes</article></form>{MENU_HTML}",
            "yes",
        ),
        (
            f"<div>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</div><main><p>yes</p><div class=cookieNotice>no</div></main>",
            "yes",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li class=share>no<li>d</ul><svg/>e",
            "a b c d e",
        ),
    ],
)
def test_strips_markup_and_boilerplate(page, expected):
    assert extract_page_text(page) == expected


def test_finds_main_text_by_density_without_markup_hints():
    article = f"<h1>Title</h1><p>{LONG_PARAGRAPH}<div><p>Caption</div><p>{LONG_PARAGRAPH}<p>Short.<p>End."
    page = f"<div class=a>Site{MENU_HTML}</div><div class=b>{article}</div><div class=c><p>{LONG_PARAGRAPH}</div><div>(c) 2024</div>"
    assert (
        extract_page_text(page)
        == f"Title {LONG_PARAGRAPH} Caption {LONG_PARAGRAPH} Short. End."
    )


def test_runs_in_similar_containers_extend_main_run_only_if_dense():
    page = "".join(
        f"<div>{text}</div>"
        for text in (
            "Home",
            LONG_PARAGRAPH,
            "Between",
            LONG_PARAGRAPH + LONG_PARAGRAPH,
            "Imprint",
        )
    )
    assert (
        extract_page_text(page)
        == f"{LONG_PARAGRAPH} Between {LONG_PARAGRAPH}{LONG_PARAGRAPH}"
    )
    assert extract_page_text(page, surge=150) == LONG_PARAGRAPH + LONG_PARAGRAPH
    assert extract_page_text("<div class=a>one</div><div class=b>two</div>") == "one"


def test_prefers_headline_and_individually_wrapped_paragraphs_over_long_comments():
    article = f"<h1>Fish &amp; chips</h1><div>Short.</div><div>{LONG_PARAGRAPH}</div><div>{LONG_PARAGRAPH}</div><div>End.</div>"
    comments = f"<div class=k><p>{LONG_PARAGRAPH}</p></div>" * 9
    page = f"<title>Fish &amp; chips | Site</title><h1>Site</h1><div class=a>{article}</div><div class=b>{comments}</div>"
    assert (
        extract_page_text(page)
        == f"Fish & chips Short. {LONG_PARAGRAPH} {LONG_PARAGRAPH} End."
    )
    assert (
        extract_page_text(
            f"<article>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</article><article>{LONG_PARAGRAPH}</article>"
        )
        == f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"
    )


def test_thresholds_set_text_boundaries_on_page_without_containers():
    page = f"<p>Home<p>Log in<p>Help<p>Title<p>Byline<p>{LONG_PARAGRAPH}<p>Short.<p>End.{MENU_HTML}<p>Imprint"
    assert extract_page_text(page) == f"Title Byline {LONG_PARAGRAPH} Short. End."
    assert (
        extract_page_text(page, surge=12)
        == f"Home Log in Help Title Byline {LONG_PARAGRAPH} Short. End."
    )
    assert extract_page_text(page, window=1) == LONG_PARAGRAPH
    assert extract_page_text(page, window=1, dive=4) == f"{LONG_PARAGRAPH} Short."


def test_keeps_multiple_dense_runs_within_an_article():
    page = f"<article><p>{LONG_PARAGRAPH}{MENU_HTML}<p>{LONG_PARAGRAPH}{MENU_HTML}<p>Top</article>"
    assert extract_page_text(page) == f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"
    assert (
        extract_page_text(page, window=40) == f"{LONG_PARAGRAPH} {LONG_PARAGRAPH} Top"
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_dense_text_over_teaser_in_semantic_tag(tag):
    assert extract_page_text(
        f"<{tag}><p>Read this next</{tag}><div>{f'<p>{LONG_PARAGRAPH}' * 6}</div>"
    ) == " ".join([LONG_PARAGRAPH] * 6)


def test_container_boundary_ends_run_only_if_density_drops():
    assert (
        extract_page_text(
            f"<div class=a><p>{LONG_PARAGRAPH}<div class=b>A last remark.</div></div>"
        )
        == f"{LONG_PARAGRAPH} A last remark."
    )
    siblings = f"<div class=a>{LONG_PARAGRAPH}</div><div class=b>A last remark.</div>"
    assert extract_page_text(siblings) == LONG_PARAGRAPH
    assert extract_page_text(siblings, window=6) == f"{LONG_PARAGRAPH} A last remark."


@pytest.mark.parametrize("tag", ["div", "span"])
def test_extracts_sample_pages_without_article_element(tag):
    for page in read_feed_records(sample_dir("sf0.01"), "pages"):
        before, article, after = re.split("</?article>", page["html"])
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert extract_page_text(f"{before}<{tag}>{article}</{tag}>{after}") == text
        assert (
            extract_page_text(
                f"{before}<{tag}>Log in{MENU_HTML}{article}{MENU_HTML}Imprint</{tag}>{after}"
            )
            == text
        )


STORY = f"<p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}</p>"
TOLD = f"{LONG_PARAGRAPH} Short. {LONG_PARAGRAPH}"
COMMENTS_HTML = "<p>A reader writes at some length about why the piece above is wrong, and signs with a made-up name.</p>"


@pytest.mark.parametrize("headline", ["", "Title"])
@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{}</article><aside>{}</aside></div>',
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">{}</div></div>',
        '<article class="post comments-open">{}<div id="comments">{}</div></article>',
        "<form><div>{}</div><footer>{}</footer></form>",
        '<div class="box">{}</div><div class="box">{}</div>',
        '<div><div class="box">{}</div><div class="box"><h3>Replies</h3>{}</div></div>',
        "<table><tr><td>{}<td><h3>Replies</h3>{}</table>",
    ],
)
def test_keeps_article_and_drops_comments_regardless_of_wrapper_names(layout, headline):
    page = (
        MENU_HTML
        + layout.format(f"<h1>{headline}</h1>{STORY}", COMMENTS_HTML)
        + "<div>(c) 2024</div>"
    )
    assert extract_page_text(page) == f"{headline} {TOLD}".strip()


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_sections_with_heading_derived_ids_and_trailing_table(tag):
    sections = f'<section id="related-work"><h2>Related work</h2>{STORY}</section>'
    sections += '<h2 id="social-history">Social history</h2>'
    table = (
        "<table>"
        + "".join(f"<tr><td>{n}</td><td>x</td></tr>" for n in range(9))
        + "</table>"
    )
    advert = f"<div class=ad>{COMMENTS_HTML * 5}</div>"
    page = (
        f"{MENU_HTML}<{tag}>{STORY}{sections}{advert}{table}</{tag}><div>(c) 2024</div>"
    )
    assert extract_page_text(
        page
    ) == f"{TOLD} Related work {TOLD} Social history " + " ".join(
        f"{n} x" for n in range(9)
    )


def test_long_text_overrides_boilerplate_class_name():
    def build_page(num_paragraphs):
        return f"<div>{LONG_PARAGRAPH}</div><div class=widget>{f'<p>{LONG_PARAGRAPH * 3}' * num_paragraphs}</div>"

    assert extract_page_text(build_page(2)) == LONG_PARAGRAPH
    assert extract_page_text(build_page(4)) == " ".join([LONG_PARAGRAPH * 3] * 4)


@pytest.mark.parametrize("length", [20, 70, 79, 80, 500])
def test_extraction_is_consistent_for_sparse_and_dense_pages(length):
    assert (
        extract_page_text(f"<p>{'x' * length}<p>More.{MENU_HTML}<p>Closing words.")
        == f"{'x' * length} More."
    )


@pytest.mark.parametrize("name", ["", ' class="box"'])
def test_sliding_window_alone_finds_article_in_sample_pages(name):
    for page in read_feed_records(sample_dir("sf0.01"), "pages"):
        article = re.split("</?article>", page["html"])[1]
        generic_html = re.sub(
            '<(?:article|nav|footer|div class="ad")>', f"<div{name}>", page["html"]
        )
        generic_html = re.sub("</(?:article|nav|footer)>", "</div>", generic_html)
        assert extract_page_text(generic_html) == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert extract_page_text(generic_html, window=9) != extract_page_text(
            generic_html
        )


@pytest.mark.parametrize("window", [1, 3, 5])
def test_dense_runs_match_row_by_row_scan(window):
    rng = random.Random(window)
    for _ in range(200):
        lengths = {
            row: rng.choice([1, 4, 8, 30, 80])
            for row in sorted(rng.sample(range(1, 60), 25))
        }
        expected, start = [], None
        for row in range(60 + window):
            window_sum = sum(
                lengths.get(window_row, 0)
                for window_row in range(row - window + 1, row + 1)
            )
            if start is None and window_sum >= 80:
                start = row - window + 1
            elif start is not None and window_sum <= 8:
                expected.append(
                    [position for position in lengths if start <= position < row]
                )
                start = None
        positions, weights = np.array(list(lengths.items())).T
        assert [
            positions[run].tolist()
            for run in find_dense_runs(positions, weights, window, 80, 8)
        ] == expected


@pytest.mark.parametrize(
    "junk",
    ["<div>", "</p>", "<a ", '<a b="', "<!--", "<", "&#" + "9" * 5000 + "<p hidden>"],
)
def test_parses_deeply_nested_or_malformed_markup_in_one_pass(junk):
    # The markup is intentionally malformed.
    assert extract_page_text(
        f"<p>{LONG_PARAGRAPH}</p>" + junk * (200_000 // len(junk))
    ).startswith(LONG_PARAGRAPH)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        (f"<p>{LONG_PARAGRAPH}" * 20_000, " ".join([LONG_PARAGRAPH] * 20_000)),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "html string, text int", [(page, 1) for page, _ in cases])
    )
    assert extract_main_text(pages_df).columns == pages_df.columns
    assert rows(extract_main_text(pages_df), "html", "text") == sort_records(cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_text_for_each_sample_page(spark):
    expected = []
    for page in read_feed_records(sample_dir("sf0.01"), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(line_block_main_text(spark, sample_dir("sf0.01"))) == sort_records(
        expected
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(["line_block_main_text", sample_dir("sf0.001"), str(tmp_path / "out")])
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(
        line_block_main_text(spark, sample_dir("sf0.001"))
    )
