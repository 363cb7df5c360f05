"""Test main text extraction from HTML. All pages, notices and comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tillroll.llm.extraction.main_text import extract_page, main_text

LONG_PARAGRAPH = " ".join(
    ["The ferry leaves at dawn and is back in the harbour by noon."] * 4
)
OTHER_PARAGRAPH = " ".join(["It was built in a yard that has been shut for years."] * 5)
MEDIUM_PARAGRAPH = (
    "Tickets are sold on board, and the crew is glad to help with all bicycles."
)
KEYWORDS = (
    "ferry harbour tickets timetable islands weather parking bicycles luggage prices"
)
MENU = "<ul><li><a href=/>Home</a><li><a href='/a>b'>About us</a></ul>"


def test_short_blocks_without_hints_are_classified_by_neighbours():
    blocks = [
        "Welcome!",
        MENU,
        "<h2>Ferries</h2>",
        LONG_PARAGRAPH,
        "Short.",
        OTHER_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        MENU,
        "Top",
    ]
    blocks += [KEYWORDS, MEDIUM_PARAGRAPH, MENU, "© Harbour"]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert (
        extract_page(page)
        == f"Ferries {LONG_PARAGRAPH} Short. {OTHER_PARAGRAPH} {MEDIUM_PARAGRAPH}"
    )


def test_keeps_lead_paragraph_between_title_and_ad():
    page = f"<h1>Ferries</h1><div>{MEDIUM_PARAGRAPH}</div><div class=ad>Buy</div><div>{LONG_PARAGRAPH}</div>"
    assert extract_page(page) == f"Ferries {MEDIUM_PARAGRAPH} {LONG_PARAGRAPH}"


def test_keeps_short_leading_and_trailing_sibling_paragraphs():
    page = f"{MENU}<div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><div><p>Printed today</div>"
    assert extract_page(page) == f"First. {LONG_PARAGRAPH} Last."


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</header>",
        "<FOOTER>{}</FOOTER>",
        "<aside><div>{}</div></aside>",
        "<form><p>{}<input name=q><button>Send</button></form>",
        "<div class='box ad-slot'>{}</div>",
        "<div id=cookieNotice>{}</div>",
        '<section id="comments"><article><p>{}</p></article></section>',
        "<div role=complementary>{}</div>",
        '<div style="display: none">{}</div>',
        "<p hidden>{}</p>",
        '<script>var end = "</p>"; {}</script>',
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "main", "div class=post-body", "div"])
def test_removes_boilerplate_around_and_within_article(container, furniture):
    boilerplate = furniture.format(OTHER_PARAGRAPH)
    tag = container.split()[0]
    article = f"<{container}><h1>Ferries</h1><p>{LONG_PARAGRAPH}</p>{boilerplate}<p>{LONG_PARAGRAPH}</p></{tag}>"
    page = f"<html><head><title>Site</title></head><body class=has-sidebar>{boilerplate}{article}{boilerplate}"
    assert extract_page(page) == f"Ferries {LONG_PARAGRAPH} {LONG_PARAGRAPH}"


def test_keeps_article_title_and_atypical_paragraphs_but_drops_link_lists_and_comments():
    header = (
        "<header><h1><a href=/x>Ferries</a></h1><span>by a reporter</span></header>"
    )
    body = f"<p>{KEYWORDS}<div class=ad>Buy</div><p>Yes.<div class=ad>Buy</div>{MENU}More{MENU}"
    page = f"<form><article>{header}{body}<article>{OTHER_PARAGRAPH}</article></article><div>{LONG_PARAGRAPH}</div>"
    assert extract_page(page) == f"Ferries {KEYWORDS} Yes."


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_full_page_wrapper_is_not_boilerplate(wrapper):
    article = f"<div id=nav-push><div><h1>Ferries</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div></div>"
    page = f"<{wrapper}>{MENU}{article}<div class=sidebar>{OTHER_PARAGRAPH}</div>"
    assert extract_page(page) == f"Ferries {LONG_PARAGRAPH} {LONG_PARAGRAPH}"


@pytest.mark.parametrize("cell", ["div", "td"])
def test_selects_smallest_element_with_title_and_most_text_as_article(cell):
    article = f"<h1>Ferries</h1><div>Short.</div><div>{KEYWORDS}</div>{LONG_PARAGRAPH}<ul><li>one<li>two</ul>"
    cells = "".join(
        f"<{cell}>{content}</{cell}>"
        for content in (MENU, MEDIUM_PARAGRAPH, article, MEDIUM_PARAGRAPH)
    )
    assert (
        extract_page(f"<div id=main>{cells}")
        == f"Ferries Short. {KEYWORDS} {LONG_PARAGRAPH} one two"
    )


def test_detects_comments_by_heading_and_keeps_link_heavy_paragraphs():
    article = f"<h1>Ferries</h1><p><a href=/>The ferry</a> left.<h2>Comments</h2><p>{LONG_PARAGRAPH}"
    comments = f"<h3>2 Comments</h3><div><p>{OTHER_PARAGRAPH}</div><div><p>{OTHER_PARAGRAPH}</div>"
    page = f"{MENU}<div>{article}</div><div>{comments}</div>"
    assert extract_page(page) == f"Ferries The ferry left. Comments {LONG_PARAGRAPH}"


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_page(
            f"<header><h1>Site</h1></header><article></article><footer>{LONG_PARAGRAPH}"
        )
        == ""
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    body = "<b>A&amp;B &lt;i&gt; caf&eacute; &#x41;&#66;\n\t<i>in</i>line<br>next<p>1 < 2 &amp;lt;"
    assert (
        extract_page(f"<article>{body}</article>")
        == "A&B <i> café AB inline next 1 < 2 &lt;"
    )


@pytest.mark.parametrize(
    "broken",
    [
        "<a ",
        "<div>",
        "</div>",
        '<a b="',
        "<!--",
        "<![x[",
        "<script",
        "<p><b>",
        "&#9",
        "9",
    ],
)
def test_parses_long_malformed_markup_without_hanging(broken):
    assert extract_page(f"<p>{LONG_PARAGRAPH}</p>&#{broken * 100_000}").startswith(
        LONG_PARAGRAPH
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<|</|>|article|main|p|a|nav|h1|form| class=ad| |x|'".split("|")
        )
    )
)
def test_arbitrary_markup_does_not_raise(parts):
    text = extract_page("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_cases_duplicate_pages_and_empty_input(spark):
    pages = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-1]
    actual = collect_by_id(
        documents(spark, pages).withColumn("text", main_text("text"))
    )
    expected = [
        " ".join((page or "").replace("<s> </s>", "").split()) for page in pages
    ]
    assert [actual[n].text for n in sorted(actual)] == expected
    assert documents(spark, []).select(main_text("text")).collect() == []
