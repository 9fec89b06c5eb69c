"""Tests for main-text extraction. All pages, hosts and comments are synthetic."""

import html
import random
import time
from html.parser import HTMLParser

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import queries
from wickline.llm.extraction import (
    extract_by_layouts,
    extract_main_text,
    infer_host_layouts,
)
from wickline.llm.page_layout import Page
from wickline.llm.tables import SCHEMAS
from wickline.sources.tables import create_small_df

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)


class ReferenceArticleParser(HTMLParser):
    """Collect the headings and paragraphs of a page's article element with the stdlib parser."""

    def __init__(self, source: str) -> None:
        super().__init__()
        self.blocks, self.inside = [], False
        self.feed(source)

    def handle_starttag(self, tag: str, _: list) -> None:
        self.inside |= tag == "article"
        if self.inside and tag in ("h1", "p"):
            self.blocks.append("")
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self.inside &= tag != "article"

    def handle_data(self, data: str) -> None:
        if self.inside:
            self.blocks[-1] += data


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["pages"]).repartition(3)


def extract_single_page(source: str) -> str:
    page = Page(source)
    return page.text_of(page.best())


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{html.escape(line)}</p>" for line in text.splitlines())


def blocks(text: str) -> str:
    return text.replace("\n", "\n\n")


def make_page_without_hints(page_id: int, comment_words: int) -> str:
    """Build a page with opaque class names, so only host consensus tells article from comments."""
    return (
        f'<body class="page-{page_id}"><div class="k">{MENU}</div><div id="item-{page_id}">'
        f'<div class="q tag-{"abc"[page_id % 3]}">{to_html_paragraphs(prose(page_id, 60))}</div>'
        f'<div class="z">{to_html_paragraphs(prose(-page_id - 1000, comment_words))}</div></div>'
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;c &#x1F600;&copy &nosuch;", "a &amp; b c 😀© &nosuch;"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        ("<p> a\n\t<b>b</b><i>c</i> <p>d<br>e<br> <br>f</p>g", "a bc\n\nd e\n\nf\n\ng"),
        ('<p>a <img alt="x > y"> b < c <!-- <p>no --> d', "a b < c d"),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</Style ><p>a<script>b',
            "a",
        ),
        (
            "<div><ul><li>a<li>b<ol><li>c</ol></ul><dl><dt>d<dd>e</dl>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<article><p>a<table><tr><td>b<td>c<tr><td>d</table></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<div><b><p>a</b> b</p></span></div>", "a b"),
        ('<p>a<span class="ad">x</span><button>y</button>', "a"),
        ('<p>a<p hidden>x<p style="display: none">y', "a"),
        ('<pre>a <span class="comment"># b</span></pre>', "a # b"),
        (
            '<article><h2 id="social-media">a</h2><p><a href="/">b</a></article>',
            "a\n\nb",
        ),
        (
            "<article><header><h1>a</h1><p>by x</header><p>b<footer>y</footer></article>",
            "a\n\nb",
        ),
        (
            '<header><h1>x</h1></header><h1>a</h1><div class="text"><p>b b b b</div>',
            "a\n\nb b b b",
        ),
        (
            '<div class="content-sidebar"><main><p>a a</main><div id="sidebar">x</div></div>',
            "a a",
        ),
        (
            '<form><h1>a</h1><p>b b</p></form><form class="find"><label>x</label></form>',
            "a\n\nb b",
        ),
        (
            '<div class="has-comments"><section><p>a</section><section><p>b b b</div>',
            "a\n\nb b b",
        ),
        (f'<div>{MENU}</div><div class="cookieNotice">x</div><footer>y</footer>', ""),
    ],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_single_page(source) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<site-header>x</site-header><x-story><h1>T</h1>{0}</x-story><app-footer>x</app-footer>",
        "<cookie-banner><p>x</cookie-banner><article><h1>T</h1><amp-ad>x</amp-ad>{0}</article>",
        "<sidebar-layout><div><h1>T</h1>{0}</div><site-sidebar>x</site-sidebar></sidebar-layout>",
        '<article class="section-comment"><h1>T</h1>{0}</article><article class="comment">x',
        '<div class="s"><h2>T</h2>{0}</div><article class="comment">{1}</article>',
        "<article><h1>T</h1>{0}<label>x</label><input></article><form>{1}</form>",
        '<div class="layout-sidebar"><article><h2>T</h2>{0}</article><aside>x</aside></div>',
        '<article><h2>T</h2>{0}</article><div class="related"><article>{1}</article></div>',
        '<div aria-hidden="true"><main><h1>T</h1>{0}<p aria-hidden="true">x</main></div>',
        '<header><nav><a href="/">x</a><main><h1>T</h1>{0}</main>',
    ],
)
def test_finds_article_in_custom_misnamed_and_unclosed_elements(layout):
    source = layout.format(
        to_html_paragraphs(prose(1, 60)), to_html_paragraphs(prose(2, 600))
    )
    assert extract_single_page(source) == f"T\n\n{blocks(prose(1, 60))}"


def test_bare_divs_are_paragraphs_only_under_a_headline():
    first_paragraph = prose(1, 60).replace("\n", " ")
    article = f"<div>{first_paragraph}</div><div>b <share-button>x</share-button></div><div>c</div>"
    assert (
        extract_single_page(f'<div class="s"><h1>T</h1>{article}</div>')
        == f"T\n\n{first_paragraph}\n\nb\n\nc"
    )
    assert extract_single_page(article) == first_paragraph
    assert (
        extract_single_page(
            "<p>a <local-time>b</local-time> <share-link>x</share-link> c"
        )
        == "a b c"
    )


def test_removes_boilerplate_regardless_of_length():
    filler = to_html_paragraphs(prose(1, 900))
    source = (
        f'<header>{filler}</header><nav>{MENU}</nav><div role="dialog">{filler}</div><div class="post">'
        f'<h1>Title</h1><p>One.</p><div class="ad-slot">{filler}</div>{MENU}<p>Two.</p>'
        f'<section id="comments"><h1>Comments</h1><article>{filler}</article></section></div>'
        f"<aside>{filler}</aside><footer>{filler}</footer>"
    )
    assert extract_single_page(source) == "Title\n\nOne.\n\nTwo."


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    fragments = [*"<>/=\"' &#;!-x\x00", "<!--", "-->", "&#", "<![", "class=ad", "href="]
    tags = "p div li td tr table a b br h1 h2 script form header article svg main nav x-ad".split()
    fragments += [
        fmt % tag for tag in tags for fmt in ("<%s>", "</%s>", "<%s ", "<%s/>")
    ]
    for _ in range(5000):
        text = extract_single_page(
            "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        )
        assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x", '<a b="', "<!--", "</i>", "<li><ul>", "<a b "]
)
def test_runs_in_linear_time_on_adversarial_pages(unit):
    start_time = time.process_time()
    extract_single_page(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_host_consensus_overrides_pages_with_longer_comments(spark, as_if_large):
    sources = [make_page_without_hints(n, 300 if n % 4 == 0 else 20) for n in range(12)]
    hosts = ["https://news.example", "http://user@WWW.News.example:8080"]
    rows = [(n, f"{hosts[n % 8 == 0]}/{n}", source) for n, source in enumerate(sources)]
    # Duplicates of a page count as a single vote.
    rows += [
        (100 + n, f"https://news.example/0?copy={n}", sources[0]) for n in range(50)
    ]
    actual = records(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert extract_single_page(sources[0]) != blocks(prose(0, 60))
    assert column(actual, "text") == [
        blocks(prose(n, 60)) for n in [*range(12), *[0] * 50]
    ]
    assert all(column(actual, "by_consensus"))
    assert actual[0]["container"] == "body > div#item-0 > div.q"


def test_handles_two_layouts_per_host_and_page_matching_neither(spark):
    sources = [make_page_without_hints(n, 20) for n in range(5)]
    sources += [
        f"<table><tr><td>x<td>{to_html_paragraphs(prose(n, 60))}</table>"
        for n in range(5, 9)
    ]
    sources += [f"<main>{to_html_paragraphs(prose(9, 60))}</main>"]
    rows = [(n, "https://mixed.example/", source) for n, source in enumerate(sources)]
    actual = records(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert column(actual, "text") == [blocks(prose(n, 60)) for n in range(10)]
    assert column(actual, "by_consensus") == [True] * 9 + [False]


def test_content_repeated_across_host_is_not_selected_as_article(spark):
    about = f'<div class="w">{to_html_paragraphs(prose(99, 400))}</div>'
    ending = '<p>Same.<div class="v">Join us</div>'
    rows = [
        (n, "//a.example", f"{about}<div>{to_html_paragraphs(prose(n))}{ending}")
        for n in range(4)
    ]
    actual = records(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert column(actual, "text") == [f"{blocks(prose(n))}\n\nSame." for n in range(4)]


def test_bare_index_and_placeholder_layouts_do_not_override_other_pages(spark):
    def make_sidebar(n):
        return f'<div class="m">{to_html_paragraphs(prose(-n - 1000, 10))}</div>'

    def make_article(n, css_class, headline=""):
        return f'<div class="{css_class}">{headline}{to_html_paragraphs(prose(n, 60))}</div>'

    def make_index_page(n):
        return f'<div id="all">{to_html_paragraphs(prose(n, 60))}</div>'

    def make_article_page(n):
        return f'<div id="all">{make_article(n, "q", "<h1>Title</h1>")}{make_sidebar(n)}</div>'

    majority_and_minority_layouts = {
        "bare": (
            lambda n: to_html_paragraphs(prose(n, 60)),
            lambda n: make_article(n, "q") + make_sidebar(n),
        ),
        "index": (make_index_page, make_article_page),
        "placeholder": (
            lambda n: make_article(n, "q"),
            lambda n: '<div class="q"></div>' + make_article(n, "r"),
        ),
    }
    rows = [
        (n, f"//{host}.example", layouts[n >= 6](n))
        for host, layouts in majority_and_minority_layouts.items()
        for n in range(9)
    ]
    for row in records(extract_main_text(create_pages_df(spark, rows))):
        headline = "Title\n\n" if "index" in row["url"] and row["page_id"] >= 6 else ""
        assert row["text"] == headline + blocks(prose(row["page_id"], 60)), row["url"]


def test_empty_article_at_consensus_path_returns_empty_text():
    consensus_path = Page(make_page_without_hints(1, 10)).best().path
    page = Page(
        f'<div id="item-1"><div class="q"></div><div class="z">{prose(2, 60)}</div></div>'
    )
    assert page.text_of(page.best([consensus_path])) == ""


def test_finds_headline_before_byline_but_not_outside_article():
    body = f'<p>By someone</p><div class="t">{to_html_paragraphs(prose(1, 60))}</div>'
    assert (
        extract_single_page(f'<div class="s"><h1>Title</h1>{body}</div>')
        == f"Title\n\n{blocks(prose(1, 60))}"
    )
    assert extract_single_page(f'<h1>Site</h1><div class="s">{body}</div>') == blocks(
        prose(1, 60)
    )


def test_inferred_layouts_apply_to_new_pages(spark):
    existing_df = create_pages_df(
        spark, [(n, "//a.example", make_page_without_hints(n, 10)) for n in range(3)]
    )
    new_df = create_pages_df(
        spark, [(7, "//a.example", make_page_without_hints(7, 500))]
    )
    assert extract_by_layouts(
        new_df, infer_host_layouts(existing_df)
    ).first().text == blocks(prose(7, 60))


def test_handles_edge_case_duplicate_and_very_long_pages(spark):
    long_text = prose(0, 300_000)
    rows = [
        (n, url, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for url in (None, "", "//a.example")
    ]
    rows += [(None, "not a url", to_html_paragraphs(long_text))] * 2
    actual = records(
        extract_main_text(with_clashing_columns(create_pages_df(spark, rows))),
        "page_id",
    )
    expected = [(n, " ".join((text or "").split())) for n, _, text in rows[:-2]]
    assert (
        columns(actual, "page_id", "text") == expected + [(None, blocks(long_text))] * 2
    )
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


def test_query_matches_reference_parser(spark, medium_data):
    expected = []
    for page in read_stored_rows(medium_data, "pages"):
        normalized_blocks = (
            " ".join(block.split())
            for block in ReferenceArticleParser(page["html"]).blocks
        )
        text = "\n\n".join(filter(None, normalized_blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = records(queries.page_texts(spark, medium_data), "page_id")
    assert columns(actual, "page_id", "url", "text", "n_chars") == sorted(expected)
