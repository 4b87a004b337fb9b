"""Test that extraction recovers the exact article text from HTML. All pages and user comments are synthetic."""

import html
import re

import pandas as pd
import pytest

from cordonlens.llm import queries
from cordonlens.llm.html_extraction import infer_templates, extract_main_text
from cordonlens.runtime import create_literal_df
from tests.llm.made_up import (
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div id="cookieBar">{other}</div><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{other}</div><form><label>Mail</label>{other}</form></article>
        <section class="comments"><article><p>{other}</p></article></section></main><aside>{other}</aside>""",
    "unmarked": """<body><div class=a><p>Welcome to our fine site, where this same long greeting meets you.</p></div>
        <div class=b><div class=c><h1>{title}</h1>{body}<p>Tell your friends.</p></div><div class=d><p>{other}</p></div>
        </div><div class=e>All rights are ours.</div>""",
    "table": """<table><tr><td><a href=/a>One</a> <a href=/b>Two</a><td><h1>{title}</h1>{body}<td>{other}
        <tr><td>Page made by hand.</table>""",
    "talkative": """<main><div class=x><h1>{title}</h1>{body}<div class=q><h4>Sponsored</h4>{other}</div></div>
        <div class=y><div class=z><p>{other} {other} {other} {other} {other} {other}</div>
        <div class=z><p>{other} {other} {other} {other} {other} {other}</div></div><p>{other}</main>""",
    "nested": "<article><h1>{title}</h1>{body}<article><p>{other}</article></article><article><p>{other}</article>",
    "notice": "<form><article><h1>{title}</h1><p>We value your privacy.</p>{body}</article><p>{other}</p></form>",
}
STANDALONE_PAGE_CASES = {
    "<p>a&amp;b &lt;p&gt; &#233;&#x4E2D; &amp;lt; &nosuch;": "a&b <p> é中 &lt; &nosuch;",
    "<article><P>un<B>bro</B>ken<br>line\n\t two<p>open<ul><li>x<li>y</ul>tail": "unbroken line two open x y tail",
    '<title>T</title><script>var s="</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2': "1 < 2",
    "<article><p>seen<span hidden>not</span></p><p style='display: none'>not</p></div></i><p>more": "seen more",
    "<nav>menu</nav><article></article><footer>foot</footer>": "",
    "<article><p>cut off <a href='x": "cut off",
    "<div>" * 5000 + "deep": "deep",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<article>" + "<p>word</p>" * 30_000: " ".join(["word"] * 30_000),
    "just text": "just text",
    "": "",
    None: "",
}


def make_pages_df(spark, rows):
    return create_literal_df(
        spark, rows, "url string, html string, expected string"
    ).coalesce(3)


def make_site_pages(layout: str, num_pages: int) -> list[tuple]:
    """Build (url, html, expected text) rows. The first page's article is shorter than its surrounding boilerplate."""
    rows = []
    for n in range(num_pages):
        title, paragraphs = make_random_text(n, 3), [
            make_random_text(1000 * n + k + 100, 40 if n else 2)
            for k in range(1 + n % 4)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        markup = LAYOUTS[layout].format(
            title=title, body=body, other=make_random_text(-n - 50, 12)
        )
        rows.append(
            (f"https://{layout}.test/{n}", markup, " ".join([title, *paragraphs]))
        )
    return rows


def load_sample_pages(data_dir: str) -> pd.DataFrame:
    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    articles = pages["html"].str.extract("<article>(.*)</article>", flags=re.DOTALL)[0]
    return pages.assign(
        expected=[
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
            for article in articles
        ]
    )


@pytest.fixture(scope="module")
def extracted(spark):
    return extract_main_text(
        make_pages_df(
            spark, [row for layout in LAYOUTS for row in make_site_pages(layout, 9)]
        )
    ).collect()


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_articles_from_each_layout(extracted, name):
    rows = [row for row in extracted if name in row.url]
    assert [row.text for row in rows] == [row.expected for row in rows]
    assert len(rows) == 9 and all(row.template_tokens >= 6 for row in rows)


def test_rare_layouts_on_large_host_get_separate_templates(spark):
    """Duplicates of an article keep their text even when they share a tag that no other page has."""
    duplicate_page = "<article><h1>Title</h1><blockquote>Same.</blockquote></article><div class=ad>{}</div>"
    rows = (
        make_site_pages("table", 200)
        + make_site_pages("notice", 9)
        + make_site_pages("unmarked", 9)
        + make_site_pages("talkative", 9)
    )
    rows += [("", duplicate_page.format(n), "Title Same.") for n in range(8)]
    pages = make_pages_df(
        spark,
        [
            (f"https://large.test/{n}", markup, text)
            for n, (_, markup, text) in enumerate(rows)
        ],
    )
    actual = extract_main_text(with_conflicting_columns(pages)).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert sum(row.text != row.expected for row in actual) == 0


def test_extracts_articles_from_rare_variant_of_rare_layout(spark, monkeypatch):
    monkeypatch.setattr("cordonlens.llm.frames.STORED_BROADCAST_BYTES", -1)
    rows = make_site_pages("notice", 60) + make_site_pages("table", 600)
    rows[:5] = [
        (url, markup.replace("</h1>", "</h1><pre>Sale</pre>"), text)
        for url, markup, text in rows[:5]
    ]
    pages = make_pages_df(
        spark,
        [
            (f"https://large.test/{n}", markup, text)
            for n, (_, markup, text) in enumerate(rows)
        ],
    )
    assert sum(
        row.text == row.expected for row in extract_main_text(pages).collect()
    ) == len(rows)


def test_equivalence_classes_group_co_occurring_tokens(spark):
    html_pages = [
        f"<div><h2>Fixed</h2>{f'<p>{n}</p>' * (n + 1)}{'<pre>Sale</pre>' * (n % 2)}</div>"
        for n in range(6)
    ]
    (template,) = infer_templates(
        make_pages_df(spark, [("http://a.test/", markup, "") for markup in html_pages])
    ).collect()
    assert sorted(
        (token_class.pages, len(token_class.tokens)) for token_class in template.classes
    ) == [(3, 3), (6, 2), (6, 5)]


def test_repeated_article_is_not_treated_as_boilerplate(spark):
    page = "<article><h1>Title</h1><p>{}</p></article><div class=ad>{}</div>"
    rows = [
        ("http://copies.test/", page.format("Same.", n), "Title Same.")
        for n in range(8)
    ]
    rows += [("http://exact.test/", page.format("Again.", 0), "Title Again.")] * 8
    rows += [
        (url, f"{markup}<!-- {n} -->", text)
        for n in range(20)
        for url, markup, text in make_site_pages("unmarked", 3)[2:]
    ]
    assert (
        extract_main_text(make_pages_df(spark, rows + make_site_pages("unmarked", 9)))
        .where("text != expected")
        .collect()
        == []
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (url, markup, text)
        for markup, text in STANDALONE_PAGE_CASES.items()
        for url in (None, "no host", "no host")
    ]
    rows += [
        (f"http://host{n}.test", markup, text)
        for n, (markup, text) in enumerate(STANDALONE_PAGE_CASES.items())
    ]
    actual = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows))
    ).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert [row.text for row in actual] == [row.expected for row in actual]
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_page_texts_query_on_sample_pages(spark, small_dir):
    pages = load_sample_pages(small_dir).itertuples()
    expected = {
        (page.page_id, page.url, page.expected, len(page.expected)) for page in pages
    }
    assert {
        tuple(row)[:4] for row in queries.page_texts(spark, small_dir).collect()
    } == expected


def test_templates_locate_sample_articles_without_semantic_markup(spark, medium_dir):
    pages = load_sample_pages(medium_dir)[["url", "html", "expected"]]
    pages["html"] = pages["html"].str.replace('class="ad"', "class=w")
    for tag, css_class in (("nav", "x"), ("article", "y"), ("footer", "z")):
        pages["html"] = (
            pages["html"]
            .str.replace(f"<{tag}>", f"<div class={css_class}>")
            .str.replace(f"</{tag}>", "</div>")
        )
    assert (
        extract_main_text(spark.createDataFrame(pages))
        .where("text != expected")
        .count()
        == 0
    )


def test_results_are_unchanged_when_templates_are_too_large_to_broadcast(
    spark, tiny_dir, monkeypatch
):
    expected = sorted(queries.page_texts(spark, tiny_dir).collect())
    monkeypatch.setattr("cordonlens.llm.frames.STORED_BROADCAST_BYTES", -1)
    assert sorted(queries.page_texts(spark, tiny_dir).collect()) == expected
