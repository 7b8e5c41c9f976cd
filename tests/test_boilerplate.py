"""Tests for HTML text block extraction and site boilerplate removal, using synthetic pages."""

from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pytest

from tests.builders import (
    START,
    body,
    evaluate_column_function,
    create_df,
    create_responses_df,
    collect_sorted_rows,
)
from tickerloom.functions.html_text import text_blocks
from tickerloom.operators.boilerplate import site_of, strip_boilerplate
from tickerloom.operators.ingest import ingest_news
from tickerloom.plans.refresh import refresh_chunks
from tickerloom.plans.reporting import SITE_BOILERPLATE
from tickerloom.queries import passages
from tickerloom.schemas import ARTICLE_PAGES
from tickerloom.settings import RefreshSettings
from tickerloom.sources.inputs import Inputs


class ReferenceBlockParser(HTMLParser):
    """Reference parser that yields a (text, is mostly link text) pair for each block of a page."""

    def __init__(self, page):
        super().__init__()
        self.parts = [[]]
        self.skipping = []
        self.in_link = False
        self.feed(page or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        is_excluded = tag in ("head", "script", "style", "table")
        is_excluded |= ("class", "comments") in attrs
        if tag in self.skipping or (is_excluded and not self.skipping):
            self.skipping.append(tag)
        self.cut(tag, True)

    def handle_endtag(self, tag):
        if tag in self.skipping:
            self.skipping.pop()
        self.cut(tag, False)

    def handle_comment(self, _):
        self.parts.append([])

    def handle_data(self, text):
        if not self.skipping:
            self.parts[-1].append((text, self.in_link))

    def cut(self, tag, is_start_tag):
        self.in_link = is_start_tag if tag == "a" else self.in_link
        if tag in ("a", "b", "i", "em", "strong", "span", "br"):
            self.handle_data(" ")
        else:
            self.parts.append([])

    def __iter__(self):
        for parts in self.parts:
            if words := "".join(text for text, _ in parts).split():
                link_words = "".join(text for text, in_link in parts if in_link).split()
                yield " ".join(words), 2 * len("".join(link_words)) > len(
                    "".join(words)
                )


def brute_force(pages_df):
    fetches, urls_by_block = set(), defaultdict(set)
    for fetch_id, url, _, page in collect_sorted_rows(pages_df):
        site, blocks = urlsplit(url).hostname or "", tuple(ReferenceBlockParser(page))
        fetches.add((fetch_id, url, site, blocks))
        for text in (None, *(text for text, _ in blocks)):
            urls_by_block[site, text].add(url)
    counts = {
        key: (len(urls), len(urls_by_block[key[0], None]))
        for key, urls in urls_by_block.items()
        if key[1]
    }
    boilerplate = {
        key: (n, total)
        for key, (n, total) in counts.items()
        if n >= 3 and 20 * n >= total
    }
    bodies = []
    for *fetch_key, site, blocks in fetches:
        content = [
            text
            for text, is_linked in blocks
            if not is_linked and (site, text) not in boilerplate
        ]
        bodies.append(
            (*fetch_key, site, " ".join(content) or None, len(blocks) - len(content))
        )
    return sorted(bodies), sorted(
        (*key, *url_counts) for key, url_counts in boilerplate.items()
    )


def create_pages_df(spark, pages):
    rows = [(fetch_id, url, START, page) for fetch_id, (url, page) in enumerate(pages)]
    return create_df(spark, ARTICLE_PAGES.ddl, rows + rows[:2])


def test_text_blocks_and_link_flags_match_reference_parser(spark):
    nested_tables = "<table>" * 100 + "cell" + "</TABLE>cell" * 99 + "</table>"
    pages = [
        "<!DOCTYPE html><html><head><title>T</title></head><body>a<B>b</b><br/>c<p>d<p>&nbsp;",
        f"a<!-- <p>x -->b<script>1 < 2</script>c{nested_tables}d<div class='comments'><div>x</div></div>e",
        "<p><a href='/'>ab</a>cd<p><A>abc</A> d e<p><a>&amp;&lt;</a>xy<p>&amp;lt; &lt;hr&gt;",
        "<a href='/'><div>a teaser</div><div>in <b>two</b> blocks</div></a><div>after</div>",
        "<p title='<b>'>😀 <a>😀😀</a></p><article>x</article><bdi>y</bdi><abbr>z</abbr> 1 < 2",
        "",
        None,
    ]
    actual = evaluate_column_function(spark, text_blocks, pages)
    assert [[tuple(block.values()) for block in page] for page in actual] == [
        list(ReferenceBlockParser(page)) for page in pages
    ]


def test_text_blocks_handles_malformed_html(spark):
    fragments = (
        "<table>",
        "<a>",
        "<a x='",
        "<!--",
        "<p><a>x",
        "<a ",
        "<script>",
        "</a>",
        "<",
    )
    pages = [
        "<head><title>T</title><body>kept",
        *(fragment * 20_000 for fragment in fragments),
    ]
    assert evaluate_column_function(spark, text_blocks, pages)[0] == [
        {"text": "kept", "is_linked": False}
    ]


def test_site_of_extracts_lowercase_hostname(spark):
    urls = [
        "HTTPS://me@News.Example:80/a?b@c",
        "//a_b.example#x",
        "a.example/b",
        "",
        None,
    ]
    assert evaluate_column_function(spark, site_of, urls) == [
        "news.example",
        "a_b.example",
        "",
        "",
        "",
    ]


def test_removes_repeated_blocks_and_preserves_unique_text(spark, as_on_a_cluster):
    def build_page(index, *url_counts):
        banners = (
            f"<div>seen {url_count} times</div>" * 2
            for url_count in url_counts
            if index < url_count
        )
        return f"<div>story {index}</div>" + "".join(banners)

    pages_df = create_pages_df(
        spark,
        [
            *((f"https://big.example/{n}", build_page(n, 79, 4, 3)) for n in range(79)),
            ("https://big.example/failed", None),
            *(
                (f"https://SMALL.example/{n % 3}", build_page(n % 3, 3, 2))
                for n in range(9)
            ),
            ("no host", build_page(0, 79)),
        ],
    )
    result, (expected_bodies, expected_boilerplate) = strip_boilerplate(
        pages_df
    ), brute_force(pages_df)
    actual = collect_sorted_rows(
        result.bodies, "fetch_id", "article_url", "site", "body", "dropped_blocks"
    )
    assert (
        actual == expected_bodies
        and collect_sorted_rows(result.boilerplate) == expected_boilerplate
    )
    assert (
        actual[0][3:] == ("story 0 seen 3 times seen 3 times", 4)
        and len(expected_boilerplate) == 3
    )


def test_strip_boilerplate_scales_to_many_repeated_blocks(spark):
    shared_html = "".join(f"<p>line {index}" for index in range(30_000))
    pages_df = create_pages_df(
        spark,
        [(f"https://a.example/{n}", f"{shared_html}<p>own {n}") for n in range(3)],
    )
    result = strip_boilerplate(pages_df)
    assert collect_sorted_rows(result.bodies, "body", "dropped_blocks")[0] == (
        "own 0",
        30_000,
    )
    assert result.boilerplate.filter("block LIKE 'line %'").count() == 30_000


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_boilerplate_queries_match_brute_force(spark, data_root, tables):
    data_dir = str(data_root / tables)
    expected_bodies, expected_boilerplate = brute_force(
        Inputs(spark, data_dir).read(ARTICLE_PAGES)
    )
    assert (
        collect_sorted_rows(passages.strip_site_boilerplate(spark, data_dir))
        == expected_bodies
    )
    assert (
        collect_sorted_rows(passages.site_boilerplate(spark, data_dir))
        == expected_boilerplate
    )


def test_refresh_excludes_learned_boilerplate_from_chunks(spark, store):
    text_by_url = {
        f"https://a.example/{n}": f"Story {n}" + " goes on" * 9 for n in range(3)
    }
    pages_df = create_pages_df(
        spark,
        [(url, f"<div>Subscribe</div>{text}") for url, text in text_by_url.items()],
    )
    news_df = create_responses_df(
        spark, "news", body(*({"id": url, "article_url": url} for url in text_by_url))
    )
    settings = RefreshSettings(START.date(), learn_boilerplate=True)
    chunks_df = refresh_chunks(store, ingest_news(news_df), pages_df, settings)
    assert (
        dict(collect_sorted_rows(chunks_df, "article_id", "chunk_text")) == text_by_url
    )
    assert collect_sorted_rows(store.table(SITE_BOILERPLATE).read()) == [
        ("a.example", "Subscribe", 3, 3)
    ]
