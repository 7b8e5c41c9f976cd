"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import builders
from tests.llm.corpora import collected, generate_prose
from tickerloom.llm import queries
from tickerloom.llm.dom import parse
from tickerloom.llm.main_text import extract_main_text, main_text


def generate_sentence(seed, n_words):
    return " ".join(generate_prose(seed, n_words).split())


def menu(rng):
    link_texts = (
        generate_sentence(rng.random(), rng.randint(1, 3))
        for _ in range(rng.randint(3, 12))
    )
    return (
        "<ul>"
        + "".join(f'<li><a href="/">{link_text}</a>' for link_text in link_texts)
        + "</ul>"
    )


def story(rng):
    """Return article HTML in a randomly chosen layout, along with its expected text lines."""
    lines = [
        generate_sentence(rng.random(), rng.randint(25, 120))
        for _ in range(rng.randint(3, 8))
    ]
    title = generate_sentence(rng.random(), 5)
    paragraphs = [f"<p>{line}</p>" for line in lines]
    paragraphs[0] = "<p>" + re.sub(
        r"(\w+ \w+)", r'<a href="/x">\1</a>', lines[0], count=1
    )
    content = rng.choice(
        [
            "\n".join(paragraphs),
            f"<div><div>{''.join(paragraphs)}</div></div>",
            f"{paragraphs[0]}<div>{''.join(paragraphs[1:])}</div>",
        ]
    )
    return f"<h1>{title}</h1>{content}", [title, *lines]


def unlabelled_page(seed):
    rng = random.Random(seed)
    content, lines = story(rng)
    sidebar = f"<div><h3>{generate_sentence(seed + 0.1, 2)}</h3>{menu(rng)}</div>"
    footer = f'<div>{generate_sentence(seed + 0.2, 6)} <a href="/legal">legal</a></div>'
    notice = f"<div>{generate_sentence(seed + 0.3, 8)}</div>"
    return (
        f"<div>{menu(rng)}</div>{notice}<div><div>{content}</div>{sidebar}</div>{footer}",
        lines,
    )


def labelled_page(seed):
    rng = random.Random(seed)
    content, lines = story(rng)
    comments = "".join(
        f"<article><p>{generate_sentence(rng.random(), 150)}</article>"
        for _ in range(9)
    )
    advert = f'<div class="box ad-slot">{generate_sentence(seed + 0.1, 30)}</div>'
    container_tag = rng.choice(["article", "div", "main"])
    page = (
        f"<body class='has-sidebar'><header><h1>Site</h1><p>{generate_sentence(seed + 0.2, 20)}</header>"
        f"<div id=cookieNotice><p>{generate_sentence(seed + 0.3, 90)}</div><nav>{menu(rng)}</nav>"
        f"<{container_tag} class='post tag-social'>{content}{advert}<form><p>Write to us</form></{container_tag}>"
        f"<section class='comments'>{comments}</section><aside><p>{generate_sentence(seed + 0.4, 200)}</aside>"
        f"<div role=contentinfo>{generate_sentence(seed + 0.5, 60)}</div><footer>&copy; someone</footer>"
    )
    return page, lines


@pytest.mark.parametrize(
    "build, use_labels, least",
    [(labelled_page, True, 200), (unlabelled_page, False, 195)],
)
def test_extracts_articles_from_generated_pages(spark, build, use_labels, least):
    generated_pages = [build(seed) for seed in range(200)]
    rows = [(page, "\n".join(lines)) for page, lines in generated_pages]
    pages_df = builders.create_df(spark, "html string, article string", rows)
    assert (
        extract_main_text(pages_df, use_labels).filter("text = article").count()
        >= least
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("no markup, 1 < 2 &amp;lt; 3", "no markup, 1 < 2 &lt; 3"),
        ("<nav><a href=/>Home</a></nav><footer>End</footer>", ""),
        ("<P>a<B>b</B>&nbsp;\n c<BR>d<p> </p><p>&#x1F600;&#10;e", "ab c d\n😀 e"),
        (
            '<title>T</title><script>a="</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            "z",
        ),
        (
            "<article><header><h1>T</h1></header>a<div>b</div>c<ul><li>d<li>e",
            "T\na\nb\nc\nd\ne",
        ),
        (
            "<article><p>a<p hidden>b<p style='display: none'>c<p>a<h2 id=comments>d",
            "a\na\nd",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><p><a href=/>d</a>",
            "a\nb\nc\nd",
        ),
        (
            "<form><h1>Title</h1><p>All in one form.</p><button>Go",
            "Title\nAll in one form.",
        ),
        (
            "<div class=left-sidebar><main>Inside a layout.</main></div>",
            "Inside a layout.",
        ),
        (
            "<main><header><h1>T</h1></header><div><p>one<p>two<p>six",
            "T\none\ntwo\nsix",
        ),
        (
            "<div><div class=post-header><h1>T</h1></div><p>one<p>two</div>",
            "T\none\ntwo",
        ),
        ("</div></p><div>kept<script>never closed", "kept"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


def test_density_tie_selects_first_article():
    page = "".join(
        f"<article>{f'<p>{word}' * 9}</article>" for word in ("first", "other")
    )
    assert main_text(page).split() == ["first"] * 9


def test_density_keeps_both_halves_of_a_split_article():
    halves = [
        [generate_sentence(10 * half + n, 60) for n in range(3)] for half in range(2)
    ]
    first, second = ("<div><p>" + "<p>".join(half) + "</div>" for half in halves)
    links = menu(random.Random(0))
    page = f"<div>{links}</div>{first}<div>Buy now</div>{second}<div>{links}</div>"
    assert main_text(page, use_labels=False).split("\n") == halves[0] + halves[1]


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<p><i>", "<a href=x>", "<a ", "<!--", '<i a="']
)
def test_deeply_nested_or_malformed_pages_are_not_truncated(unit):
    assert (
        main_text(f"<article>{'<p>line' * 20_000}{unit * 50_000}").count("line")
        == 20_000
    )


@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <a> </a> <li> <b> <td> x < & >".split())
    )
)
def test_arbitrary_markup_parses_to_consistent_tree(fragments):
    nodes = parse("".join(fragments))
    for node in nodes:
        assert node.end == (
            node.children[-1].end if node.children else node.position + 1
        )
    assert "" not in main_text("".join(fragments)).splitlines()


def test_report_contains_article_text_for_every_page(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected = []
    for row in collected(spark.read.parquet(str(sf_dir / "pages.parquet"))):
        article = re.search("<article>(.*)</article>", row.pop("html"), re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append(row | {"text": text, "n_chars": len(text)})
    actual = collected(queries.page_texts(spark, str(sf_dir)))
    assert sorted(map(str, actual)) == sorted(map(str, expected))


def test_handles_nulls_duplicate_rows_and_existing_text_column(spark):
    rows = [(1, None, "old"), (None, "<p>a", None), (None, "<p>a", None)]
    texts_df = extract_main_text(
        builders.create_df(spark, "page_id int, html string, text string", rows)
    )
    assert builders.collect_sorted_rows(texts_df) == [(1, ""), (None, "a"), (None, "a")]
