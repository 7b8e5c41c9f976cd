"""Test column expressions against pure Python equivalents. Malformed inputs are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_DOWN, ROUND_HALF_UP, Context, Decimal
from itertools import count

import numpy as np
import pytest

from tests.builders import evaluate_column_function
from tickerloom.functions.html_text import main_text
from tickerloom.functions.json_text import (
    is_json,
    json_items,
    json_string,
    json_strings,
)
from tickerloom.functions.matrices import best_columns
from tickerloom.functions.rounding import percent, round_decimal
from tickerloom.functions.text import clean_symbol, symbol_list, text_windows
from tickerloom.functions.times import parse_instant, utc_date
from tickerloom.functions.vectors import round_vector


def assert_column_results(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_clean_symbol_trims_whitespace_and_uppercases(spark):
    cases = {
        " aapl ": "AAPL",
        "\tbrk.b\xa0\n": "BRK.B",
        "a b": "A B",
        "émø": "ÉMØ",
        "\x85": "",
    }
    assert_column_results(spark, clean_symbol, {**cases, None: None})


def test_symbol_list_drops_blanks_and_duplicates_preserving_order(spark):
    assert_column_results(
        spark, symbol_list, {"b, a,,B , ": ["B", "A"], "": [], None: None}
    )


@pytest.mark.parametrize(
    "size, step, min_chars", [(800, 700, 50), (7, 7, 0), (9, 2, 4)]
)
def test_text_windows_match_code_point_slices(spark, size, step, min_chars):
    rng = random.Random(1)
    lengths = (0, 1, 50, 51, 700, 750, 751, 800, 1_500, 20_000)
    texts = ["".join(rng.choices("ab \n\ré📈", k=length)) for length in lengths]
    slices = [[text[i : i + size] for i in range(0, len(text), step)] for text in texts]
    expected = [
        [window for window in text_slices if len(window) > min_chars]
        for text_slices in slices
    ]
    windows = evaluate_column_function(
        spark, lambda text: text_windows(text, size, step, min_chars), texts
    )
    assert windows == expected


def test_parse_instant_defaults_to_utc_without_offset(spark):
    def utc(*parts):
        return datetime(2025, 6, *parts, tzinfo=UTC)

    valid_cases = {
        "2025-06-02T10:20:30Z": utc(2, 10, 20, 30),
        "2025-06-02T10:20:30": utc(2, 10, 20, 30),
        "2025-06-02T23:00:00-07:00": utc(3, 6),
        "2025-06-02T01:00+0530": utc(1, 19, 30),
        "2025-06-02 10:20:30.123456789Z": utc(2, 10, 20, 30, 123456),
        "20250602T102030,5Z": utc(2, 10, 20, 30, 500000),
        "2025-06-02": utc(2),
    }
    invalid_inputs = [
        None,
        "",
        "unknown",
        "now",
        "2025",
        "T10:20:30",
        "2025-02-30",
        "2025-06-02x",
    ]
    invalid_inputs += [
        "2025-13-01T00:00:00Z",
        "2025-06-02T25:00:00Z",
        "2025-06-02T10:00:00+99:00",
    ]
    assert_column_results(
        spark, parse_instant, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_utc_date_truncates_timestamps_in_utc(spark):
    cases = {
        datetime(2025, 6, 2, tzinfo=UTC): date(2025, 6, 2),
        datetime(2025, 6, 1, 23, 59, 59, 999999, UTC): date(2025, 6, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC): date(1969, 12, 31),
    }
    assert_column_results(spark, utc_date, cases, "timestamp")


def test_percent_matches_decimal_rounding(spark):
    rng = random.Random(2)
    fractions = [n / 100_000 for n in range(-4_000, 4_000, 5)]
    fractions += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 14) for _ in range(2_000)]
    # A tie at the 16th significant digit may round up or down, so accept both.
    contexts = [Context(15, rounding) for rounding in (ROUND_HALF_DOWN, ROUND_HALF_UP)]
    for fraction, actual in zip(
        fractions, evaluate_column_function(spark, percent, fractions, "double")
    ):
        candidates = [context.create_decimal(fraction * 100) for context in contexts]
        assert actual in {
            float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
            for value in candidates
        }


def test_round_decimal_handles_special_values_and_ties(spark):
    cases = {None: None, math.inf: math.inf, 1e300: 1e300, 1.005: 1.01, -1.005: -1.01}
    assert_column_results(spark, lambda value: round_decimal(value, 2), cases, "double")


def test_vectors_round_to_six_decimal_places(spark):
    vectors = [[0.1234567, -0.9999996, 3e38], [None, math.inf], [], None, [math.nan]]
    *rounded, nan_vector = evaluate_column_function(
        spark, round_vector, vectors, "array<float>"
    )
    assert rounded == [
        [0.123457, -1.0, float(np.float32(3e38))],
        [None, math.inf],
        [],
        None,
    ]
    assert math.isnan(nan_vector[0])


def test_is_json_matches_python_json_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(3)
    tokens = [
        *"[]{},:\" 1-.e\\'",
        '"a"',
        "null",
        "true",
        '{"a":1}',
        "[1]",
        "0",
        "NaN",
        "\n",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(5_000)]
    texts += [
        "2025 half-year filing",
        "[2] see the table",
        '{"a":1,"a":2}',
        "1,2",
        "1]}",
        '"\t"',
    ]
    assert_column_results(
        spark, is_json, {**{text: is_valid(text) for text in texts}, None: False}
    )


def test_json_string_decodes_only_string_literals(spark):
    assert_column_results(
        spark,
        json_string,
        {' "a\\"b"': 'a"b', '""': "", "[1]": None, '"a" b': None, "1": None},
    )


def test_json_items_preserves_element_types(spark):
    cases = {
        '{"items":[{"a":1},"x",null,2,[]]}': ['{"a":1}', '"x"', "null", "2", "[]"],
        '{"items":[{"a":1,"a":2}]}': ['{"a":1,"a":2}'],
        '{"items":[{"a":1,"a":2},"x",null]}': ['{"a":1,"a":2}', '"x"', "null"],
        r'{"items":[{"a":1,"a":2},"_\"\\","1",1]}': [
            '{"a":1,"a":2}',
            r'"_\"\\"',
            '"1"',
            "1",
        ],
        '{"items":"[1]"}': None,
        '{"items":[1]} tail': None,
        "[]": None,
    }
    assert_column_results(spark, lambda text: json_items(text, "items"), cases)


def test_json_strings_handles_sibling_object_with_duplicate_keys(spark):
    cases = {
        '["u",{"a":1},2,null]': ["u", None, None, None],
        '["u",{"a":1,"a":2},"{}",2]': ["u", None, "{}", None],
        '["u"],"items":["v"]': None,
        '"u"': None,
    }
    assert_column_results(spark, json_strings, cases)


def test_main_text_extracts_page_content(spark):
    cases = {
        "<body>out<ARTICLE class=x>one<p>two</Article><article>next</article></body>": "one two",
        "<html><head><title>T</title></head><body>only <b>this</b></body></html>": "only this",
        "<!DOCTYPE html>no <i>markup</i>, a < b": "no markup , a < b",
        "<article>a<table><tr><td>1</table>b<nav>n</nav>c<aside>s</aside>d</article>": "a b c d",
        "<aside><article>teaser</article></aside><article>story</article>": "story",
        "a<script>if (1 < 2) { show('<!-- <article>') }</script>b<style>p > b {}</style>": "a b",
        "a<!-- <script> <article>x</article> -->b<footer>f</footer>": "a b",
        "a<div class='comments'><div>x<div>y</div></div>z</div>b": "a b",
        'a<ul id="c" CLASS=comments><li>x</ul>b<hr class="comments">c': "a b c",
        '<p class="no-comments">a</p><p data-class="comments">b</p>': "a b",
        '<p title=\' class="comments"\'>a</p><a href="?x>1">b</a>': "a b",
        "<navigation>a</navigation><table-note>b</table-note><articles>c</articles>": "a b c",
        "&amp;lt; &lt;b&gt; &#x27;&#8212;&eacute;&nbsp;\n R&D&nbsp;": "&lt; <b> '—é R&D",
        "<body>text<article> <nav>n</nav> </article></body>": None,
        "": None,
        None: None,
    }
    assert_column_results(spark, main_text, cases)


def test_main_text_handles_deeply_nested_elements(spark):
    def build_nested_html(tag, opening_tag=None):
        inner = f"<{tag}>in" * 100 + f"</{tag.upper()}>in" * 100
        return f"<{opening_tag or tag}>{inner}</{tag}>"

    cases = {
        f"a{build_nested_html('table')}b{build_nested_html('nav')}c<nav/>d": "a b c d",
        f"<div>a{build_nested_html('div', 'div class=comments')}b</div>": "a b",
        f"before{build_nested_html('article')}after": " ".join(["in"] * 200),
    }
    assert_column_results(spark, main_text, cases)


def test_main_text_drops_only_excluded_elements_in_random_trees(spark):
    rng, word_ids = random.Random(4), count()

    def generate_tree(depth):
        """Return a random element's HTML and the words expected in its extracted text."""
        if depth == 0 or rng.random() < 0.2:
            word = f"w{next(word_ids)}"
            return f"{word} ", [word]
        tag = rng.choice(
            ["div", "div", "ul", "article", "table", "nav", "ul class=comments"]
        )
        parts, words = zip(*(generate_tree(depth - 1) for _ in range(3)))
        expected_words = sum(words, []) if tag in ("div", "ul", "article") else []
        return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>", expected_words

    trees = [generate_tree(5) for _ in range(150)]
    cases = {
        f"a<article>{page}</article>z": " ".join(words) or None for page, words in trees
    }
    assert_column_results(spark, main_text, cases)


def test_main_text_handles_malformed_and_large_pages(spark):
    fragments = (
        "<nav>",
        "<div class='comments'>",
        "<a x='",
        "<!--",
        "<article>",
        "<a ",
        "<script>",
    )
    pages = [fragment * 20_000 for fragment in fragments] + [
        "<article>" + "<p>word " * 100_000
    ]
    assert evaluate_column_function(spark, main_text, pages)[-1] == " ".join(
        ["word"] * 100_000
    )


def test_best_columns_breaks_ties_by_lowest_index_and_skips_masked_scores():
    scores = np.array([[1, 3, 3, 3, 2], [-np.inf, 0, -np.inf, -np.inf, -np.inf]])
    rows, columns = best_columns(scores, 2)
    assert (rows.tolist(), columns.tolist()) == ([0, 0, 1], [1, 2, 1])
