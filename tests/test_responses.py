"""Tests for parsing and deduplicating provider responses. Malformed bodies are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.builders import (
    at,
    bar_json,
    body,
    day,
    noon,
    create_responses_df,
    collect_sorted_rows,
)
from tickerloom.operators.ingest import ingest_bars, ingest_news, latest_news
from tickerloom.sources.responses import (
    extract_article_records,
    extract_bar_records,
    flatten_pages,
    parse_bars,
    parse_news,
    parse_quotes,
    unusable,
)


def test_missing_numbers_default_to_zero_and_volume_is_truncated(spark):
    responses_df = create_responses_df(
        spark, "bars", body({"t": 1704171600000, "c": 10, "v": 12.7, "o": None})
    )
    columns = ("bar_date", "open", "high", "close", "volume")
    assert collect_sorted_rows(parse_bars(responses_df), *columns) == [
        (date(2024, 1, 2), 0.0, 0.0, 10.0, 12)
    ]
    with_nulls_df = parse_bars(responses_df, missing_as_zero=False)
    assert collect_sorted_rows(with_nulls_df, *columns) == [
        (date(2024, 1, 2), None, None, 10.0, 12)
    ]


def test_drops_invalid_bars_without_affecting_valid_bars(spark):
    valid_bar = bar_json(1, 5.0)
    cases = [
        (valid_bar, None),
        (None, "not_object"),
        ([valid_bar], "not_object"),
        (json.dumps(valid_bar), "not_object"),
        ({"c": 1}, "bad_time"),
        ({"t": "1704171600000"}, "bad_time"),
        ({"t": 1.5}, "bad_time"),
        ({"t": -1}, "bad_time"),
        ({"t": 253402300800000, "c": "n/a"}, "bad_time"),
        ({"t": 10**30}, "bad_time"),
        ({"o": "12.5", **valid_bar}, "bad_number"),
        ({**valid_bar, "vw": "NaN"}, "bad_number"),
        ({**valid_bar, "h": True}, "bad_number"),
        ({"l": [1], **valid_bar}, "bad_number"),
        ({**valid_bar, "v": ""}, "bad_number"),
        ({"t": 253402300799999, "note": {"c": "x"}}, None),
    ]
    expected = [(position, reason) for position, (_, reason) in enumerate(cases)]
    single_response_df = create_responses_df(
        spark, "bars", body(*(element for element, _ in cases))
    )
    assert (
        collect_sorted_rows(
            extract_bar_records(single_response_df), "position", "reason"
        )
        == expected
    )
    assert collect_sorted_rows(parse_bars(single_response_df), "position") == [
        (0,),
        (len(cases) - 1,),
    ]
    per_response_df = extract_bar_records(
        create_responses_df(spark, "bars", *(body(element) for element, _ in cases))
    )
    assert (
        collect_sorted_rows(
            per_response_df.selectExpr("response_id - 1 AS place", "reason")
        )
        == expected
    )


def test_reports_invalid_responses_with_raw_body(spark):
    valid_body = body(bar_json(1, 5.0))
    reason_by_body = {
        None: "empty_body",
        "": "empty_body",
        " ": "bad_json",
        valid_body[:-1]: "bad_json",
        valid_body + "<html>502</html>": "bad_json",
        valid_body + valid_body: "bad_json",
        valid_body.replace('"', "'"): "bad_json",
        f"[{valid_body}]": "bad_json",
        "null": "bad_json",
        '{"results":[1,,2]}': "bad_json",
        "{}": "no_results",
        '{"results":null}': "no_results",
        '{"results":[]}': "no_results",
        '{"results":{"t":1}}': "no_results",
        '{"results":"[{}]"}': "no_results",
    }
    prices_df = create_responses_df(spark, "bars", *reason_by_body)
    news_df = create_responses_df(spark, "news", *reason_by_body)
    invalid_df = unusable(
        extract_bar_records(prices_df.union(prices_df)),
        extract_article_records(news_df),
    )
    assert collect_sorted_rows(
        invalid_df, "endpoint", "response_id", "position", "reason", "raw"
    ) == [
        (endpoint, response_id, -1, reason, raw_body)
        for endpoint in ("bars", "news")
        for response_id, (raw_body, reason) in enumerate(reason_by_body.items(), 1)
    ]
    assert parse_bars(prices_df).isEmpty() and parse_news(news_df).isEmpty()


def test_keeps_latest_version_of_each_bar_within_lookback_window(spark):
    responses_df = create_responses_df(
        spark,
        "bars",
        {
            "body": body(bar_json(1, 1.0), bar_json(2, 1.0), bar_json(2, 2.0)),
            "fetched_at": at(9),
        },
        {"body": body(bar_json(2, 3.0), bar_json(3, 3.0), bar_json(5, 3.0))},
        {"body": body(bar_json(3, 4.0), bar_json(4, 4.0))},
    )
    assert collect_sorted_rows(
        ingest_bars(responses_df.union(responses_df), day(4), days=2),
        "bar_date",
        "close",
    ) == [
        (day(2), 2.0),
        (day(3), 4.0),
        (day(4), 4.0),
    ]


def test_articles_are_flattened_with_defaults(spark):
    valid_article = {
        "id": "a",
        "title": ' "T" 📈\n',
        "publisher": {"name": "Wire"},
        "keywords": ["k"],
        "insights": [
            {"ticker": "ZZZ", "sentiment": "negative"},
            {"sentiment": "positive"},
        ],
        "extra": {"kept": [1.5]},
    }
    malformed_article = {
        "insights": ["x"],
        "publisher": 5,
        "keywords": "k",
        "id": "c",
        "title": "still read",
    }
    parsed_df = parse_news(
        create_responses_df(
            spark, "news", body(valid_article, None, {}, malformed_article, "text")
        )
    )
    columns = ("position", "id", "title", "publisher_name", "keywords", "sentiment")
    assert collect_sorted_rows(parsed_df, *columns) == [
        (0, "a", ' "T" 📈\n', "Wire", ["k"], "negative"),
        (2, None, "", None, [], None),
        (3, "c", "still read", None, [], None),
    ]
    assert (
        json.loads(collect_sorted_rows(parsed_df, "position", "payload")[0][1])
        == valid_article
    )


def test_article_is_deduplicated_across_tickers_but_ranked_per_ticker(spark):
    article = {"id": "a", "description": "D", "published_utc": noon(2).isoformat()}
    responses_df = create_responses_df(
        spark,
        "news",
        {
            "ticker": "BBB",
            "body": body(article, {"id": "undated", "title": "T", "description": "D"}),
        },
        {"ticker": "AAA", "body": body(article, {"title": "no id"})},
    )
    assert collect_sorted_rows(
        ingest_news(responses_df), "id", "ticker", "bar_date", "source_text"
    ) == [
        ("a", "AAA", day(2), "D"),
        ("undated", "BBB", None, "T. D"),
    ]
    latest_df = latest_news(parse_news(responses_df), per_ticker=1)
    assert collect_sorted_rows(latest_df, "ticker", "id") == [
        ("AAA", "a"),
        ("BBB", "a"),
    ]


def test_quotes_round_half_away_from_zero_and_are_null_when_invalid(spark):
    price_by_body = {
        body({"c": 1.005}, {"c": 9}): Decimal("1.01"),
        body({"c": -2.675, "t": "n/a"}, "x"): Decimal("-2.68"),
        body({"c": 9999999999.994}): Decimal("9999999999.99"),
        body({"c": 9999999999.995}): None,
        body({"c": "12.5"}): None,
        body(None, {"c": 1}): None,
        body({"c": 1})[:-1]: None,
        body(): None,
        None: None,
    }
    responses_df = create_responses_df(spark, "quote", *price_by_body)
    parsed_df = parse_quotes(responses_df.union(responses_df))
    assert collect_sorted_rows(parsed_df, "response_id", "price") == list(
        enumerate(price_by_body.values(), 1)
    )


def test_pagination_stops_at_missing_page_or_empty_cursor(spark, as_on_a_cluster):
    def make_page(ticker, page_number, item_ids, cursor="more"):
        items = [{"id": item_id} if item_id else None for item_id in item_ids]
        raw_body = json.dumps({"items": items, "next_cursor": cursor})
        return {"ticker": ticker, "page": page_number, "body": raw_body}

    responses_df = create_responses_df(
        spark,
        "archive",
        make_page("ENDS", 0, ["replaced"]),
        make_page("ENDS", 0, ["a", None]),
        {"ticker": "ENDS", "page": 1, "body": '{"next_cursor":"more"}'},
        make_page("ENDS", 2, ["a"], cursor=""),
        make_page("ENDS", 3, ["after the end"]),
        make_page("GAP", 0, ["b"]),
        make_page("GAP", 2, ["after the gap"]),
        make_page("CUT", 0, ["c"]),
        {"ticker": "CUT", "page": 1, "body": '{"items":[{"id":"x"}],"next_cursor":"m"'},
        make_page("CUT", 2, ["after the cut"]),
        make_page("LATE", -1, ["before the start"]),
        make_page("LATE", 1, ["no start"]),
    )
    items_df = flatten_pages(responses_df)
    assert collect_sorted_rows(
        items_df, "ticker", "item_number", "page", "position", "item_id"
    ) == [
        ("CUT", 1, 0, 0, "c"),
        ("ENDS", 1, 0, 0, "a"),
        ("ENDS", 2, 0, 1, None),
        ("ENDS", 3, 2, 0, "a"),
        ("GAP", 1, 0, 0, "b"),
    ]
