"""Test approximate quantiles against exact ranks and the sentiment model on held-out labels."""

import random

import pytest

from tests.builders import at, day, create_df, collect_sorted_rows, table
from tickerloom.operators import sentiment, signals
from tickerloom.queries.news import learn_article_sentiment
from tickerloom.schemas import ARTICLES


def test_move_quantiles_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(10)
    returns = [rng.gauss(0, 0.02) for _ in range(20_000)] + [0.0] * 3_000
    rows = [(day(1), value) for value in [*returns, None]] + [
        (day(40), -0.5),
        (day(70), None),
    ]
    returns_df = create_df(spark, "bar_date date, daily_return double", rows)
    june, july = collect_sorted_rows(signals.move_quantiles(returns_df))
    abs_returns = [abs(value) for value in returns]
    assert june[:3] == (
        day(1),
        len(abs_returns),
        sum(value >= 0.03 for value in abs_returns),
    )
    for probability, quantile in zip((0.5, 0.9, 0.99), june[3:]):
        count_below = sum(value < quantile for value in abs_returns)
        assert count_below / len(abs_returns) == pytest.approx(probability, abs=0.005)
    assert july == (day(31), 1, 1, 0.5, 0.5, 0.5)


def test_sentiment_beats_majority_class_baseline_on_held_out_articles(spark, data_root):
    result = sentiment.measure_accuracy(
        learn_article_sentiment(spark, str(data_root / "sf0.01"))
    )
    assert result.articles > 100
    assert result.accuracy >= result.baseline + 0.1


@pytest.mark.parametrize(
    "labels, expected",
    [
        (
            {"soars": "positive", "sinks": "negative", "waits": "mixed"},
            ["positive", "negative"],
        ),
        ({"soars": "positive"}, ["positive", "positive"]),
        ({"": "negative"}, ["negative", "negative"]),
        ({"soars": None}, ["neutral", "neutral"]),
    ],
)
def test_predicts_sentiment_with_few_or_no_labels(spark, labels, expected):
    labeled_df = table(
        spark, ARTICLES, [{"title": t, "sentiment": s} for t, s in labels.items()]
    )
    titles = ["Share SOARS", "share sinks", ""]
    unlabeled_df = table(
        spark, ARTICLES, [{"id": str(n), "title": t} for n, t in enumerate(titles)]
    )
    predictions_df = sentiment.predict_sentiment(
        sentiment.train_sentiment(labeled_df), unlabeled_df
    )
    rows = collect_sorted_rows(predictions_df, "id", "predicted", "confidence")
    assert [row[1] for row in rows[:2]] == expected
    assert all(
        label in sentiment.LABELS and 0 < confidence <= 1
        for _, label, confidence in rows
    )
