import math
import random
import statistics

import pytest

from tests.builders import bars, day, create_df, collect_sorted_rows, table
from tests.comparison import is_close
from tickerloom.operators import features
from tickerloom.schemas import PRICE_BARS


def compute_expected_features(closes, volumes):
    """Yield the expected features for each bar, computed row by row in pure Python."""

    def get_non_null_window(values, index, length):
        return [
            v for v in values[max(0, index + 1 - length) : index + 1] if v is not None
        ]

    def relative_change(value, base):
        return (value - base) / base if value is not None and (base or 0) > 0 else None

    def mean(values):
        return statistics.fmean(values) if values else None

    returns = list(map(relative_change, closes, [None, *closes]))
    for index, (close, volume) in enumerate(zip(closes, volumes)):
        ma_5 = mean(get_non_null_window(closes, index, 5))
        ma_20 = mean(get_non_null_window(closes, index, 20))
        returns_20d = get_non_null_window(returns, index, 20)
        volumes_20d = get_non_null_window(volumes, index, 20)
        has_zscore = volume is not None and len(set(volumes_20d)) > 1
        yield (
            returns[index],
            ma_5,
            ma_20,
            (
                statistics.stdev(returns_20d) * math.sqrt(252)
                if len(returns_20d) > 1
                else None
            ),
            (
                (volume - mean(volumes_20d)) / statistics.stdev(volumes_20d)
                if has_zscore
                else None
            ),
            relative_change(
                close, max(get_non_null_window(closes, index, index + 1), default=None)
            ),
            (
                "flat"
                if ma_5 is None or ma_5 == ma_20
                else "up" if ma_5 > ma_20 else "down"
            ),
        )


@pytest.fixture(scope="module")
def histories():
    """Generate closes and volumes with nulls, zeros, negative prices, huge volumes and a long trading halt."""
    rng = random.Random(5)

    def generate_series(length, edge_values, sample_value):
        choices = (
            [*edge_values, *(sample_value() for _ in range(20))] for _ in range(length)
        )
        return list(map(rng.choice, choices))

    def generate_history(length):
        return (
            generate_series(
                length, [None, 0.0, -1.0], lambda: rng.randint(64, 6_400) / 64
            ),
            generate_series(length, [None, 0], lambda: rng.randint(1, 2**40)),
        )

    halted_history = ([0.0, None] + [7.0] * 30 + [None] * 21, [5] * 52 + [6])
    return {
        "A": generate_history(90),
        "B": generate_history(21),
        "C": generate_history(1),
        "D": halted_history,
    }


@pytest.fixture(scope="module")
def odd_bars(spark, histories):
    rows = [
        {"ticker": ticker, "bar_date": day(3 * index), "close": close, "volume": volume}
        for ticker, history in histories.items()
        for index, (close, volume) in enumerate(zip(*history))
    ]
    return table(spark, PRICE_BARS, rows[::-1])


def test_ticker_metrics_match_reference_implementation(odd_bars, histories):
    expected = [
        row
        for history in histories.values()
        for row in compute_expected_features(*history)
    ]
    actual = [row[3:] for row in collect_sorted_rows(features.ticker_metrics(odd_bars))]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert is_close(list(actual_row), list(expected_row))


def test_ticker_metrics_match_known_values(spark):
    series = zip([100, 103, 96, 96, 120, 90], [1000, 1000, 4000, 2000, 2000, 8000])
    rows = [
        {"bar_date": day(i), "close": c, "volume": v} for i, (c, v) in enumerate(series)
    ]
    last_row = collect_sorted_rows(
        features.ticker_metrics(table(spark, PRICE_BARS, rows, ticker="AAA"))
    )[-1]
    assert last_row[2:] == pytest.approx(
        (90, -0.25, 101, 100.833333, 2.864354, 1.86339, -0.25, "up")
    )


def test_ticker_metrics_have_no_lookahead_bias(odd_bars):
    is_before_cutoff = odd_bars.bar_date < day(100)
    expected_df = features.ticker_metrics(odd_bars).filter(is_before_cutoff)
    assert collect_sorted_rows(
        features.ticker_metrics(odd_bars.filter(is_before_cutoff))
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("newest", [1, 25])
def test_latest_rows_match_full_history_metrics(odd_bars, newest):
    expected_df = features.latest_rows(features.ticker_metrics(odd_bars), newest).drop(
        "rank"
    )
    assert collect_sorted_rows(
        features.ticker_metrics(odd_bars, newest)
    ) == collect_sorted_rows(expected_df)


def test_close_series_limits_rows_before_dropping_nulls(spark):
    bars_df = bars(
        spark, A=[1, 9, None, 0], B=[5, None, None, None], C=[2, 1, 2], D=[1, 2]
    )
    assert collect_sorted_rows(features.close_series(bars_df, days=3)) == [
        ("A", [9, 0], 2, "down"),
        ("B", [], 0, "insufficient"),
        ("C", [2, 1, 2], 3, "flat"),
        ("D", [1, 2], 2, "up"),
    ]


def test_flat_days_neither_start_nor_end_a_trend(spark):
    trends = ["flat", "up", "flat", "up", "flat", "down", "flat", "down", "up", "flat"]
    rows = [
        ("A", day(day_number), trend, 1.0) for day_number, trend in enumerate(trends, 1)
    ]
    metrics_df = create_df(
        spark, "ticker string, bar_date date, trend string, close double", rows
    )
    crossovers_df = features.trend_crossovers(metrics_df)
    assert collect_sorted_rows(
        crossovers_df, "bar_date", "trend", "sessions_held", "next_crossover"
    ) == [
        (day(6), "down", 3, day(9)),
        (day(9), "up", 2, None),
    ]
