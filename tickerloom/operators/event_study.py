"""Event study (MacKinlay, 1997) measuring whether prices lead or lag the news."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lead,
    posexplode,
    sqrt,
    stddev_samp,
    when,
)

from tickerloom.operators.features import history_window
from tickerloom.operators.ingest import with_publication_date
from tickerloom.operators.signals import grade_moves
from tickerloom.scratch import stage
from tickerloom.settings import MOVE_THRESHOLD


def news_event_study(
    articles: DataFrame,
    metrics: DataFrame,
    sessions_before: int = 5,
    sessions_after: int = 20,
    threshold: float = MOVE_THRESHOLD,
) -> DataFrame:
    """Compute mean market-adjusted returns around news events, by tone and signal strength.

    An event is a trading session in which a ticker has articles. Its tone is the sign of the
    positive minus negative article count. Offsets are measured in that ticker's sessions. Bars
    without a positive close have a null return.
    """
    returns = stage(
        grade_moves(metrics, threshold).selectExpr(
            "ticker",
            "bar_date",
            "signal_strength",
            "IF(close > 0, daily_return, NULL) AS change",
        )
    )
    market_returns = returns.groupBy("bar_date").agg(avg("change").alias("market"))
    net_sentiment = expr(
        "count_if(sentiment = 'positive') - count_if(sentiment = 'negative')"
    )
    tone = (
        when(net_sentiment > 0, "positive")
        .when(net_sentiment < 0, "negative")
        .otherwise("neutral")
    )
    daily_tones = (
        with_publication_date(articles)
        .groupBy("ticker", "bar_date")
        .agg(tone.alias("tone"))
    )

    group_keys = ["tone", "signal_strength"]
    excess_return = col("excess")
    event_returns = array(
        *(
            lead(excess_return, offset).over(history_window())
            for offset in range(-sessions_before, sessions_after + 1)
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("session_offset")
    return (
        returns.join(market_returns, "bar_date")
        .withColumn("excess", col("change") - col("market"))
        .join(daily_tones, ["ticker", "bar_date"], "left")
        .withColumn("path", event_returns)
        .filter("tone IS NOT NULL")
        .select(*group_keys, posexplode("path").alias("step", "excess"))
        .filter(excess_return.isNotNull())
        .groupBy(*group_keys, (col("step") - sessions_before).alias("session_offset"))
        .agg(
            count("*").alias("events"),
            avg(excess_return).alias("mean_excess"),
            (stddev_samp(excess_return) / sqrt(count("*"))).alias("std_error"),
        )
        .withColumn("cumulative_excess", F.sum("mean_excess").over(cumulative_window))
    )
