"""Detect stock splits from a provider's restated recent prices and adjust the stored history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from tickerloom.operators.joins import semi_join_keys
from tickerloom.schemas import RUN_BARS

# A ticker is restated if at least this many days overlap and their median close ratio is outside
# this range.
MIN_COMPARED_DAYS = 5
NORMAL_RATIO_RANGE = (0.9, 1.1)

_PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")


def restated_tickers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each restated `ticker` and its `ratio`, the lower median of incoming/stored close."""
    key = RUN_BARS.key
    start_date = incoming.agg(F.min("bar_date")).first()[0]
    old = stored.filter((col("close") > 0) & (col("bar_date") >= lit(start_date)))
    matched = incoming.filter("close > 0").join(
        old.selectExpr(*key, "close AS old_close"), key
    )
    return (
        matched.groupBy("ticker")
        .agg(sort_array(collect_list(col("close") / col("old_close"))).alias("ratios"))
        .filter(size("ratios") >= MIN_COMPARED_DAYS)
        .selectExpr("ticker", "ratios[int((size(ratios) - 1) DIV 2)] AS ratio")
        .filter(~col("ratio").between(*NORMAL_RATIO_RANGE))
    )


def adjusted_bars(
    stored: DataFrame, incoming: DataFrame, ratios: DataFrame
) -> DataFrame:
    """Union the incoming bars (`factor` 1) with the restated tickers' other bars, split-adjusted.

    Prices are multiplied by the ticker's factor. Volume is divided by it and truncated toward
    zero, or set to null on overflow.
    """
    restated = semi_join_keys(stored, ratios.select("ticker"))
    stored_only = restated.join(incoming, RUN_BARS.key, "left_anti")
    factor = col("factor")
    volume = try_divide("volume", factor)
    adjusted = stored_only.join(ratios.toDF("ticker", "factor"), "ticker").withColumns(
        {name: col(name) * factor for name in _PRICE_COLUMNS}
        | {"volume": when(volume < 2.0**63, volume.try_cast("bigint"))}
    )
    unscaled = incoming.select(*RUN_BARS.columns, lit(1.0).alias("factor"))
    return unscaled.unionByName(adjusted.select(*unscaled.columns))
