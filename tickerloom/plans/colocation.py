"""Maintain copies of the bars and headlines, bucketed by ticker, for repeated analysis.

Features are computed over each ticker's bars, and signals join them with its headlines. Bucketing
avoids a shuffle in both cases: a task reads one bucket of each table. Bars per ticker are bounded
by the calendar but headlines can be skewed, so those of hot tickers are stored separately and
joined by day.
"""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.operators import joins
from tickerloom.operators.features import ticker_metrics
from tickerloom.operators.signals import news_price_signals
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import ARTICLES, PRICE_BARS, TableSpec
from tickerloom.scratch import stage
from tickerloom.session import session_setting
from tickerloom.settings import MOVE_THRESHOLD
from tickerloom.sources.files import Folder
from tickerloom.sources.store import Store

BARS_BY_TICKER = "bars_by_ticker"
HEADLINES_BY_TICKER = "headlines_by_ticker"

_HEADLINE = ("id", "ticker", "title", "sentiment", "published_utc")
HOT_HEADLINES = TableSpec(
    "hot_headlines", {name: ARTICLES.columns[name] for name in _HEADLINE}
)

# Unless this is disabled, Spark shuffles tables that are bucketed by only one of two join keys.
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class ColocatedTables:
    """Bucketed `bars` and `headlines`, with hot tickers' headlines split into `hot_headlines`."""

    bars: DataFrame
    headlines: DataFrame
    hot_headlines: DataFrame

    def metrics(self) -> DataFrame:
        """Compute features for all bars."""
        return ticker_metrics(self.bars)

    def signals(self, threshold: float = MOVE_THRESHOLD) -> DataFrame:
        """Eagerly compute signals for all headlines. Only those of hot tickers are shuffled."""
        with session_setting(self.bars.sparkSession, _ALL_KEYS_SETTING, "false"):
            bucketed_signals = stage(
                news_price_signals(self.headlines, self.metrics(), threshold)
            )
        hot_tickers = self.hot_headlines.select("ticker").distinct()
        hot_metrics = stage(
            ticker_metrics(joins.semi_join_keys(self.bars, hot_tickers))
        )
        return bucketed_signals.union(
            news_price_signals(self.hot_headlines, hot_metrics, threshold)
        )


def colocate(store: Store, buckets: int | None = None) -> ColocatedTables:
    """Return the bucketed copies in the store's namespace, rebuilding them if missing or stale.

    `buckets` sets the read parallelism and defaults to the number of shuffle partitions.
    Each copy is written to a new directory under `_by_ticker`; older copies are not deleted.
    """
    if not store.namespace:
        raise ValueError(
            "bucketed tables live in the catalog, so the store needs a namespace"
        )
    spark = store.spark
    hot_table = store.table(HOT_HEADLINES)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bars = store.table(PRICE_BARS)
    articles = store.table(ARTICLES)
    table_names = [
        f"{store.namespace}.{name}" for name in (BARS_BY_TICKER, HEADLINES_BY_TICKER)
    ]
    source_metadata = {
        "bars": bars.version,
        "articles": articles.version,
        "buckets": buckets,
    }
    if hot_table.notes() != source_metadata or not all(
        map(spark.catalog.tableExists, table_names)
    ):
        headlines = articles.read().select(*_HEADLINE)
        counts = headlines.groupBy("ticker").count()
        hot_tickers = stage(
            counts.filter(col("count") > joins.HOT_KEY_ROWS).select("ticker")
        )
        copies = zip(
            table_names, (bars.read(), joins.anti_join_keys(headlines, hot_tickers))
        )
        writes = zip(copies, ("bar_date", "published_utc"))
        run_concurrently(
            spark,
            [
                partial(_save, store, *copy, sort_col, buckets)
                for copy, sort_col in writes
            ],
        )
        hot_table.overwrite(
            joins.semi_join_keys(headlines, hot_tickers), source_metadata
        )
    return ColocatedTables(*map(spark.table, table_names), hot_table.read())


def _save(store: Store, name: str, rows: DataFrame, order: str, buckets: int) -> None:
    output_path = f"{Folder(store.spark, store.root).uri}/_by_ticker/{uuid.uuid4().hex}"
    # Partitions and buckets use the same hash, so each task writes a single file.
    writer = rows.repartition(buckets, "ticker").write.bucketBy(buckets, "ticker")
    writer.sortBy("ticker", order).saveAsTable(
        name, "parquet", "overwrite", path=output_path
    )
