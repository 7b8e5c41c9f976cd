"""Data quality checks for stored tables and incoming batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.operators import audits, constraints, ingest
from tickerloom.queries.context import AS_OF, read_metrics, read_signals
from tickerloom.queries.landing import parse_bars, parse_news
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    PRICE_BARS,
    PRICE_RESPONSES,
    SEARCH_REQUESTS,
    USER_REQUESTS,
    WATCHLIST,
    TableConstraints,
)
from tickerloom.sources.inputs import Inputs


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics: row counts, the notable signal count and the latest bar date."""
    inputs = Inputs(spark, data_dir)
    return audits.store_stats(
        inputs.read(PRICE_BARS),
        read_metrics(spark, data_dir),
        inputs.read(ARTICLES),
        inputs.read(CHUNKS),
        read_signals(spark, data_dir),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each incoming batch that would violate each serving table constraint."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read(USER_REQUESTS)

    def select_requests(request_type: str) -> DataFrame:
        return requests.filter(col("request_type") == request_type).dropDuplicates(
            ["request_id"]
        )

    vectors = audits.union_by_name(
        inputs.read(s).select("embedding") for s in (SEARCH_REQUESTS, CHUNKS)
    )
    batches = {
        "bars": (
            parse_bars(spark, data_dir),
            TableConstraints(key=PRICE_BARS.rules.key),
        ),
        "news": (
            parse_news(spark, data_dir),
            TableConstraints(key=("id",), required=("id",)),
        ),
        "watchlist": (select_requests("add_symbol"), WATCHLIST.rules),
        "reports": (
            select_requests("save_report"),
            TableConstraints(required=("symbol", "question", "answer")),
        ),
        "vectors": (
            vectors,
            TableConstraints(
                required=("embedding",), dimensions=CHUNKS.rules.dimensions
            ),
        ),
    }
    return audits.union_by_name(
        constraints.constraint_violations(rows, rules).select(
            lit(name).alias("batch"), "*"
        )
        for name, (rows, rules) in batches.items()
    )


def bar_revisions(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare incoming bars with stored bars and return those that are new, revised or missing."""
    inputs = Inputs(spark, data_dir)
    incoming_bars = ingest.ingest_bars(inputs.read_spread(PRICE_RESPONSES), as_of)
    return audits.bar_revisions(inputs.read(PRICE_BARS), incoming_bars, as_of)


def metric_warmup_drift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the drift between lookback-window features and full-history features."""
    return audits.metric_warmup_drift(Inputs(spark, data_dir).read(PRICE_BARS), as_of)


def index_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unindexed articles and invalid search table chunks per ticker."""
    inputs = Inputs(spark, data_dir)
    return audits.index_health(inputs.read(ARTICLES), inputs.read(CHUNKS))


def universe_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price staleness and gaps for watched symbols, with the number of users affected."""
    inputs = Inputs(spark, data_dir)
    return audits.universe_freshness(
        *map(inputs.read, (WATCHLIST, PRICE_BARS, ARTICLES))
    )
