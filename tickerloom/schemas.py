"""Table definitions: schemas, constraints, merge behaviour and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

EMBEDDING_DIMENSION = 384


@dataclass(frozen=True)
class TableConstraints:
    """Primary key, not-null, string length and vector dimension constraints for a table."""

    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    dimensions: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Partitioning:
    """A SQL expression over `columns` that computes a row's partition value.

    `{buckets}` is a placeholder for the table's number of hash buckets.
    """

    expression: str
    columns: tuple[str, ...]

    @property
    def is_hashed(self) -> bool:
        return "{buckets}" in self.expression


def partition_by_month(column: str) -> Partitioning:
    """Partition by the calendar month of a date column."""
    return Partitioning(f"trunc({column}, 'month')", (column,))


def partition_by_utc_month(column: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column, regardless of the session time zone."""
    utc_date_expr = f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"
    return Partitioning(f"trunc({utc_date_expr}, 'month')", (column,))


def partition_by_hash(*columns: str) -> Partitioning:
    """Distribute rows evenly by hash, for tables whose updates are not clustered by time."""
    return Partitioning(f"pmod(xxhash64({', '.join(columns)}), {{buckets}})", columns)


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    A merge updates only the `updatable` columns of matched rows, and sets the audit timestamp
    column `stamp` on every inserted or updated row. Files are sorted by `sort_by` to enable data
    skipping on those columns. `json_columns` lists the string columns that contain JSON. If
    `mostly_inserts` is set, a merge first identifies the new keys and appends those rows.
    """

    name: str
    columns: Mapping[str, str]
    rules: TableConstraints = TableConstraints()
    updatable: tuple[str, ...] = ()
    stamp: str | None = None
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    mostly_inserts: bool = False

    @property
    def key(self) -> list[str]:
        return list(self.rules.key)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


# Raw input tables and request logs.

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "ticker": "string",
    "endpoint": "string",
    "fetched_at": "timestamp",
    "page": "int",
    "body": "string",
}
PRICE_RESPONSES = TableSpec("price_responses", _RESPONSE_COLUMNS)
NEWS_RESPONSES = TableSpec("news_responses", _RESPONSE_COLUMNS)

ARTICLE_PAGES = TableSpec(
    "article_pages",
    {
        "fetch_id": "bigint",
        "article_url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
)

USER_REQUESTS = TableSpec(
    "user_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "email": "string",
        "surface": "string",
        "request_type": "string",
        "symbol": "string",
        "row_limit": "int",
        "note_id": "bigint",
        "note_text": "string",
        "question": "string",
        "answer": "string",
        "citations": "string",
    },
)

NOTE_RETRACTIONS = TableSpec(
    "note_retractions",
    {
        "retraction_id": "bigint",
        "requested_at": "timestamp",
        "email": "string",
        "saved_request_id": "bigint",
    },
)

SEARCH_REQUESTS = TableSpec(
    "search_requests",
    {
        "query_id": "bigint",
        "query_text": "string",
        "ticker": "string",
        "embedding": "array<float>",
    },
)

EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})

# The nine serving tables.

PRICE_BARS = TableSpec(
    "price_bars",
    {
        "ticker": "string",
        "bar_date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "bigint",
        "vwap": "double",
        "ingested_at": "timestamp",
    },
    TableConstraints(
        key=("ticker", "bar_date"), required=("ticker", "bar_date", "ingested_at")
    ),
    updatable=("open", "high", "low", "close", "volume", "vwap"),
    stamp="ingested_at",
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)

_FEATURE_COLUMNS = {
    "close": "double",
    "daily_return": "double",
    "ma_5": "double",
    "ma_20": "double",
    "volatility_20d": "double",
    "volume_zscore_20d": "double",
    "drawdown_from_high": "double",
    "trend": "string",
}
METRICS = TableSpec(
    "ticker_metrics",
    {
        "ticker": "string",
        "bar_date": "date",
        **_FEATURE_COLUMNS,
        "computed_at": "timestamp",
    },
    TableConstraints(
        key=("ticker", "bar_date"), required=("ticker", "bar_date", "computed_at")
    ),
    updatable=tuple(_FEATURE_COLUMNS),
    stamp="computed_at",
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)

ARTICLES = TableSpec(
    "ticker_news_documents",
    {
        "id": "string",
        "ticker": "string",
        "title": "string",
        "description": "string",
        "author": "string",
        "article_url": "string",
        "publisher_name": "string",
        "keywords": "array<string>",
        "sentiment": "string",
        "sentiment_reasoning": "string",
        "published_utc": "timestamp",
        "payload": "string",
        "synced_at": "timestamp",
    },
    TableConstraints(
        key=("id",), required=("id", "ticker", "title", "payload", "synced_at")
    ),
    updatable=("title", "description", "sentiment"),
    stamp="synced_at",
    partitioning=partition_by_hash("id"),
    sort_by=("ticker", "published_utc"),
    json_columns=("payload",),
    mostly_inserts=True,
)

SIGNALS = TableSpec(
    "news_price_signals",
    {
        "article_id": "string",
        "ticker": "string",
        "bar_date": "date",
        "title": "string",
        "sentiment": "string",
        "daily_return": "double",
        "abs_return": "double",
        "volume_zscore_20d": "double",
        "signal_strength": "string",
        "computed_at": "timestamp",
    },
    TableConstraints(
        key=("article_id", "bar_date"),
        required=("article_id", "ticker", "bar_date", "computed_at"),
    ),
    updatable=("daily_return", "abs_return", "signal_strength"),
    stamp="computed_at",
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)

CHUNKS = TableSpec(
    "ticker_news_chunk_embeddings",
    {
        "id": "string",
        "article_id": "string",
        "ticker": "string",
        "chunk_index": "int",
        "chunk_text": "string",
        "embedding": "array<float>",
        "model_name": "string",
        "embedded_at": "timestamp",
    },
    TableConstraints(
        key=("id",),
        required=(
            "id",
            "article_id",
            "ticker",
            "chunk_index",
            "chunk_text",
            "embedding",
            "model_name",
            "embedded_at",
        ),
        dimensions={"embedding": EMBEDDING_DIMENSION},
    ),
    updatable=("chunk_text", "embedding"),
    stamp="embedded_at",
    # Hash the article id prefix so the key determines the bucket and an article's chunks share it.
    partitioning=Partitioning(
        "pmod(xxhash64(regexp_replace(id, ':[0-9]+$', '')), {buckets})", ("id",)
    ),
    sort_by=("ticker", "id"),
    mostly_inserts=True,
)

WATCHLIST = TableSpec(
    "watchlist",
    {
        "email": "string",
        "symbol": "string",
        "latest_price": "decimal(12,2)",
        "updated_at": "timestamp",
    },
    TableConstraints(
        key=("email", "symbol"),
        required=("email", "symbol"),
        max_lengths={"email": 255, "symbol": 10},
    ),
    partitioning=partition_by_hash("email", "symbol"),
    sort_by=("email", "symbol"),
)

VISITS = TableSpec(
    "user_visits",
    {"email": "string", "last_seen_at": "timestamp"},
    TableConstraints(key=("email",), required=("email", "last_seen_at")),
    updatable=("last_seen_at",),
    partitioning=partition_by_hash("email"),
    sort_by=("email",),
)

NOTES = TableSpec(
    "research_notes",
    {
        "note_id": "bigint",
        "email": "string",
        "ticker": "string",
        "note_text": "string",
        "author": "string",
        "created_at": "timestamp",
    },
    TableConstraints(
        key=("note_id",),
        required=("note_id", "email", "ticker", "note_text", "author", "created_at"),
    ),
    partitioning=partition_by_utc_month("created_at"),
    sort_by=("email", "created_at"),
)

REPORTS = TableSpec(
    "analysis_reports",
    {
        "report_id": "bigint",
        "email": "string",
        "ticker": "string",
        "question": "string",
        "answer": "string",
        "citations": "string",
        "model_name": "string",
        "created_at": "timestamp",
    },
    TableConstraints(
        key=("report_id",),
        required=("report_id", "email", "ticker", "question", "answer", "created_at"),
    ),
    partitioning=partition_by_utc_month("created_at"),
    sort_by=("email", "created_at"),
    json_columns=("citations",),
)

MARKET_TABLES = (PRICE_BARS, METRICS, ARTICLES, SIGNALS, CHUNKS)
USER_TABLES = (WATCHLIST, VISITS, NOTES, REPORTS)
SERVING_TABLES = MARKET_TABLES + USER_TABLES


def _build_run_output_spec(
    serving_spec: TableSpec, column_renames: Mapping[str, str], **extra_columns: str
) -> TableSpec:
    columns = {
        column_renames.get(name, name): data_type
        for name, data_type in serving_spec.columns.items()
        if name != serving_spec.stamp
    }
    key = tuple(column_renames.get(name, name) for name in serving_spec.key)
    return TableSpec(
        serving_spec.name, {**columns, **extra_columns}, TableConstraints(key=key)
    )


# The five refresh outputs. Each run fully overwrites them, and they have no audit timestamp.
RUN_BARS = _build_run_output_spec(PRICE_BARS, {})
RUN_METRICS = _build_run_output_spec(METRICS, {})
RUN_ARTICLES = _build_run_output_spec(
    ARTICLES, {}, bar_date="date", source_text="string"
)
RUN_SIGNALS = _build_run_output_spec(SIGNALS, {})
RUN_CHUNKS = _build_run_output_spec(CHUNKS, {"id": "chunk_id"})
RUN_TABLES = (RUN_BARS, RUN_METRICS, RUN_ARTICLES, RUN_SIGNALS, RUN_CHUNKS)

# Responses and elements rejected by a refresh. Response-level errors have position -1.
QUARANTINE = TableSpec(
    "quarantined_responses",
    {
        "endpoint": "string",
        "response_id": "bigint",
        "position": "int",
        "ticker": "string",
        "reason": "string",
        "raw": "string",
    },
    TableConstraints(key=("endpoint", "response_id", "position")),
)
