"""Apply add, preset and removal events to the watchlist.

A key's final state depends on only four of its events: the last removal, the last add, the last
add with a price, and the first preset after that removal. All four are aggregates, so the event log
is replayed without a per-key sort, and late or duplicate requests give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit

from tickerloom.functions.text import clean_symbol
from tickerloom.operators.joins import anti_join_keys, salted_join
from tickerloom.operators.ranking import first_per_key, with_running_aggregates
from tickerloom.operators.symbols import is_web_add, validate_symbols
from tickerloom.schemas import WATCHLIST

KEY = WATCHLIST.key

_EVENT_COLUMNS = [*KEY, "request_type", "requested_at", "request_id"]
_SEQUENCE_EXPR = "struct(requested_at, request_id)"


def rejected_symbols(requests: DataFrame, *request_types: str) -> DataFrame:
    """Return requests of the given types that fail symbol validation, with the `reason`."""
    return _validate_requests(requests, *request_types).filter("NOT accepted")


def _validate_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    return validate_symbols(requests.filter(col("request_type").isin(*request_types)))


def _priced_events(valid_requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert requests to events, giving each web add the `price` of the latest preceding quote.

    This as-of join is a running maximum over each symbol's quotes and requests in time order.
    """
    quote_events = quotes.selectExpr(
        "symbol",
        "fetched_at AS requested_at",
        "struct(fetched_at, response_id, price) AS quote",
    )
    web_adds = valid_requests.filter(is_web_add()).select(*_EVENT_COLUMNS)
    timeline = web_adds.distinct().unionByName(quote_events, allowMissingColumns=True)
    partition_keys = web_adds.select("symbol").union(quotes.select("symbol"))
    # A quote has a null request id, so it sorts before requests with the same timestamp.
    order = ["requested_at", "request_id", "quote.response_id"]
    priced = with_running_aggregates(
        timeline, ["symbol"], order, F.max, {"newest": col("quote")}, partition_keys
    )
    return (
        priced.filter("request_id IS NOT NULL")
        .select(*_EVENT_COLUMNS, "newest.price")
        .unionByName(
            valid_requests.filter(~is_web_add()).select(*_EVENT_COLUMNS),
            allowMissingColumns=True,
        )
    )


def add_events(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the valid add events with their prices."""
    return _priced_events(
        _validate_requests(requests, "add_symbol").filter("accepted"), quotes
    )


def preset_events(requests: DataFrame) -> DataFrame:
    """Return the valid preset events, which add a symbol only if it is absent."""
    return (
        _validate_requests(requests, "preset_symbol")
        .filter("accepted")
        .select(*_EVENT_COLUMNS)
    )


def removal_events(requests: DataFrame) -> DataFrame:
    """Return the removal events. Symbols are normalized but not validated."""
    removals = requests.filter("request_type = 'remove_symbol'")
    return removals.withColumn("symbol", clean_symbol("symbol")).select(*_EVENT_COLUMNS)


def request_events(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert all requests that can change the watchlist to events."""
    with_symbol = requests.filter("symbol IS NOT NULL")
    validated = _validate_requests(
        with_symbol, "add_symbol", "preset_symbol", "remove_symbol"
    )
    return _priced_events(
        validated.filter("accepted OR request_type = 'remove_symbol'"), quotes
    )


def stored_events(watchlist: DataFrame) -> DataFrame:
    """Convert existing rows to events of type 'stored', which precede every request."""
    return watchlist.selectExpr(
        *KEY,
        "'stored' AS request_type",
        "updated_at AS requested_at",
        "bigint(NULL) AS request_id",
        "latest_price AS price",
    )


def _latest_sequence(request_type: str) -> Column:
    return expr(f"max({_SEQUENCE_EXPR}) FILTER (WHERE request_type = '{request_type}')")


def _latest_price() -> Column:
    return expr(
        f"max(struct({_SEQUENCE_EXPR} AS sequence, price))"
        " FILTER (WHERE request_type = 'add_symbol' AND price IS NOT NULL)"
    )


def apply_adds(watchlist: DataFrame, adds: DataFrame) -> DataFrame:
    """Upsert the added keys. An add without a price keeps the stored price."""
    changes = adds.groupBy(*KEY).agg(
        _latest_price()["price"].alias("price"),
        F.max("requested_at").alias("requested_at"),
    )
    return watchlist.join(changes, KEY, "full").select(
        *KEY,
        coalesce("price", "latest_price").alias("latest_price"),
        coalesce("requested_at", "updated_at").alias("updated_at"),
    )


def absent_presets(watchlist: DataFrame, presets: DataFrame) -> DataFrame:
    """Return a new row with a null price for each preset key missing from the watchlist."""
    earliest_presets = presets.groupBy(*KEY).agg(
        F.min("requested_at").alias("updated_at")
    )
    missing = earliest_presets.join(watchlist, KEY, "left_anti")
    null_price = lit(None).cast(WATCHLIST.columns["latest_price"])
    return missing.select(*KEY, null_price.alias("latest_price"), "updated_at")


def apply_removals(watchlist: DataFrame, removals: DataFrame) -> DataFrame:
    """Delete the rows whose key appears in `removals`."""
    return anti_join_keys(watchlist, removals.select(*KEY))


def _drop_superseded_presets(events: DataFrame, *request_types: str) -> DataFrame:
    """Drop presets superseded by a later event of the given types for the same key."""
    is_preset = col("request_type") == "preset_symbol"
    overrides = events.filter(col("request_type").isin(*request_types))
    latest_overrides = overrides.groupBy(*KEY).agg(
        expr(f"max({_SEQUENCE_EXPR}) AS overridden")
    )
    presets = salted_join(
        events.filter(is_preset),
        latest_overrides,
        KEY,
        spread_by="request_id",
        how="left",
    )
    active_presets = presets.filter(
        f"overridden IS NULL OR {_SEQUENCE_EXPR} > overridden"
    ).drop("overridden")
    return events.filter(~is_preset).unionByName(active_presets)


def compact_events(events: DataFrame) -> DataFrame:
    """Keep only events that determine the current state, or could once late events arrive.

    All active presets are retained, because a late removal may still fall between two of them.
    """
    dedup_keys = [*KEY, "request_type", isnull("price")]
    dedup_keys.append(expr("IF(request_type = 'preset_symbol', request_id, NULL)"))
    active_events = _drop_superseded_presets(events, "add_symbol", "remove_symbol")
    return first_per_key(
        active_events, dedup_keys, [desc("requested_at"), desc("request_id")]
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Return the watchlist state after all events, in order of request time and id.

    `events` is read several times, so it should be a scan or a checkpoint.
    """
    aggregated = (
        _drop_superseded_presets(events, "remove_symbol")
        .groupBy(*KEY)
        .agg(
            _latest_sequence("remove_symbol").alias("removed"),
            _latest_sequence("add_symbol").alias("added"),
            _latest_price().alias("priced"),
            expr(
                "min(requested_at) FILTER (WHERE request_type = 'preset_symbol') AS preset_at"
            ),
            expr(
                "max(struct(requested_at, price)) FILTER (WHERE request_type = 'stored') AS stored"
            ),
        )
    )
    after_removals = aggregated.selectExpr(
        *KEY,
        "preset_at",
        "IF(removed IS NULL, stored, NULL) AS stored",
        "IF(removed IS NULL OR added > removed, added.requested_at, NULL) AS added_at",
        "IF(removed IS NULL OR priced.sequence > removed, priced.price, NULL) AS price",
    )
    active_rows = after_removals.filter(
        "stored IS NOT NULL OR coalesce(added_at, preset_at) IS NOT NULL"
    )
    return active_rows.selectExpr(
        *KEY,
        "coalesce(price, stored.price) AS latest_price",
        "coalesce(added_at, IF(stored IS NULL, preset_at, stored.requested_at)) AS updated_at",
    )
