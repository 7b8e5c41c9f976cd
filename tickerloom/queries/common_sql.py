"""DuckDB expressions shared by the reference SQL queries."""

FIXED_NOW = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
IN_LOOKBACK = "bar_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_symbol(symbol: str) -> str:
    return f"upper({strip_whitespace(symbol)})"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def rounded(value: str, scale: int) -> str:
    return f"CAST(round(CAST(printf('%.14e', {value}) AS DECIMAL(38, 20)), {scale}) AS DOUBLE)"


def percent(fraction: str, scale: int = 2) -> str:
    return rounded(f"{fraction} * 100", scale)


def classify_strength(daily_return: str) -> str:
    return (
        f"CASE WHEN abs({daily_return}) >= 0.06 THEN 'strong'"
        f" WHEN abs({daily_return}) >= 0.03 THEN 'material' ELSE 'routine' END"
    )


def try_parse_json(text: str) -> str:
    """Build an expression that parses `text` as JSON, yielding null if it is invalid."""
    return f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def select_requests(*request_types: str) -> str:
    """Select distinct requests of the given types, with the normalized symbol as `clean`."""
    quoted_types = ", ".join(f"'{request_type}'" for request_type in request_types)
    return (
        f"(SELECT DISTINCT *, {normalize_symbol('symbol')} AS clean"
        f" FROM user_requests WHERE request_type IN ({quoted_types}))"
    )
