"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_extract,
    translate,
    try_make_timestamp,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# An ISO 8601 calendar date with an optional time and offset. The groups are year, month, day,
# hour, minute, seconds (to the microsecond) and offset.
_ISO_8601 = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d(?:[.,]\d{1,6})?)(?:(?<=[.,]\d{6})\d+)?)?)?"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?)?\z"
)

# Fast path: nearly all timestamps use this format, which a cast parses correctly and much faster.
_CANONICAL_UTC_PATTERN = r"^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def instant(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset.

    Returns null for malformed text and invalid dates. A plain cast would also accept a year or a
    time on its own, and would use the session time zone for text without an offset.
    """

    def extract_group(group: int, default: str | None = None) -> Column:
        value = nullif(regexp_extract(text, _ISO_8601, group), lit(""))
        return coalesce(value, lit(default)) if default else value

    year, month, day = (extract_group(group).cast("int") for group in (1, 2, 3))
    hour, minute = (extract_group(group, "0").cast("int") for group in (4, 5))
    seconds = translate(extract_group(6, "0"), ",", ".").cast("decimal(16,6)")
    fallback = try_make_timestamp(
        year, month, day, hour, minute, seconds, extract_group(7, "Z")
    )
    return when(
        text.rlike(_CANONICAL_UTC_PATTERN), text.try_cast("timestamp")
    ).otherwise(fallback)
