"""Date and timestamp expressions, all independent of the session time zone."""

from touchline.functions.numbers import floor_div
from touchline.functions.sql import quote

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_FRAGMENT = r"([01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = quote(rf"\A{_DATE_FRAGMENT}\z")
_TIMESTAMP_PATTERN = quote(
    rf"\A{_DATE_FRAGMENT}T{_HOUR_MINUTE_FRAGMENT}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE_FRAGMENT})?\z"
)


def parse_date(text: str) -> str:
    """Parse a `yyyy-MM-dd` date, returning null if invalid. A plain cast would also accept a bare year."""
    return f"IF({text} RLIKE {_DATE_PATTERN}, try_cast({text} AS DATE), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp with optional fraction and offset, returning null if invalid.

    Fractional seconds are truncated to microseconds, and a timestamp without an offset is treated as UTC.
    """
    return f"""CASE
        WHEN NOT {text} RLIKE {_TIMESTAMP_PATTERN} THEN NULL
        WHEN endswith({text}, 'Z') THEN try_cast({text} AS TIMESTAMP)
        WHEN substr({text}, -6, 1) IN ('+', '-')
            THEN try_cast(left({text}, length({text}) - 6) || 'Z' AS TIMESTAMP)
                - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)
        ELSE try_cast({text} || 'Z' AS TIMESTAMP)
    END"""


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC calendar date."""
    return f"date_from_unix_date(CAST({floor_div(f'unix_seconds({timestamp})', 86_400)} AS INT))"


def utc_month_index(timestamp: str) -> str:
    """Return a timestamp's UTC calendar month as an index that increases by one each month."""
    return (
        f"(12 * year({to_utc_date(timestamp)}) + month({to_utc_date(timestamp)}) - 1)"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", 1_000_000)


def season_label(start_date: str, end_date: str) -> str:
    """Format a season label, such as 2025/26."""
    return f"format_string('%04d/%02d', year({start_date}), year({end_date}) % 100)"
