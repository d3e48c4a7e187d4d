"""Date and time expressions in UTC, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def day_of(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return (
        f"date_from_unix_date(CAST({period_number(timestamp, SECONDS_PER_DAY)} AS INT))"
    )


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return f"CAST(pmod({period_number(timestamp, SECONDS_PER_HOUR)}, 24) AS INT)"


def day_of_week(timestamp: str) -> str:
    """Return the UTC weekday of the timestamp, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({day_of(timestamp)}) - 1)"


def hour_start(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"timestamp_seconds({period_number(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


def start_of_day(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def start_of_week(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"date_sub({day}, weekday({day}))"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def iso_text(timestamp: str) -> str:
    """Format the timestamp as an ISO 8601 string with microsecond precision and a ``Z`` suffix."""
    timestamp_ntz = f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros({timestamp})"
    return f"concat(replace(CAST({timestamp_ntz} AS STRING), ' ', 'T'), 'Z')"
