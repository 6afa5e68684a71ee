"""TIMESTAMP_NTZ arithmetic. Each function takes and returns SQL expression strings.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions give the same result in every time zone.
"""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

MINUTES_PER_DAY = 24 * 60


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, with microsecond precision."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def epoch_minute(timestamp: str) -> str:
    """Return SQL that converts a timestamp to minutes since the Unix epoch, rounded down."""
    return f"(unix_date(date({timestamp})) * {MINUTES_PER_DAY}L + hour({timestamp}) * 60 + minute({timestamp}))"


def minute_start(epoch_minutes: str) -> str:
    """Return SQL that converts minutes since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + {epoch_minutes} * INTERVAL 1 MINUTE)"


def hour_start(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the hour."""
    return minute_start(
        f"(unix_date(date({timestamp})) * {MINUTES_PER_DAY}L + hour({timestamp}) * 60)"
    )
