"""Time helpers: epoch milliseconds to event-time timestamps, and fixed-offset display texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"


def millis_to_ts(c: Column) -> Column:
    """The instant ``c`` milliseconds after the Unix epoch (Spark TIMESTAMP, shown in the session zone)."""
    return F.timestamp_millis(c)


def ts_to_millis(c: Column) -> Column:
    """Epoch milliseconds of a timestamp; microseconds are truncated."""
    return F.unix_millis(c)


def format_at_offset(ts: Column, offset: str = "+00:00", fmt: str = DISPLAY_FORMAT) -> Column:
    """Format an instant as wall-clock text at a fixed UTC offset such as ``+08:00``; sub-second parts are
    dropped by the pattern, never rounded."""
    local = F.from_utc_timestamp(ts, offset) if offset not in ("+00:00", "Z", "UTC") else ts
    return F.date_format(local, fmt)


def format_millis(c: Column, offset: str = "+00:00", fmt: str = DISPLAY_FORMAT) -> Column:
    return format_at_offset(millis_to_ts(c), offset, fmt)
