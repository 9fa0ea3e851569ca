"""Conversions between timestamps and epoch numbers (UTC, independent of the session zone)."""

from pyspark.sql import Column, functions as F

UNITS = ("ms", "s")


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 UTC, rounded down."""
    return F.unix_millis(ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down."""
    return F.unix_seconds(ts)


def epoch_text_to_timestamp(text: Column, unit: str = "ms") -> Column:
    """Timestamp of epoch `text` in `unit` ('ms' or 's'); NULL when it is not an integer."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    number = F.when(F.trim(text).rlike(r"^[+-]?\d+\z"), F.trim(text).try_cast("long"))
    return F.timestamp_millis(number) if unit == "ms" else F.timestamp_seconds(number)
