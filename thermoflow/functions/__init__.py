"""Column expressions for telemetry fields: all built-in Spark functions, no UDFs."""

from .dates import date_parts, format_date, parse_date, parse_date_strict
from .epoch import epoch_millis, epoch_seconds, epoch_text_to_timestamp
from .fields import field, field_count, split_fields
from .geo import EARTH_RADIUS_KM, haversine_km
from .numbers import parse_measure, truncate_runtime

__all__ = [
    "EARTH_RADIUS_KM", "date_parts", "epoch_millis", "epoch_seconds",
    "epoch_text_to_timestamp", "field", "field_count", "format_date",
    "haversine_km", "parse_date", "parse_date_strict", "parse_measure",
    "split_fields", "truncate_runtime",
]
