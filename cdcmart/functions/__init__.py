"""Scalar column expressions shared by every layer; all are built-in Spark expressions."""

from cdcmart.functions.columns import (
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    half_up_pct,
    null_safe_equal_columns,
    parse_envelope,
    parse_object,
    utc_day_of_ms,
    utc_hour,
    utc_window_start,
    utf8_text,
)
from cdcmart.functions.names import normalize_name

__all__ = [
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "half_up_pct",
    "normalize_name",
    "null_safe_equal_columns",
    "parse_envelope",
    "parse_object",
    "utc_day_of_ms",
    "utc_hour",
    "utc_window_start",
    "utf8_text",
]
