"""Column expressions shared by the operators. All are built from Spark's
built-in functions, so they run inside whole-stage code generation."""

from entrysnap.functions.binary import be8_to_long, long_to_be8
from entrysnap.functions.text import normalize_payload, root_local_name, utf8_text
from entrysnap.functions.timecols import (
    audit_date_text,
    epoch_ms,
    iso_datetime_ms,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_window_start,
)

__all__ = [
    "audit_date_text", "be8_to_long", "epoch_ms", "iso_datetime_ms", "long_to_be8",
    "normalize_payload", "root_local_name", "utc_date", "utc_hour", "utc_hour_start",
    "utc_window_start", "utf8_text",
]
