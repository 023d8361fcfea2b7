"""Time expressions that do not depend on the session time zone: every date,
hour and text here is in UTC, computed from epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def utc_date(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_hour(ms: Column) -> Column:
    return F.pmod(F.floor(ms / MS_PER_HOUR), 24).cast("int")


def utc_window_start(ms: Column, width_ms: int) -> Column:
    """Start of the UTC tumbling window of the given width, as a timestamp."""
    return F.timestamp_millis(F.floor(ms / width_ms) * width_ms)


def utc_hour_start(ms: Column) -> Column:
    return utc_window_start(ms, MS_PER_HOUR)


def _utc_wall_clock(ms: Column) -> Column:
    """The UTC wall-clock time of an instant, as a TIMESTAMP_NTZ."""
    day = utc_date(ms).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                    (F.pmod(ms, MS_PER_DAY) / 1000).cast("decimal(18,6)"))


def audit_date_text(ms: Column) -> Column:
    """Date text like 'Sun Nov 01 09:15:02 UTC 2026'."""
    wall = _utc_wall_clock(ms)
    return F.concat(F.date_format(wall, "EEE MMM dd HH:mm:ss"), F.lit(" UTC "),
                    F.date_format(wall, "yyyy"))


# ISO-8601 date-time: date, 'T', time, optional fraction, optional Z or offset.
ISO_DATETIME = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?"
                r"(Z|[+-]\d{2}:?\d{2})?$")


def iso_datetime_ms(text: Column) -> Column:
    """Epoch ms of an ISO-8601 date-time; 'Z' or a numeric offset is honoured,
    none means UTC, a missing fraction means .000. Null when it does not parse
    or names an impossible date."""
    def part(i):
        return F.regexp_extract(text, ISO_DATETIME, i)
    frac = F.rpad(F.substring(part(7), 2, 3), 3, "0")
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(8,3)")
    zone = part(8)
    tz = (F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
          .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
          .otherwise(zone))
    ts = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                              part(4).cast("int"), part(5).cast("int"), seconds, tz)
    return F.when(text.rlike(ISO_DATETIME), F.unix_millis(ts))
