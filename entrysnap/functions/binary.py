"""8-byte big-endian keys and cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_be8(ms: Column) -> Column:
    """A bigint as 8 bytes, big-endian, two's complement."""
    # hex of a bigint is already its two's complement form; pad it to 16 digits.
    return F.unhex(F.lpad(F.hex(ms.cast("bigint")), 16, "0"))


def be8_to_long(cell: Column) -> Column:
    """First 8 bytes of a binary cell as a signed big-endian bigint; null when
    the cell is null or shorter than 8 bytes."""
    # conv to a negative base reads the hex digits as a signed 64-bit value.
    signed = F.conv(F.hex(F.substring(cell, 1, 8)), 16, -10).cast("bigint")
    return F.when(F.length(cell) >= 8, signed)
