"""Date handling for invoice lines.

Invoice dates arrive as text in one of two export formats. Both are read
as zone-less local times, so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
US_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
US_FORMAT = "M/d/yyyy H:mm"

MICROS_PER_DAY = 86_400_000_000


def parse_invoice_ts(text: Column, strict: bool = True) -> Column:
    """Invoice date text to ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy H:mm`` (one- or two-digit
    month, day and hour; seconds default to 0). Null stays null. With
    ``strict`` a non-null text that fits neither format fails the job instead
    of being guessed; otherwise it becomes null.
    """
    iso = F.to_timestamp_ntz(text, F.lit(ISO_FORMAT))
    us = F.to_timestamp_ntz(text, F.lit(US_FORMAT))
    fallback = (
        F.raise_error(F.concat(F.lit("unreadable invoice date: "), text)).cast("timestamp_ntz")
        if strict
        else F.lit(None).cast("timestamp_ntz")
    )
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(text.rlike(ISO_PATTERN), iso)
        .when(text.rlike(US_PATTERN), us)
        .otherwise(fallback)
    )


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Rounds toward minus infinity, so a negative span of half a day gives -1.
    Unlike ``datediff`` it ignores calendar boundaries: 23:00 to 01:00 the
    next day is 0 days.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def plus_one_day(ts: Column) -> Column:
    """The same time of day one day later."""
    return ts + F.expr("INTERVAL 1 DAY")
