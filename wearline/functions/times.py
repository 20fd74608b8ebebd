"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    lpad,
    pmod,
    substring_index,
    trunc,
)

from wearline.functions import ColumnOrName, as_column

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = HOUR // MICROSECOND
_EPOCH = "1970-01-01"


def timestamp_literal(value: str | date | datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal from a timedelta."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECOND")


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of whole units from `start` to `end`, truncated towards zero."""
    return call_function(
        "div", as_column(end) - as_column(start), interval_literal(unit)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return whole_units_between(start, end, MICROSECOND) / MICROS_PER_HOUR


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return whole_units_between(timestamp_literal(_EPOCH), time, MICROSECOND)


def hour_floor(time: ColumnOrName) -> Column:
    """Round a timestamp down to the hour."""
    return as_column(time) - interval_literal(MICROSECOND) * pmod(
        epoch_micros(time), lit(MICROS_PER_HOUR)
    )


def hour_ceiling(time: ColumnOrName) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    return as_column(time) + interval_literal(MICROSECOND) * pmod(
        -epoch_micros(time), lit(MICROS_PER_HOUR)
    )


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(truncate_to_day(time), "month")


def format_date(time: ColumnOrName) -> Column:
    """Format a timestamp or date as yyyy-MM-dd."""
    return truncate_to_day(time).cast("string")


def month_label(time: ColumnOrName) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return substring_index(format_date(time), "-", 2)


def clock_label(time: ColumnOrName) -> Column:
    """Format the time of day as HH:mm."""
    hour, minute = (
        lpad(extract_fn(time).cast("string"), 2, "0")
        for extract_fn in (F.hour, F.minute)
    )
    return concat(hour, lit(":"), minute)


def combine_date_and_time(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and an HH:mm string into a timestamp."""
    return concat(format_date(day), lit(" "), time_of_day).cast("timestamp_ntz")
