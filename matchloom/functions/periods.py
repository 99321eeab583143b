"""Helpers for UTC timestamps, months and seasons.

Input times are `timestamp_ntz` values or epoch seconds. They are never converted to time-zone-aware timestamps, so
the session time zone cannot shift a row into a different month.
"""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression, as_column

HOUR_S = 3_600
DAY_S = 86_400
MICROS = 1_000_000
SEASON_MONTHS = 4

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_month(text: str) -> date:
    """Parse `YYYYMM` or `YYYY-MM` and return the first day of that month."""
    match = re.fullmatch(r"([1-9][0-9]{3})-?(0[1-9]|1[0-2])", text)
    if not match:
        raise ValueError(f"not a month of the form YYYYMM or YYYY-MM: {text!r}")
    return date(int(match[1]), int(match[2]), 1)


def timestamp_of(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_units(timestamp: Expression, units_per_second: int = 1) -> Column:
    """Convert a timestamp to epoch time in units of `1 / units_per_second` seconds, rounding down."""
    seconds = (as_column(timestamp) - F.expr(_EPOCH)).cast("decimal(18,6)")
    return F.floor(
        seconds if units_per_second == 1 else seconds * units_per_second
    ).cast("bigint")


def utc_date(epoch_seconds: Expression) -> Column:
    """Convert epoch seconds to a UTC date, or null if the value is out of range."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_seconds) / DAY_S).try_cast("int")
    )


def day_start_epoch(day: Expression) -> Column:
    """Return midnight UTC on the given date in epoch seconds."""
    return F.unix_date(as_column(day)).cast("bigint") * DAY_S


def month_start(timestamp: Expression) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_of(timestamp: Expression) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return F.substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def season_of(month: Expression) -> Column:
    """Map a `YYYY-MM` month to its four-month season, e.g. `YYYY-S1` for January to April."""
    month = as_column(month)
    season_number = F.ceil(F.substring(month, -2, 2).try_cast("int") / SEASON_MONTHS)
    return F.concat_ws(
        "-S", F.substring_index(month, "-", 1), season_number.cast("string")
    )


def periods_of(month: Expression) -> Column:
    """Return an array of a month's aggregation periods: the month itself and its season."""
    return F.array(as_column(month), season_of(month))


def hour_label(epoch_seconds: Expression) -> Column:
    """The hour of an epoch second as a folder name, such as `2024-10-02--09`."""
    epoch_seconds = as_column(epoch_seconds)
    hour = F.floor(F.pmod(epoch_seconds, F.lit(DAY_S)) / HOUR_S)
    return F.concat_ws(
        "--",
        utc_date(epoch_seconds).cast("string"),
        F.lpad(hour.cast("string"), 2, "0"),
    )
