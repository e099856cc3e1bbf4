"""Expressions for parsing visit dates and calculating pump age."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    raise_error,
    try_subtract,
    unix_micros,
    when,
    year,
)

from tapstand.functions.columns import ColumnOrName, column
from tapstand.functions.numbers import floor_divide, null_outside

MAX_PLAUSIBLE_AGE = 100

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def parse_date(
    text: ColumnOrName, errors: Literal["raise", "coerce"] = "raise"
) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format.

    Invalid values fail the job, or become null with ``errors="coerce"``. Nulls are preserved.
    """
    if errors not in ("raise", "coerce"):
        raise ValueError(f"errors must be 'raise' or 'coerce', not {errors!r}")
    text = column(text)
    parsed_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    if errors == "coerce":
        return parsed_date
    parse_error = raise_error(concat(lit("not a yyyy-MM-dd date: "), text))
    return coalesce(parsed_date, when(text.isNotNull(), parse_error))


def year_of(date: ColumnOrName) -> Column:
    """Extract the year from a date."""
    return year(column(date))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor_divide(unix_micros(column(timestamp)), _MICROSECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def age_at_year(built: ColumnOrName, as_of: int = 2026) -> Column:
    """Return the years from ``built`` to ``as_of``. The sentinel year 0 is used as is."""
    return try_subtract(lit(as_of), column(built))


def age_at_event(event_date: ColumnOrName, built: ColumnOrName) -> Column:
    """Return the year of ``event_date`` minus ``built``, or null for the sentinel year 0."""
    return try_subtract(year_of(event_date), nullif(column(built), lit(0)))


def valid_age(event_date: ColumnOrName, built: ColumnOrName) -> Column:
    """Return ``age_at_event`` if it is in the plausible range of 0 to 100 years, otherwise null."""
    return null_outside(age_at_event(event_date, built), 0, MAX_PLAUSIBLE_AGE)
