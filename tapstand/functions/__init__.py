"""Column expressions. Each takes columns or column names and returns a column."""

from tapstand.functions.columns import (
    column,
    literal_array,
    look_up_each,
    quote,
    quoted,
    text_array,
)
from tapstand.functions.dates import (
    age_at_event,
    age_at_year,
    parse_date,
    utc_day,
    valid_age,
    year_of,
)
from tapstand.functions.intervals import bootstrap_interval, wilson_interval
from tapstand.functions.numbers import (
    cut,
    finite,
    floor_divide,
    log_scale,
    null_outside,
    percent,
)
from tapstand.functions.positions import distance_km, earth_axes, is_located, surface_km
from tapstand.functions.text import (
    flag,
    lowercase,
    parse_boolean,
    parse_double,
    parse_integer,
    plain_name,
    to_numeric,
    value_kind,
)

__all__ = [
    "age_at_event",
    "age_at_year",
    "bootstrap_interval",
    "column",
    "cut",
    "distance_km",
    "earth_axes",
    "finite",
    "flag",
    "floor_divide",
    "is_located",
    "literal_array",
    "log_scale",
    "look_up_each",
    "lowercase",
    "null_outside",
    "parse_boolean",
    "parse_date",
    "parse_double",
    "parse_integer",
    "percent",
    "plain_name",
    "quote",
    "quoted",
    "surface_km",
    "text_array",
    "to_numeric",
    "utc_day",
    "valid_age",
    "value_kind",
    "wilson_interval",
    "year_of",
]
