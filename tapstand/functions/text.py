"""String expressions, including strict parsers.

Spark's built-in casts trim their input and accept values such as ``1d``, ``Infinity`` and ``yes``.
These parsers validate the format first and return null for invalid input.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, octet_length, translate, trim, when

from tapstand.functions.columns import ColumnOrName, column
from tapstand.functions.numbers import finite

_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def lowercase(text: ColumnOrName) -> Column:
    """Convert text to lowercase without trimming it."""
    return lower(column(text))


def plain_name(name: ColumnOrName) -> Column:
    """Normalise a name by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(column(name)), string.ascii_uppercase, string.ascii_lowercase)


def flag(source: ColumnOrName, value: object) -> Column:
    """Return 1 if the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return column(source).eqNullSafe(value).cast("int")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, _BOOLEAN_PATTERN, "boolean")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "long")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return finite(_cast_if_matches(text, _DECIMAL_PATTERN, "double"))


def to_numeric(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, then apply ``parse_double``."""
    return parse_double(trim(column(text)))


def value_kind(text: ColumnOrName) -> Column:
    """Infer the type of a raw string value: missing, boolean, integer, float or string."""
    text = column(text)
    # Cheap prechecks skip the regexes for most words: signs, "." and digits all sort before ":".
    may_be_number = text < ":"
    may_be_boolean = octet_length(text).between(4, 5)
    return (
        when(text.isNull(), "missing")
        .when(may_be_number & parse_integer(text).isNotNull(), "integer")
        .when(may_be_number & parse_double(text).isNotNull(), "float")
        .when(may_be_boolean & parse_boolean(text).isNotNull(), "boolean")
        .otherwise("string")
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))
