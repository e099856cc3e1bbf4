"""Parse raw CSV lines into typed rows and report a rejection reason for invalid lines.

The input has one row per line, with at least ``line_no`` and ``line``. Lines are validated
independently, so an unbalanced quote cannot affect adjacent lines and large files can be processed
in parallel. Fields are matched with a regex because Spark's CSV parser silently repairs bad quotes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    forall,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tapstand.functions import (
    column,
    parse_boolean,
    parse_double,
    parse_integer,
    quote,
    value_kind,
)
from tapstand.operators.selection import compute_once
from tapstand.sources.tables import create_small_df

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Tokens that represent a missing value, matching the pandas defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Fast path: most lines are printable ASCII without quotes and can simply be split on commas.
_PLAIN_LINE_PATTERN = r"\A[ !#-~]*+\z"

# An unquoted or quoted RFC 4180 field and its comma. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'\G([^",\r\n]*+|(?:"[^"]*+")++),'

# Control characters that are invalid in any field; tabs and non-ASCII text are allowed. Checking
# for them separately is 10x faster than excluding them in the pattern above.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

_PARSERS = {"bigint": parse_integer, "double": parse_double, "boolean": parse_boolean}


def is_skipped() -> Column:
    """Return a predicate that matches headers and empty lines."""
    return (col("line_no") == 1) | (col("line") == "")


def blank_missing(text: Column) -> Column:
    """Replace any of the ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for unparseable values."""
    parser = _PARSERS.get(data_type.simpleString())
    return parser(text) if parser else text.try_cast(data_type)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: an array of unquoted values (null if missing), or null if malformed."""
    line, raw = col("line"), col("_raw")
    matches = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    matched_df = compute_once(
        lines, "_raw", when(~line.rlike(_PLAIN_LINE_PATTERN), matches)
    )
    # Matching stops at the first syntax error, so only well-formed lines match in full.
    well_formed = (array_join(raw, ",") == line) & ~line.rlike(_CONTROL_CHAR_PATTERN)
    values = when(raw.isNull(), split(line, ",")).when(
        well_formed, transform(raw, _unquote)
    )
    return compute_once(matched_df, "fields", transform(values, blank_missing)).drop(
        "_raw"
    )


def reorder_fields(line: Column, positions: Column) -> Column:
    """Reorder a line's fields by selecting the zero-based ``positions`` in order.

    Lines that are malformed or have the wrong field count are left unchanged, to be rejected later.
    """

    def reorder(raw: Column) -> Column:
        is_valid = (array_join(raw, ",") == line) & (size(raw) == size(positions))
        reordered = transform(positions, lambda pos: get(raw, pos.cast("int")))
        return when(is_valid, array_join(reordered, ",")).otherwise(line)

    matches = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    is_ordered = positions == sort_array(positions)
    return when(is_ordered, line).otherwise(transform(array(matches), reorder)[0])


def validate_lines(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Add the typed columns of ``schema`` and a validation result to each line.

    ``outcome`` is accepted, rejected or skipped. A rejected line gets the first ``reason`` that
    applies: malformed, field_count, missing_id or bad_value. For bad_value, ``column_name`` is the
    first column that failed to parse. Typed values are only meaningful for accepted lines.
    """
    field_exprs = [
        f"get(fields, {i}) AS {quote(name)}" for i, name in enumerate(schema.names)
    ]
    typed_cols = {
        field.name: parse_as(column(field.name), field.dataType)
        for field in schema
        if field.dataType != StringType()
    }
    parse_failures = [
        when(expr(f"get(fields, {i}) IS NOT NULL AND {quote(name)} IS NULL"), name)
        for i, name in enumerate(schema.names)
        if name in typed_cols
    ]
    reason = (
        when(is_skipped(), None)
        .when(col("fields").isNull(), "malformed")
        .when(size("fields") != len(schema), "field_count")
        .when(get("fields", schema.names.index(key)).isNull(), "missing_id")
        .when(col("_misfit").isNotNull(), "bad_value")
    )
    df = split_fields(lines).selectExpr("*", *field_exprs).withColumns(typed_cols)
    df = compute_once(
        df, "_misfit", coalesce(*parse_failures, lit(None).cast("string"))
    )
    result_cols = {
        "column_name": when(col("reason") == "bad_value", col("_misfit")),
        "outcome": when(is_skipped(), SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED),
    }
    return (
        df.withColumn("reason", reason)
        .withColumns(result_cols)
        .drop("fields", "_misfit")
    )


def records(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return the well-formed lines whose number of ``fields`` matches their ``dataset`` schema."""
    n_columns = coalesce(
        *[when(col("dataset") == name, len(schema)) for name, schema in schemas.items()]
    )
    data_lines = lines.filter(col("dataset").isin(*schemas) & ~is_skipped())
    return split_fields(data_lines).filter(size("fields") == n_columns)


def count_field_kinds(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Count the fields of each ``kind`` per dataset and column, ignoring the declared types."""
    counts = (
        records(lines, schemas)
        .select("dataset", posexplode("fields"))
        .groupBy(
            "dataset",
            (col("pos") + 1).alias("column_no"),
            value_kind("col").alias("kind"),
        )
        .agg(count("*").alias("n"))
    )
    return counts.join(
        broadcast(_build_columns_df(lines, schemas)), ["dataset", "column_no"]
    )


def narrowest_type(kinds: Column) -> Column:
    """Return the first of boolean, bigint, double and string that fits an array of value kinds.

    Columns with only missing values default to double.
    """

    def contains_only(*allowed: str) -> Column:
        return forall(kinds, lambda kind: kind.isin("missing", *allowed))

    return (
        when(contains_only(), "double")
        .when(contains_only("boolean"), "boolean")
        .when(contains_only("integer"), "bigint")
        .when(contains_only("integer", "float"), "double")
        .otherwise("string")
    )


def infer_types(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Infer each column's type from all of its values, and count its missing values."""
    return (
        count_field_kinds(lines, schemas)
        .unionByName(_build_columns_df(lines, schemas), allowMissingColumns=True)
        .groupBy("dataset", "column_name", "column_no")
        .agg(
            narrowest_type(collect_set("kind")).alias("inferred_type"),
            F.sum(when(col("kind") == "missing", col("n")).otherwise(0)).alias(
                "n_missing"
            ),
        )
    )


def _build_columns_df(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    rows = [
        (dataset, column_no, name)
        for dataset, schema in schemas.items()
        for column_no, name in enumerate(schema.names, start=1)
    ]
    schema = "dataset string, column_no int, column_name string"
    return create_small_df(lines.sparkSession, rows, schema)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
