"""Build column references and literals that handle special characters safely."""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    from_json,
    get,
    lit,
    size,
    try_element_at,
    zip_with,
)

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a column name with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Quote several column names."""
    return [quote(name) for name in names]


def column(source: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return col(quote(source)) if isinstance(source, str) else source


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def text_array(names: Iterable[str]) -> Column:
    """Cast any number of columns to strings and combine them into an array."""
    cast_exprs = ", ".join(f"string({quote(name)})" for name in names)
    return expr(f"CAST(array({cast_exprs}) AS ARRAY<STRING>)")


def look_up_each(
    lookup_tables: Mapping[str, Mapping[str, object]], value_type: str
) -> Column:
    """Map each named column's string value through its own small lookup table.

    Returns an array with null for missing keys. Spark scans map literals linearly, so tables are
    split into hash buckets. Iterating over the columns, rather than building a lookup expression
    for each, keeps the generated code for wide rows small enough for the JVM to compile.
    """
    bucketed_tables = []
    for table in lookup_tables.values():
        buckets = [{} for _ in range(len(table) // 4 + 1)]
        for key, value in table.items():
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
        bucketed_tables.append(buckets)

    def look_up_key(key: Column, buckets: Column) -> Column:
        bucket_index = crc32(key.cast("binary")) % size(buckets)
        return try_element_at(get(buckets, bucket_index.cast("int")), key)

    column_buckets = literal_array(bucketed_tables, f"array<map<string, {value_type}>>")
    return zip_with(text_array(lookup_tables), column_buckets, look_up_key)
