"""Strict CSV reader for a single table. See ``csv_records`` for directories of mixed uploads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from tapstand.functions import column, literal_array, quote, quoted, value_kind
from tapstand.sources.csv_lines import blank_missing, narrowest_type, parse_as


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, treating ``NA``, ``None`` and similar tokens as null.

    Without a schema, types are inferred from all rows and dates remain strings. With a schema,
    columns are matched by name. The job fails on unparseable values or if headers differ between
    files, even in column order alone. Disable ``multi_line`` to make large files splittable when
    they have no quoted line breaks.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, **strict_options
    )
    string_df = raw_df.withColumns(
        {name: blank_missing(column(name)) for name in raw_df.columns}
    )
    return string_df.select(
        [_parse_strictly(field) for field in schema or infer_schema(string_df)]
    )


def value_type_census(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count the values of each ``kind`` per string column."""
    cols = df.columns if cols is None else cols
    name_col = literal_array(cols)[col("pos")].alias("column_name")
    values_df = df.select(posexplode(array(*quoted(cols))))
    return values_df.groupBy(name_col, value_kind("col").alias("kind")).agg(
        count("*").alias("n")
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema using the narrowest type that fits all values of each string column."""
    kinds_by_column = value_type_census(df).groupBy("column_name")
    column_types = dict(
        kinds_by_column.agg(narrowest_type(collect_set("kind"))).collect()
    )
    fields = [
        f"{quote(name)} {column_types.get(name, 'double')}" for name in df.columns
    ]
    return StructType.fromDDL(", ".join(fields))


def _parse_strictly(field: StructField) -> Column:
    text = column(field.name)
    error_message = concat(
        lit(f"{field.name} is not {field.dataType.simpleString()}: "), text
    )
    parse_error = when(text.isNotNull(), raise_error(error_message))
    return coalesce(parse_as(text, field.dataType), parse_error).alias(field.name)
