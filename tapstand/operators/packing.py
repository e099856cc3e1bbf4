"""Dictionary-encode string columns to reduce shuffle size, and decode them losslessly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, get, isnotnull, when, zip_with

from tapstand.functions import literal_array, look_up_each, quoted, text_array

_SAMPLE_ROWS = 10_000

# Maximum count (per column) and byte length of the values assigned a one-byte code.
_MAX_VALUES = 127
_MAX_VALUE_BYTES = 256


@dataclass(frozen=True)
class Packing:
    """A dictionary encoder that replaces each string column's ``usual`` values with one-byte codes.

    Other values pass through unencoded, so ``usual`` affects only the compression ratio.
    """

    usual: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame) -> "Packing":
        """Build dictionaries for string columns with low cardinality in the table's first rows."""
        cols = [name for name, dtype in df.dtypes if dtype == "string"]
        exprs = [
            f"if(octet_length({c}) <= {_MAX_VALUE_BYTES}, {c}, NULL)"
            for c in quoted(cols)
        ]
        sample = df.selectExpr(*exprs).take(_SAMPLE_ROWS)
        distinct = {
            name: sorted(set(vals) - {None}) for name, vals in zip(cols, zip(*sample))
        }
        return cls(
            {
                name: vals
                for name, vals in distinct.items()
                if 0 < len(vals) <= _MAX_VALUES
            }
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with ``_packed`` codes and any ``_unusual`` raw values."""
        if not self.usual:
            return df
        codes = {
            c: {val: i for i, val in enumerate(vals)} for c, vals in self.usual.items()
        }
        unseen = zip_with(
            text_array(codes), "_packed", lambda v, code: when(code.isNull(), v)
        )
        return (
            df.withColumn("_packed", look_up_each(codes, "tinyint"))
            .withColumn("_unusual", unseen)
            .withColumn(
                "_unusual", when(exists("_unusual", isnotnull), col("_unusual"))
            )
            .drop(*codes)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by ``pack`` and append them last."""
        decoded_cols = {
            name: coalesce(
                get(literal_array(values), col("_packed")[index].cast("int")),
                col("_unusual")[index],
            )
            for index, (name, values) in enumerate(self.usual.items())
        }
        return df.withColumns(decoded_cols).drop("_packed", "_unusual")
