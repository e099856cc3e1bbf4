"""Encode categorical features and scale numeric features, fitting on training data only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tapstand.functions import column, finite, literal_array, quoted
from tapstand.operators.cleaning import fill_numeric, stringify
from tapstand.operators.lookup import Lookup
from tapstand.operators.ordering import rank_rows
from tapstand.operators.reshape import text_frequencies
from tapstand.operators.segments import top_values
from tapstand.operators.selection import columns_of_kind
from tapstand.operators.weights import WEIGHT

UNKNOWN_CODE = -1


def fit_ordinal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit a vocabulary that indexes each column's non-null values from 0 in code point order.

    The result has ``column_name``, ``value``, ``code`` and ``n_rows``, the training frequency.
    """
    return assign_codes(text_frequencies(df, cols))


def assign_codes(frequencies: DataFrame) -> DataFrame:
    """Build a ``fit_ordinal`` vocabulary from one weighted row per column and value."""
    ranked_df = rank_rows(
        frequencies.filter("value IS NOT NULL"), ["value"], by=["column_name"]
    )
    return ranked_df.selectExpr(
        "column_name", "value", "place - 1 AS code", f"{WEIGHT} AS n_rows"
    )


class Vocabulary(Lookup):
    """Ordinal encoder and decoder backed by a materialised ``fit_ordinal`` table."""

    def encode(
        self, df: DataFrame, cols: Sequence[str], unknown: int | None = UNKNOWN_CODE
    ) -> DataFrame:
        """Replace strings with their codes, and unseen values and nulls with ``unknown``."""
        encoded_df = self.translate(df, cols, "code")
        return (
            encoded_df if unknown is None else fill_numeric(encoded_df, cols, unknown)
        )

    def decode(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Replace codes with their original strings. Unknown codes become null."""
        return self.translate(df, cols, "value", source="code")


def ordinal_encode(
    df: DataFrame,
    vocabulary: DataFrame,
    cols: Sequence[str],
    unknown: int | None = UNKNOWN_CODE,
) -> DataFrame:
    """Encode columns with a fitted vocabulary. Build a ``Vocabulary`` to reuse it across tables."""
    return Vocabulary(vocabulary).encode(df, cols, unknown)


def encode_features(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert all feature columns except ``keep`` to non-null numeric values.

    Categorical columns are ordinal-encoded with null as its own category. Missing numbers become 0.
    """
    categorical = columns_of_kind(df, "categorical", exclude=keep)
    filled_df = fill_numeric(
        stringify(df, categorical), columns_of_kind(df, "numeric", exclude=keep)
    )
    return vocabulary.encode(filled_df, categorical)


def common_values(
    df: DataFrame, cols: Sequence[str], top_n: int = 10
) -> dict[str, list[str]]:
    """Return each column's ``top_n`` most frequent values, for ``collapse_rare``."""
    rows = top_values(df, cols, top_n).collect()
    return {
        name: [row.value for row in rows if row.column_name == name] for name in cols
    }


def collapse_rare(
    df: DataFrame, common: Mapping[str, Sequence[str]], other: str = "other"
) -> DataFrame:
    """Replace values not in a column's ``common`` list with ``other``, preserving nulls."""
    is_rare = {
        c: ~array_contains(literal_array(values), column(c))
        for c, values in common.items()
    }
    return df.withColumns(
        {c: when(is_rare[c], other).otherwise(column(c)) for c in common}
    )


def fit_scales(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, tuple[float | None, float]]:
    """Compute each column's mean and population standard deviation, for ``standardize``.

    The standard deviation is set to 1 for a constant column. The mean is ``None`` for a column
    with no finite values.
    """
    agg_funcs = (F.min, F.max, avg, stddev_pop)
    finite_df = df.select([finite(name).alias(name) for name in cols])
    stats = finite_df.select(
        [struct(*[f(c) for f in agg_funcs]) for c in quoted(cols)]
    ).first()
    return {
        name: (min_value, 1.0) if min_value == max_value else (mean, stddev)
        for name, (min_value, max_value, mean, stddev) in zip(cols, stats)
    }


def standardize(
    df: DataFrame, scales: Mapping[str, tuple[float | None, float]]
) -> DataFrame:
    """Replace columns with their z-scores. NaN and infinities become null."""
    return df.withColumns(
        {
            name: try_divide(finite(name) - lit(mean), lit(stddev))
            for name, (mean, stddev) in scales.items()
        }
    )
