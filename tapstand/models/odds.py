"""Interpretable logistic regression that reports one odds ratio per term."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, exp, lit

from tapstand.functions import column
from tapstand.operators.cleaning import cast_to_string
from tapstand.operators.reshape import text_frequencies
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import WEIGHT, aggregate_weights
from tapstand.sources.scratch import checkpoint
from tapstand.sources.tables import create_small_df

MAX_TERMS = 100_000

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def odds_ratios(
    df: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a logistic regression on a 0/1 outcome and return the adjusted odds ratio per ``term``.

    Terms are ``intercept``, the unscaled ``numeric`` columns, and ``column=value`` for every
    category except a column's most frequent, which is the baseline. The fit minimises the summed
    log loss plus ``penalty / 2`` times the squared coefficients. This L2 penalty keeps the
    coefficient finite for a category with a single outcome. Rows with missing values are dropped,
    and the result is empty unless both outcomes occur.
    """
    model_cols = [outcome, *numeric, *categorical]
    weighted_df = checkpoint(
        aggregate_weights(
            drop_null_keys(cast_to_string(df, categorical), model_cols), *model_cols
        )
    )
    counts = _count_levels(weighted_df, [outcome, *categorical])
    coefficients = []
    if len(counts[outcome]) == 2:
        levels = {
            c: _order_levels_baseline_last(counts[c])
            for c in categorical
            if len(counts[c]) > 1
        }
        # MLlib minimises the mean loss, so the penalty on the sum is divided by the row count.
        model = LogisticRegression(
            regParam=penalty / sum(counts[outcome].values()),
            standardization=False,
            weightCol=WEIGHT,
            tol=1e-14,
            maxIter=1000,
        ).fit(_build_design_matrix(weighted_df, outcome, numeric, levels))
        indicators = [
            f"{c}={value}" for c, values in levels.items() for value in values[:-1]
        ]
        terms = ["intercept", *numeric, *indicators]
        coefficients = zip(terms, [model.intercept, *model.coefficients.toArray()])
    coefficients_df = create_small_df(
        df.sparkSession, coefficients, _COEFFICIENTS_SCHEMA
    )
    return coefficients_df.select("term", exp("coefficient").alias("odds_ratio"))


def _count_levels(
    weighted_df: DataFrame, cols: Sequence[str]
) -> dict[str, dict[str, int]]:
    rows = text_frequencies(weighted_df, cols).limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} terms; collapse rare categories first")
    return {
        c: {row.value: row[WEIGHT] for row in rows if row.column_name == c}
        for c in cols
    }


def _order_levels_baseline_last(counts: dict[str, int]) -> list[str]:
    baseline = min(counts, key=lambda value: (-counts[value], value))
    return [*sorted(set(counts) - {baseline}), baseline]


def _build_design_matrix(
    weighted_df: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    levels: dict[str, list[str]],
) -> DataFrame:
    """Assemble ``features``: numeric columns, then one-hot categories with the last level dropped."""
    input_cols = [f"number{i}" for i in range(len(numeric))]
    string_cols = [f"text{i}" for i in range(len(levels))]
    # MLlib names each indicator after its level and rejects an empty name, hence the prefix.
    prefixed = [concat(lit("="), column(name)) for name in levels]
    design_df = weighted_df.select(
        column(outcome).cast("double"), WEIGHT, *map(column, numeric), *prefixed
    )
    design_df = design_df.toDF("label", WEIGHT, *input_cols, *string_cols)
    for name, values in zip(string_cols, levels.values()):
        input_cols.append(f"{name}_indicators")
        indexer = StringIndexerModel.from_labels(
            [f"={v}" for v in values], name, f"{name}_code"
        )
        encoder = OneHotEncoder(inputCol=f"{name}_code", outputCol=input_cols[-1])
        design_df = (
            Pipeline(stages=[indexer, encoder]).fit(design_df).transform(design_df)
        )
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        design_df
    )
