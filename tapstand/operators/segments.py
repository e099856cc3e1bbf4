"""Compare counts, means and outcome rates across groups of rows.

Rows with a missing grouping key are excluded unless ``dropna`` is false.
``classes`` maps a short name, used in result columns, to a label. Ranking ties are broken by key
in ascending order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    desc,
    grouping_id,
    lit,
    rint,
    xxhash64,
)

from tapstand.functions import (
    bootstrap_interval,
    column,
    literal_array,
    percent,
    quoted,
    wilson_interval,
)
from tapstand.operators.joins import filter_by_keys, join_lookup, with_group_totals
from tapstand.operators.ordering import top_rows, with_place
from tapstand.operators.reshape import pivot_table, text_frequencies
from tapstand.operators.selection import drop_null_keys, nan_to_null
from tapstand.operators.weights import (
    WEIGHT,
    weighted_count,
    weighted_mean,
    aggregate_weights,
)
from tapstand.sources.scratch import broadcast_if_small, checkpoint

Classes = Mapping[str, object]

MIN_SUPPORT = 50


def combination_counts(
    df: DataFrame, cols: Sequence[str], dropna: bool = True
) -> DataFrame:
    """Return the row count ``n`` for each observed combination of values."""
    cleaned_df = drop_null_keys(df, cols) if dropna else nan_to_null(df)
    return aggregate_weights(cleaned_df, *cols).withColumnRenamed(WEIGHT, "n")


def count_by(df: DataFrame, col: str, hue: str, dropna: bool = True) -> DataFrame:
    """Count rows by ``col`` and ``hue``, as needed for a grouped count plot."""
    return combination_counts(df, [col, hue], dropna)


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Return each value's count and percentage (to two decimals), most frequent first."""
    counts = with_group_totals(
        combination_counts(df, [col], dropna), [], _total=F.sum("n")
    )
    shares = counts.select(
        column(col), "n", percent("n", "_total", decimals=2).alias("pct")
    )
    return with_place(shares, [desc("n"), col])


def top_values(df: DataFrame, cols: Sequence[str], n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent non-null values of each column, as strings."""
    counts = (
        text_frequencies(df, cols)
        .filter("value IS NOT NULL")
        .withColumnRenamed(WEIGHT, "n")
    )
    return top_rows(counts, [desc("n"), "value"], n, by=["column_name"])


def filter_top(df: DataFrame, col: str, top_n: int = 5) -> DataFrame:
    """Keep the rows whose value is among the ``top_n`` most frequent."""
    top_keys = (
        combination_counts(df, [col]).orderBy(desc("n"), column(col)).limit(top_n)
    )
    return filter_by_keys(df, broadcast(top_keys), [col])


def min_support(
    df: DataFrame, keys: Sequence[str], min_count: int = MIN_SUPPORT
) -> DataFrame:
    """Keep the rows of groups with at least ``min_count`` rows, so their rates are reliable."""
    supported_keys = (
        combination_counts(df, keys).filter(F.col("n") >= min_count).drop("n")
    )
    return join_lookup(df, supported_keys, keys).select(quoted(df.columns))


def group_mean(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's row count ``n`` and ``mean_<value>``. The mean skips missing values."""
    return (
        drop_null_keys(df, keys)
        .groupBy(quoted(keys))
        .agg(
            weighted_count(df).alias("n"),
            weighted_mean(df, column(value)).alias(f"mean_{value}"),
        )
    )


def pivot_mean(
    df: DataFrame,
    row: str,
    col: str,
    value: str,
    decimals: int | None = None,
    headings: Sequence | None = None,
) -> DataFrame:
    """Build a pivot table of means. Empty cells are null, not 0."""
    mean = column(f"mean_{value}")
    if decimals is not None:
        mean = rint(mean * 10**decimals) / 10**decimals
    means_df = group_mean(df, [row, col], value).withColumn("_mean", mean)
    if headings is None:
        means_df = checkpoint(means_df)
    return pivot_table(means_df, [row], col, "_mean", fill=None, headings=headings)


def class_counts(
    df: DataFrame, keys: Sequence[str], target: str, classes: Classes
) -> DataFrame:
    """Count total (``n``), labelled (``n_labelled``) and per-class (``n_<class>``) rows by key."""
    label = column(target)
    return (
        drop_null_keys(df, keys)
        .groupBy(quoted(keys))
        .agg(
            weighted_count(df).alias("n"),
            weighted_count(df, label.isNotNull()).alias("n_labelled"),
            *[
                weighted_count(df, label == value).alias(f"n_{name}")
                for name, value in classes.items()
            ],
        )
    )


def class_percentages(classes: Classes, total_col: str) -> list[Column]:
    """Build ``pct_<class>`` columns from ``class_counts``, as percentages of ``total_col``."""
    return [percent(f"n_{name}", total_col).alias(f"pct_{name}") for name in classes]


def interaction_rates(
    df: DataFrame, row: str, col: str, target: str, classes: Classes
) -> DataFrame:
    """Return class percentages per observed value pair, counting unlabelled rows in the total."""
    counts = class_counts(df, [row, col], target, classes)
    return counts.select(*quoted([row, col]), "n", *class_percentages(classes, "n"))


def status_scorecard(
    df: DataFrame,
    by: str,
    target: str,
    classes: Classes,
    sort_class: str,
    min_count: int = MIN_SUPPORT,
) -> DataFrame:
    """Rank groups of at least ``min_count`` rows by the share of their labels in ``sort_class``."""
    scores = (
        class_counts(df, [by], target, classes)
        .filter((F.col("n") >= min_count) & (F.col("n_labelled") > 0))
        .select(
            column(by),
            F.col("n").alias("n_points"),
            "n_labelled",
            *class_percentages(classes, "n_labelled"),
        )
    )
    return with_place(scores, [column(f"pct_{sort_class}").desc(), by])


def crosstab_many(
    df: DataFrame, cols: Sequence[str], target: str, classes: Classes, sort_by: str
) -> DataFrame:
    """Return class percentages for each value of each feature, lowest ``sort_by`` share first."""
    return crosstab_stacked(
        text_frequencies(df, cols, [target]), target, classes, sort_by
    )


def crosstab_stacked(
    long_df: DataFrame, target: str, classes: Classes, sort_by: str
) -> DataFrame:
    """Compute ``crosstab_many`` on a DataFrame that is already in long format."""
    labelled_df = drop_null_keys(long_df, [target]).withColumnRenamed(
        "column_name", "feature"
    )
    shares = class_counts(labelled_df, ["feature", "value"], target, classes).select(
        "feature", "value", "n", *class_percentages(classes, "n")
    )
    return with_place(shares, [f"pct_{sort_by}", "value"], by=["feature"])


def crosstab_share(
    df: DataFrame, features: Sequence[str], col: str, scale: float = 1
) -> DataFrame:
    """Cross-tabulate each of ``features`` against ``col``, filling empty cells with 0.

    For each feature value, ``share`` sums to ``scale``.
    """
    counts = checkpoint(
        drop_null_keys(
            text_frequencies(df, features, [col]), ["value", col]
        ).withColumnsRenamed({"column_name": "feature", WEIGHT: "n"})
    )
    totals = counts.groupBy("feature", "value").agg(F.sum("n").alias("_total"))
    col_values = broadcast_if_small(counts.select("feature", column(col)).distinct())
    n = coalesce(F.sum("n"), lit(0))
    return (
        totals.join(col_values, "feature")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("feature", "value", column(col))
        .agg(n.alias("n"), (n / F.max("_total") * scale).alias("share"))
    )


def class_rollup(
    df: DataFrame,
    levels: Sequence[str],
    target: str,
    classes: Classes,
    top: str = "all",
) -> DataFrame:
    """Roll up class counts to every ``level`` of a hierarchy, naming the grand total ``top``.

    Rolled-up keys are null. Only the finest level scans the input; the others are summed from it.
    """
    count_cols = ["n", *[f"n_{name}" for name in classes]]
    depth = len(levels) - bit_count(grouping_id())
    return (
        class_counts(df, levels, target, classes)
        .rollup(*quoted(levels))
        .agg(
            literal_array([top, *levels])[depth].alias("level"),
            *[F.sum(column(name)).alias(name) for name in count_cols],
        )
        .select("level", *quoted([*levels, *count_cols]))
    )


def outcome_rate(
    df: DataFrame, keys: Sequence[str], target: str, positive: object
) -> DataFrame:
    """Return the fraction of each group's rows with the ``positive`` label, highest first.

    All other labels, including missing ones, count as negative.
    """
    return with_place(
        _outcome_counts(df, keys, target, positive), [desc("rate"), *keys]
    )


def outcome_rate_ci(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    positive: object,
    level: float = 0.95,
) -> DataFrame:
    """Return ``outcome_rate`` with a Wilson score confidence interval."""
    rates = outcome_rate(df, keys, target, positive)
    rates_with_ci = rates.withColumn("_ci", wilson_interval("n_positive", "n", level))
    return rates_with_ci.select(
        *quoted(keys), "n", "n_positive", "rate", "_ci.*", "place"
    )


def outcome_rate_bootstrap(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    positive: object,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's rate with a bootstrap interval, seeded by key for reproducibility."""
    group_seed = xxhash64(lit(seed), *quoted(keys))
    rates_with_ci = _outcome_counts(df, keys, target, positive).withColumn(
        "_ci", bootstrap_interval("n_positive", "n", group_seed, level, resamples)
    )
    return rates_with_ci.select(*quoted(keys), "n", "n_positive", "rate", "_ci.*")


def top_segments(
    df: DataFrame, keys: Sequence[str], target: str, positive: object, n: int = 10
) -> DataFrame:
    """Return the ``n`` groups with the highest ``outcome_rate``, regardless of group size."""
    return top_rows(
        _outcome_counts(df, keys, target, positive), [desc("rate"), *keys], n
    )


def _outcome_counts(
    df: DataFrame, keys: Sequence[str], target: str, positive: object
) -> DataFrame:
    counts = class_counts(df, keys, target, {"positive": positive}).drop("n_labelled")
    return counts.withColumn("rate", F.col("n_positive") / F.col("n"))
