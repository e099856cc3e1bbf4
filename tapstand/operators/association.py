"""Measure association between columns or with a target, and distribution shift between tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tapstand.functions import column, finite, quoted
from tapstand.operators.cleaning import cast_to_string
from tapstand.operators.joins import union_tagged, with_group_totals
from tapstand.operators.reshape import conditional_frequencies, pad_with_null_rows
from tapstand.operators.segments import MIN_SUPPORT, class_counts
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import (
    WEIGHT,
    weighted_count,
    select_weighted,
    aggregate_weights,
)
from tapstand.sources.scratch import checkpoint
from tapstand.sources.tables import create_small_df


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over rows where both are finite.

    The correlation is null if either column is constant on those rows. ``df`` must be unweighted.
    """
    if WEIGHT in df.columns:
        raise ValueError("correlation_matrix cannot honour row weights")
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = when((col("i") == col("j")) | (F.abs(pearson) > 1), signum(pearson))
    upper_triangle = (
        _column_pairs(df, array(*map(finite, cols)), diagonal=True)
        .groupBy("i", "j")
        .agg(
            count("*").alias("n"),
            when(both_vary, clamped.otherwise(pearson)).alias("correlation"),
        )
    )
    rows = [
        (a, b, min(i, j), max(i, j))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    pairs = create_small_df(
        df.sparkSession, rows, "column_a string, column_b string, i int, j int"
    )
    return (
        pairs.join(broadcast(upper_triangle), ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, ["n"])
    )


def redundant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Check every ordered column pair for a functional dependency of the second on the first.

    ``n_exceptions`` counts the rows whose dependent value is not the most frequent one for their
    determinant value. Rows are aggregated to distinct combinations before columns are paired.
    """
    combinations = aggregate_weights(cast_to_string(df, cols), *cols)
    pair_counts = aggregate_weights(
        _column_pairs(combinations, array(*quoted(cols))), "i", "j", "x", "y"
    )
    both_directions = "inline(array(struct(i, j, x), struct(j AS i, i AS j, y AS x)))"
    exception_counts = (
        pair_counts.selectExpr(both_directions, WEIGHT)
        .groupBy("i", "j", "x")
        .agg(
            F.sum(WEIGHT).alias("rows"),
            (F.sum(WEIGHT) - F.max(WEIGHT)).alias("exceptions"),
        )
        .groupBy("i", "j")
        .agg(F.sum("rows").alias("n_rows"), F.sum("exceptions").alias("n_exceptions"))
    )
    rows = [
        (a, b, i, j) for i, a in enumerate(cols) for j, b in enumerate(cols) if i != j
    ]
    return (
        create_small_df(
            df.sparkSession, rows, "determinant string, dependent string, i int, j int"
        )
        .join(broadcast(exception_counts), ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0)
        .withColumn("is_determined", col("n_exceptions") == 0)
    )


def feature_association(
    df: DataFrame, cols: Sequence[str], target: str, labels: Sequence
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V of each feature against the classes in ``labels``.

    Both are null for a feature with fewer than two values or classes among its non-null rows.
    """
    classes = range(len(labels))
    conditions = {
        f"_n{c}": column(target) == label for c, label in zip(classes, labels)
    }
    counts = conditional_frequencies(df, cols, conditions).withColumn(
        "n", expr(" + ".join(conditions))
    )
    # Values with equal class counts contribute equally, so grouping collapses the many rare values.
    contingency = checkpoint(
        aggregate_weights(
            counts.dropna().filter("n > 0"), "column_name", "n", *conditions
        )
    )
    marginals = contingency.groupBy("column_name").agg(
        expr(f"sum(n * {WEIGHT}) AS total"),
        *[expr(f"sum(_n{c} * {WEIGHT}) AS total_{c}") for c in classes],
    )
    expected = {c: expr(f"double(n) * total_{c} / total") for c in classes}
    contribution = sum(
        when(e > 0, F.pow(col(f"_n{c}") - e, 2) / e).otherwise(0)
        for c, e in expected.items()
    )
    n_classes = sum((col(f"total_{c}") > 0).cast("int") for c in classes)
    totals = (
        pad_with_null_rows(contingency.join(broadcast(marginals), "column_name"), cols)
        .groupBy(col("column_name").alias("feature"))
        .agg(
            coalesce(F.max("total"), lit(0)).alias("n"),
            weighted_count(contingency).alias("n_values"),
            coalesce(F.max(n_classes), lit(0)).alias("n_classes"),
            F.sum(contribution * col(WEIGHT)).alias("chi_square"),
        )
    )
    min_dof = least("n_values", "n_classes") - 1
    chi_square = when(min_dof > 0, col("chi_square"))
    cramers_v = sqrt(try_divide(chi_square, col("n") * min_dof))
    return totals.withColumns({"chi_square": chi_square, "cramers_v": cramers_v})


def train_test_shift(
    df: DataFrame, test_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Report unseen values and distribution shift in ``test_df`` relative to ``df``, per column.

    ``distance`` is the total variation distance, or null if either table is empty. Null counts as
    a distinct value.
    """
    splits = {
        "_train": select_weighted(df, *cols),
        "_test": select_weighted(test_df, *cols),
    }
    conditions = {split: col("_side") == split for split in splits}
    counts = conditional_frequencies(union_tagged(splits, "_side"), cols, conditions)
    train_share, test_share = (
        try_divide(col(split), split_df.agg(weighted_count(split_df)).scalar())
        for split, split_df in splits.items()
    )
    counts = counts.withColumn("gap", F.abs(train_share - test_share))
    is_unseen = (col("_train") == 0) & (col("_test") > 0)
    distance = F.sum("gap") / 2
    return (
        pad_with_null_rows(counts, cols)
        .groupBy("column_name")
        .agg(
            count_if(col("_train") > 0).alias("n_train_values"),
            count_if(col("_test") > 0).alias("n_test_values"),
            count_if(is_unseen).alias("n_unseen_values"),
            F.sum(when(is_unseen, col("_test")).otherwise(0)).alias("n_unseen_rows"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )


def standardized_ratio(
    df: DataFrame,
    group: str,
    stratum: str,
    target: str,
    positive_label: object,
    min_count: int = MIN_SUPPORT,
) -> DataFrame:
    """Compute each group's ratio of observed to ``expected`` positives by indirect standardisation.

    Expected counts use the positive rate of each stratum over all its rows, including those with a
    null group. ``ratio`` is null when the expected count is zero.
    """
    counts = (
        drop_null_keys(df, [stratum])
        .groupBy(quoted([group, stratum]))
        .agg(
            weighted_count(df).alias("n"),
            weighted_count(df, column(target) == positive_label).alias("hits"),
        )
    )
    counts = with_group_totals(
        counts, [stratum], stratum_n=F.sum("n"), stratum_hits=F.sum("hits")
    )
    expected = F.sum(col("stratum_hits") / col("stratum_n") * col("n"))
    return (
        drop_null_keys(counts, [group])
        .groupBy(column(group))
        .agg(
            F.sum("n").alias("n"),
            F.sum("hits").alias("n_positive"),
            expected.alias("expected"),
            try_divide(F.sum("hits"), expected).alias("ratio"),
            (F.sum("n") >= min_count).alias("is_supported"),
        )
    )


def relative_risk_vs_rest(
    df: DataFrame,
    group: str,
    stratum: str,
    target: str,
    positive_label: object,
    min_count: int = MIN_SUPPORT,
) -> DataFrame:
    """Compare each group's positive rate with that of all other groups in the same ``stratum``."""
    counts = class_counts(df, [group, stratum], target, {"hits": positive_label})
    counts = with_group_totals(
        counts, [stratum], kind_n=F.sum("n"), kind_hits=F.sum("n_hits")
    )
    rate = col("n_hits") / col("n")
    rest_rate = try_divide(col("kind_hits") - col("n_hits"), col("kind_n") - col("n"))
    return counts.select(
        *quoted([group, stratum]),
        "n",
        rate.alias("rate"),
        rest_rate.alias("rate_elsewhere"),
        try_divide(rate, rest_rate).alias("risk_ratio"),
        (col("n") >= min_count).alias("is_supported"),
    )


def _column_pairs(df: DataFrame, values: Column, diagonal: bool = False) -> DataFrame:
    """Explode an array into pairs of non-null values: ``x`` at index ``i``, ``y`` at ``j > i``.

    With ``diagonal``, pairs where ``j == i`` are included too.
    """
    min_offset = 0 if diagonal else 1
    explode_tail = (
        f"posexplode(slice(cells, i + {min_offset + 1}, size(cells))) AS (offset, y)"
    )
    return (
        select_weighted(df, values.alias("cells"))
        .selectExpr("*", "posexplode(cells) AS (i, x)")
        .filter("x IS NOT NULL")
        .selectExpr("i", "x", explode_tail, WEIGHT)
        .filter("y IS NOT NULL")
        .selectExpr("i", f"i + {min_offset} + offset AS j", "x", "y", WEIGHT)
    )
