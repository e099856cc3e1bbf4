"""Exact quantiles and summary statistics for groups of any size.

Values are first counted map-side. If every group is then small enough, each is sorted in one task.
Otherwise each target rank is found without sorting or shuffling the values: each pass builds an
equal-width histogram over a range and narrows the range to the bin containing the rank. A trillion
values take about four passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapstand.functions import finite
from tapstand.functions.columns import ColumnOrName
from tapstand.operators.joins import join_lookup
from tapstand.operators.ordering import group_key
from tapstand.operators.weights import WEIGHT, weighted_count, aggregate_weights
from tapstand.sources.scratch import (
    get_broadcast_threshold,
    checkpoint,
    scratch_table,
    make_rolling_checkpointer,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BINS_PER_PASS = 4096
_TASK_BYTES_PER_VALUE = 256

_GROUP_STATS_COLUMNS = ["_group", "n", "mean", "min_value", "max_value"]


def quantiles(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``min_value``, ``max_value`` and the named quantiles per group.

    Only finite values are used, and groups without any are omitted. The quantile for probability
    ``p`` is interpolated linearly at the zero-based rank ``p * (n - 1)``.
    """
    values = _key_values_by_group(
        _materialize_value_counts(df, value, by), "_value", by
    )
    return _unpack_group_key(_quantiles_per_group(values, probabilities), by)


def summarize(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), whis: float = 1.5
) -> DataFrame:
    """Compute ``quantiles`` plus the sample ``std``, box plot whiskers and outlier count.

    Whiskers extend to the most extreme values within ``tukey_fences`` but never end inside the
    interquartile range. ``n_outliers`` counts the values strictly outside the fences.
    """
    return summarize_frequencies(
        _materialize_value_counts(df, value, by), "_value", by, whis
    )


def summarize_frequencies(
    frequencies: DataFrame,
    value: str,
    by: Sequence[str] = (),
    whis: float = 1.5,
    count_gaps: bool = False,
) -> DataFrame:
    """Compute ``summarize`` from a frequency table. Materialize it first, as it is read repeatedly.

    With ``count_gaps``, the final scan also computes each group's ``n_values`` (number of finite
    entries) and ``n_missing`` (total weight of the others), and keeps groups with no finite values.
    """
    values = _key_values_by_group(frequencies, value, by, count_gaps)
    x = col("_value")
    quartiles = _quantiles_per_group(values.filter(x.isNotNull()), QUARTILES)
    within_fences = x.between(*tukey_fences(whis))
    sum_of_squares = F.sum(col(WEIGHT) * F.pow(x - col("mean"), 2))
    counts = [
        count(x).alias("n_values"),
        weighted_count(values, x.isNull()).alias("n_missing"),
    ]
    summary = (
        join_lookup(values, quartiles, ["_group"], "left" if count_gaps else "inner")
        .groupBy(quartiles.columns)
        .agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"),
            least(F.min(when(within_fences, x)), "q1").alias("whisker_low"),
            greatest(F.max(when(within_fences, x)), "q3").alias("whisker_high"),
            weighted_count(values, ~within_fences).alias("n_outliers"),
            *(counts if count_gaps else []),
        )
    )
    return _unpack_group_key(summary, by)


def tukey_fences(whis: float = 1.5) -> tuple[Column, Column]:
    """Return the outlier bounds ``q1 - whis * IQR`` and ``q3 + whis * IQR``."""
    margin = whis * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def _materialize_value_counts(
    df: DataFrame, value: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    return scratch_table(aggregate_weights(df, *by, finite(value).alias("_value")))


def _key_values_by_group(
    frequencies: DataFrame, value: str, by: Sequence[str], keep_missing: bool = False
) -> DataFrame:
    keyed_df = frequencies.select(
        group_key(by).alias("_group"), finite(value).alias("_value"), WEIGHT
    )
    return keyed_df if keep_missing else keyed_df.filter(col("_value").isNotNull())


def _unpack_group_key(group_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [col("_group")[name].alias(name) for name in by]
    return group_stats.select(*keys, "*").drop("_group")


def _quantiles_per_group(
    values: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    ranks = {name: (col("n") - 1) * float(p) for name, p in probabilities.items()}
    quantile_exprs = [_interpolate(rank).alias(name) for name, rank in ranks.items()]
    count_exprs = [F.sum(WEIGHT).alias("n"), count("*").alias("_n_values")]
    group_stats = checkpoint(
        values.groupBy("_group").agg(*count_exprs, *_mean_and_range())
    )
    if group_stats.filter(col("_n_values") > _values_per_task(values)).isEmpty():
        return (
            _rank_within_groups(values)
            .groupBy("_group", "n")
            .agg(*_mean_and_range(), *quantile_exprs)
        )

    integer_ranks = [
        round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)
    ]
    target_ranks = group_stats.withColumn(
        "_rank", explode(array_distinct(array(*integer_ranks)))
    )
    return (
        _find_values_at_ranks(values, target_ranks)
        .groupBy(_GROUP_STATS_COLUMNS)
        .agg(*quantile_exprs)
    )


def _values_per_task(values: DataFrame) -> int:
    return get_broadcast_threshold(values.sparkSession) // _TASK_BYTES_PER_VALUE


def _mean_and_range() -> list[Column]:
    total = F.sum(col(WEIGHT) * col("_value"))
    low = F.min("_value")
    high = F.max("_value")
    # Clamp the mean to [min, max] so it is exact for a constant group.
    mean = greatest(low, least(high, total / F.sum(WEIGHT)))
    return [mean.alias("mean"), low.alias("min_value"), high.alias("max_value")]


def _rank_within_groups(values: DataFrame) -> DataFrame:
    """Add the group's row count ``n`` and each value's highest zero-based ``_rank`` within it."""
    window = Window.partitionBy("_group").orderBy("_value")
    cumulative_weight, total_weight = (
        F.sum(WEIGHT).over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return values.withColumns({"_rank": cumulative_weight - 1, "n": total_weight})


def _find_values_at_ranks(values: DataFrame, target_ranks: DataFrame) -> DataFrame:
    """Add the ``_value`` at each target ``_rank`` of a group.

    Each search tracks the range ``_low`` to ``_high`` containing its rank, the ``_n_values`` in
    that range, and the row count ``_below`` it. It converges when the range is a single value.
    """
    searches = target_ranks.withColumns(
        {"_low": col("min_value"), "_high": col("max_value"), "_below": lit(0)}
    )
    is_active = col("_low") < col("_high")
    rolling_checkpoint = make_rolling_checkpointer()
    while not searches.filter(is_active).isEmpty():
        narrowed = _narrow_search_ranges(values, searches.filter(is_active))
        searches = rolling_checkpoint(narrowed.unionByName(searches.filter(~is_active)))
    return searches.withColumnRenamed("_low", "_value")


def _narrow_search_ranges(values: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search range to the histogram bin containing its target rank."""
    ranges = searches.groupBy("_group").agg(
        collect_set(struct("_low", "_high", "_n_values")).alias("_ranges")
    )
    x = col("_value")
    low = col("_low")
    high = col("_high")
    # Halve before subtracting to avoid overflow. Ranges with few values use one bin per value.
    bin_index = floor(try_divide(x / 2 - low / 2, high / 2 - low / 2) * _BINS_PER_PASS)
    bin_key = coalesce(when(col("_n_values") > _values_per_task(values), bin_index), x)
    window = Window.partitionBy("_group", "_low").orderBy("first")
    bins = (
        join_lookup(values, ranges, ["_group"])
        .select("_group", x, WEIGHT, inline("_ranges"))
        .filter(x.between(low, high))
        .groupBy("_group", low, bin_key)
        .agg(
            F.min(x).alias("first"),
            F.max(x).alias("last"),
            count("*").alias("n_values"),
            F.sum(WEIGHT).alias("n_rows"),
        )
        .withColumn("earlier_rows", F.sum("n_rows").over(window) - col("n_rows"))
    )
    rows_below = col("_below") + col("earlier_rows")
    range_updates = {
        "_low": col("first"),
        "_high": col("last"),
        "_n_values": col("n_values"),
    }
    return (
        searches.join(bins, ["_group", "_low"])
        .filter(col("_rank").between(rows_below, rows_below + col("n_rows") - 1))
        .withColumns({**range_updates, "_below": rows_below})
        .select(searches.columns)
    )


def _interpolate(rank: Column) -> Column:
    lower, upper = (
        F.min(when(col("_rank") >= integer_rank, col("_value")))
        for integer_rank in (floor(rank), ceil(rank))
    )
    return lower + (upper - lower) * (rank - floor(rank))
