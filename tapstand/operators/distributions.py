"""Compute aggregates for histograms, box plots and scatter plots, ignoring non-finite values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from tapstand.functions import column, finite, literal_array, quoted
from tapstand.operators.joins import join_lookup
from tapstand.operators.quantiles import (
    tukey_fences,
    quantiles,
    summarize,
    summarize_frequencies,
)
from tapstand.operators.reshape import numeric_frequencies, stack_numeric_columns
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import WEIGHT, aggregate_weights
from tapstand.sources.scratch import checkpoint, scratch_table

Ranges = Mapping[str, tuple[float, float]]

BOX_STATISTICS = [
    "n",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "n_outliers",
]


@dataclass(frozen=True)
class EqualBins:
    """``count`` equal-width bins. Each includes its lower edge; the last also includes ``hi``."""

    lo: Column
    hi: Column
    count: int

    @classmethod
    def of_column(cls, ranges: Ranges, name: Column, count: int) -> "EqualBins":
        """Build bins over the named column's range, padding a zero-width range by 0.5 each side."""
        bounds = [
            (lo, hi) if lo < hi else (lo - 0.5, hi + 0.5) for lo, hi in ranges.values()
        ]
        index = (array_position(literal_array(ranges), name) - 1).cast("int")
        lower_bounds = literal_array((lo for lo, _ in bounds), "double")
        upper_bounds = literal_array((hi for _, hi in bounds), "double")
        return cls(get(lower_bounds, index), get(upper_bounds, index), count)

    def number(self, value: Column) -> Column:
        """Return the zero-based bin index of a non-null value."""
        scaled = try_divide(self.count * (value - self.lo), self.hi - self.lo)
        return least(floor(scaled), lit(self.count - 1)).cast("int")

    def edge(self, bin_index: Column) -> Column:
        """Return the lower edge of a bin."""
        return self.lo + bin_index * (self.hi - self.lo) / self.count


def value_ranges(df: DataFrame, cols: Sequence[str]) -> Ranges:
    """Return each column's minimum and maximum, omitting columns with no finite values."""
    bounds = df.select(
        [struct(F.min(finite(c)), F.max(finite(c))) for c in cols]
    ).first()
    return {
        name: (lo, hi) for name, (lo, hi) in zip(cols, bounds or ()) if lo is not None
    }


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Count values in equal-width bins over each column's range, including empty bins."""
    return _count_bins(stack_numeric_columns(df, cols), value_ranges(df, cols), bins)


def histogram_stacked(
    stacked_df: DataFrame, bins: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``histogram`` for a long-format table. All groups of a column share its bin edges."""
    values = drop_null_keys(stacked_df, ["value", *by])
    bounds = values.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    return _count_bins(values, {name: (lo, hi) for name, lo, hi in bounds}, bins, by)


def histogram_by(df: DataFrame, col: str, hue: str, bins: int = 30) -> DataFrame:
    """Compute one histogram per value of ``hue``, with shared bin edges."""
    counts = checkpoint(aggregate_weights(df, hue, col))
    return histogram_stacked(
        stack_numeric_columns(counts, [col], [hue]), bins, [hue]
    ).drop("column_name")


def density_grid(df: DataFrame, x: str, y: str, hue: str, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram: row counts per non-empty grid cell and ``hue``."""
    points = aggregate_weights(df, finite(x).alias("_x"), finite(y).alias("_y"), hue)
    points = checkpoint(drop_null_keys(points, ["_x", "_y", hue]))
    ranges = value_ranges(points, ["_x", "_y"])
    x_bins, y_bins = (
        EqualBins.of_column(ranges, lit(axis), bins) for axis in ("_x", "_y")
    )
    x_index = x_bins.number(F.col("_x"))
    y_index = y_bins.number(F.col("_y"))
    return aggregate_weights(
        points, x_index.alias("x_bin"), y_index.alias("y_bin"), hue
    ).select(
        "x_bin",
        "y_bin",
        column(hue),
        x_bins.edge(F.col("x_bin")).alias("x_low"),
        y_bins.edge(F.col("y_bin")).alias("y_low"),
        F.col(WEIGHT).alias("n"),
    )


def box_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whis: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each column and group with values."""
    frequencies = scratch_table(numeric_frequencies(drop_null_keys(df, by), cols, by))
    return box_stats_of_frequencies(frequencies, ["column_name", *by], whis)


def box_stats_of_frequencies(
    frequencies: DataFrame,
    keys: Sequence[str],
    whis: float = 1.5,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute ``box_stats`` per group of a materialised table with one weighted row per ``value``.

    Pass the groups' precomputed ``summary`` for the same ``whis`` to avoid rescanning the table.
    """
    if summary is None:
        summary = summarize_frequencies(frequencies, "value", keys, whis)
    return summary.select(*quoted(keys), *BOX_STATISTICS)


def box_stats_by(df: DataFrame, col: str, by: str, whis: float = 1.5) -> DataFrame:
    """Compute ``box_stats`` of one column for each value of ``by``."""
    summary = summarize(drop_null_keys(df, [by]), col, [by], whis)
    return summary.select(column(by), *BOX_STATISTICS)


def outlier_rows(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    by: Sequence[str] = (),
    whis: float = 1.5,
) -> DataFrame:
    """Return the distinct values outside the Tukey fences per key and column, with both fences."""
    group_cols = ["column_name", *by]
    stacked_df = stack_numeric_columns(drop_null_keys(df, by), cols, [key, *by])
    low, high = tukey_fences(whis)
    fences = quantiles(stacked_df, "value", group_cols).select(
        *quoted(group_cols), low.alias("fence_low"), high.alias("fence_high")
    )
    return (
        join_lookup(stacked_df, fences, group_cols)
        .filter("value < fence_low OR value > fence_high")
        .select(*quoted([key, *group_cols]), "value", "fence_low", "fence_high")
        .distinct()
    )


def _count_bins(
    stacked_df: DataFrame, ranges: Ranges, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    group_cols = ["column_name", *by]
    binning = EqualBins.of_column(ranges, F.col("column_name"), bins)
    bin_index = F.col("bin_no")
    values = stacked_df.filter("value IS NOT NULL")
    return (
        aggregate_weights(
            values, *group_cols, binning.number(F.col("value")).alias("bin_no")
        )
        .groupBy(quoted(group_cols))
        .agg(map_from_entries(collect_list(struct("bin_no", WEIGHT))).alias("_counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *quoted(group_cols),
            "bin_no",
            binning.edge(bin_index).alias("bin_low"),
            binning.edge(bin_index + 1).alias("bin_high"),
            coalesce(try_element_at("_counts", bin_index), lit(0)).alias("n"),
        )
    )
