"""Twelve descriptive analyses of factors associated with pump failure, in one long-format table.

Analyses are defined declaratively. A single pass over the merged table aggregates row counts by
each analysis's columns, and all downstream steps operate on those counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tapstand.functions import age_at_year, column, finite
from tapstand.operators.cleaning import clean_data, sentinel_to_null
from tapstand.operators.distributions import density_grid, histogram_by
from tapstand.operators.joins import union_tagged
from tapstand.operators.quantiles import quantiles
from tapstand.operators.segments import filter_top, group_mean
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import WEIGHT, aggregate_weights_by_key_sets
from tapstand.plans.inputs import STATUS, WaterPoints
from tapstand.session import run_concurrently
from tapstand.sources.outputs import Output


class Analysis(Protocol):
    def columns(self) -> list[str]:
        """Return the input columns required by the analysis."""

    def run(self, counts: DataFrame) -> DataFrame:
        """Compute ``segment``, ``series``, ``metric`` and ``value`` from grouped row counts."""


@dataclass(frozen=True)
class Counts:
    """Row counts per segment and series, optionally for the ``top`` most frequent segments only."""

    segment: str
    series: str = STATUS
    top: int | None = None

    def columns(self) -> list[str]:
        return [self.segment, self.series]

    def run(self, counts: DataFrame) -> DataFrame:
        filtered = filter_top(counts, self.segment, self.top) if self.top else counts
        non_null_counts = drop_null_keys(filtered, self.columns())
        return _to_long_format(
            non_null_counts, column(self.segment), self.series, value=WEIGHT
        )


@dataclass(frozen=True)
class Means:
    """The mean of a numeric column per status in each of the ``top`` most frequent segments."""

    number: str
    segment: str
    top: int

    def columns(self) -> list[str]:
        return [self.number, self.segment, STATUS]

    def run(self, counts: DataFrame) -> DataFrame:
        filtered = filter_top(counts, self.segment, self.top)
        means = group_mean(filtered, [self.segment, STATUS], self.number).dropna()
        metric = f"mean_{self.number}"
        return _to_long_format(
            means, column(self.segment), metric=lit(metric), value=metric
        )


@dataclass(frozen=True)
class Histogram:
    """Row counts per status in each non-empty bin of a numeric column."""

    number: str
    bins: int

    def columns(self) -> list[str]:
        return [self.number, STATUS]

    def run(self, counts: DataFrame) -> DataFrame:
        bin_counts = histogram_by(counts, self.number, STATUS, self.bins)
        return _to_long_format(bin_counts.filter("n > 0"), col("bin_no"))


@dataclass(frozen=True)
class Grid:
    """Row counts per status in each non-empty cell of a 2D histogram."""

    x: str
    y: str
    bins: int

    def columns(self) -> list[str]:
        return [self.x, self.y, STATUS]

    def run(self, counts: DataFrame) -> DataFrame:
        cell_counts = density_grid(counts, self.x, self.y, STATUS, self.bins)
        return _to_long_format(cell_counts, format_string("%d,%d", "x_bin", "y_bin"))


@dataclass(frozen=True)
class FiveNumberSummary:
    """The minimum, quartiles and maximum of a numeric column per status."""

    number: str

    def columns(self) -> list[str]:
        return [self.number, STATUS]

    def run(self, counts: DataFrame) -> DataFrame:
        probabilities = {"min": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1}
        wide_df = quantiles(counts, self.number, [STATUS], probabilities)
        long_df = wide_df.unpivot([STATUS], list(probabilities), "metric", "value")
        return _to_long_format(
            long_df, lit(self.number), metric=col("metric"), value="value"
        )


HYPOTHESES = {
    "H1": Counts("extraction_type"),
    "H2": Counts("installer", top=10),
    "H3": Counts("region"),
    "H4": Histogram("age", bins=30),
    "H5": Grid("population", "amount_tsh", bins=20),
    "H6": Counts("water_quality"),
    "H7": Counts("management"),
    "H8": Means("age", "installer", top=5),
    "H9": Counts("region", series="extraction_type", top=5),
    "H10": FiveNumberSummary("population"),
    "H11": Counts("extraction_type_class"),
    "H12": Counts("quantity"),
}


def hypothesis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hypotheses: Mapping[str, Analysis] = HYPOTHESES,
    zero_is_unknown: bool = True,
) -> DataFrame:
    """Run and publish the analyses of pump type, installer, location, age, usage and water supply.

    Null strings form their own category, and ``age`` is the pump's age in 2026. Null or zero
    construction years and populations are excluded, or treated as 0 if ``zero_is_unknown`` is false.
    """
    merged = (
        WaterPoints(spark, data_dir)
        .by_status()
        .withColumn("amount_tsh", finite("amount_tsh"))
    )
    sentinel_cols = ["construction_year", "population"] if zero_is_unknown else []
    cleaned = sentinel_to_null(clean_data(merged), sentinel_cols)
    report = run_analyses(
        cleaned.withColumn("age", age_at_year("construction_year")), hypotheses
    )
    with Output.of_job(spark, "hypothesis_report", output_dir).publish() as staging:
        return staging.write("hypotheses", report.hint("rebalance"))


def run_analyses(df: DataFrame, analyses: Mapping[str, Analysis]) -> DataFrame:
    """Run the analyses concurrently and union their results, tagged by name in ``hypothesis``."""
    counts = aggregate_weights_by_key_sets(
        df, [analysis.columns() for analysis in analyses.values()]
    )
    tasks = {
        name: partial(analyses[name].run, table)
        for name, table in zip(analyses, counts)
    }
    return union_tagged(run_concurrently(df.sparkSession, tasks), "hypothesis")


def _to_long_format(
    df: DataFrame,
    segment: Column,
    series: str = STATUS,
    metric: Column | None = None,
    value: str = "n",
) -> DataFrame:
    return df.select(
        segment.cast("string").alias("segment"),
        column(series).cast("string").alias("series"),
        (lit("count") if metric is None else metric).alias("metric"),
        column(value).cast("double").alias("value"),
    )
