import math

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tapstand.operators import association, reshape, segments
from tapstand.schema import CLASSES, FAILED, STATUSES
from tests.support import assert_same_rows, rows, table, values


def test_value_counts_excludes_nulls_by_default(pumps, any_size):
    counts = segments.value_counts(pumps, "permit")
    assert rows(counts) == [(False, 2, 33.33, 2), (True, 4, 66.67, 1)]
    counts_with_nulls = segments.value_counts(pumps, "permit", dropna=False)
    assert values(counts_with_nulls, "pct", "place") == [50, 25, 25]


def test_top_n_breaks_ties_by_smallest_value(pumps):
    assert values(segments.filter_top(pumps, "installer", top_n=1), "id") == [3, 4]
    assert values(segments.top_values(pumps, ["installer"], 3), "value", "place") == [
        "a",
        "b",
        "Z",
    ]


def test_min_support(pumps, any_size):
    assert values(segments.min_support(pumps, ["installer"], min_count=2), "id") == [
        1,
        2,
        3,
        4,
    ]


def test_crosstab_share_matches_pandas(pumps, any_size):
    pdf = pumps.toPandas()
    expected = pd.crosstab(pdf.installer, pdf.status, normalize="index").stack() * 100
    crosstab = segments.crosstab_share(pumps, ["installer"], "status", scale=100)
    assert {
        (row.value, row.status): row.share for row in crosstab.collect()
    } == expected.to_dict()


def test_pivot_mean_returns_null_for_empty_cells(pumps):
    matrix = segments.pivot_mean(pumps, "installer", "status", "population")
    assert matrix.columns == ["installer", *STATUSES]
    assert rows(matrix) == [
        ("Z", None, None, 2000),
        ("a", 101, 500, None),
        ("b", 0, None, 100),
    ]


def test_pivot_table_fills_missing_cells_and_rejects_duplicates(spark):
    df = table(spark, "k string, c string, n long", ("x", "a.b", 1), ("y", "c", 2))
    wide_df = reshape.pivot_table(df, ["k"], "c", "n")
    assert (wide_df.columns, rows(wide_df)) == (
        ["k", "a.b", "c"],
        [("x", 1, 0), ("y", 0, 2)],
    )
    with pytest.raises(PySparkException, match="more than one row"):
        reshape.pivot_table(df.union(df), ["k"], "c", "n").collect()


def test_pivot_table_rejects_too_many_pivot_columns(spark):
    df = spark.range(reshape.MAX_PIVOT_COLUMNS + 1).selectExpr(
        "0 AS k", "id AS c", "1 AS n"
    )
    with pytest.raises(ValueError, match="distinct values"):
        reshape.pivot_table(df, ["k"], "c", "n")


def test_status_scorecard_filters_on_row_count_and_divides_by_labelled_count(pumps):
    scorecard = segments.status_scorecard(
        pumps, "permit", "status", CLASSES, "functional", 2
    )
    assert rows(scorecard) == [(False, 2, 1, 100, 0, 0, 1), (True, 4, 4, 50, 25, 25, 2)]


def test_null_label_is_not_counted_as_failure(pumps):
    rates = segments.outcome_rate(pumps, ["installer"], "status", FAILED)
    assert values(rates, "installer", "place") == ["Z", "b", "a", "c"]
    assert values(rates, "rate", "place") == [1, 0.5, 0, 0]
    worst_segments = segments.top_segments(pumps, ["installer"], "status", FAILED, n=2)
    assert rows(worst_segments) == rows(rates.filter("place <= 2"))


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    df = table(
        spark,
        "x double, y double, z double",
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, math.nan, 0.1),
        (None, 7.0, 9.0),
    )
    expected = df.toPandas().corr().stack().to_dict()
    actual = association.correlation_matrix(df, df.columns).dropna().collect()
    assert {(a, b): r for a, b, _, r in actual} == pytest.approx(expected)


def test_cramers_v_is_zero_when_independent_and_one_when_fully_dependent(spark):
    df = spark.range(54).selectExpr(
        "string(id % 3) AS label",
        "id div 18 AS unrelated",
        "id % 6 AS telling",
        "0 AS constant",
    )
    actual = association.feature_association(
        df, df.columns[1:], "label", ["0", "1", "2"]
    )
    assert_same_rows(
        actual.select("feature", "chi_square", "cramers_v").collect(),
        [("constant", None, None), ("telling", 108.0, 1.0), ("unrelated", 0.0, 0.0)],
    )
