import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tapstand.errors import DataCheckError
from tapstand.operators import profiling, quality, sketches
from tapstand.operators.cleaning import clean_data
from tapstand.operators.weights import WEIGHT
from tapstand.plans import features, profiles
from tapstand.plans.inputs_sql import NAN_AS_NULL
from tests.sample_tables import form, label, write_tables
from tests.support import assert_same_rows, connect_duckdb, rows, table, values


def test_shape_and_types(pumps):
    assert rows(profiling.shape(pumps)) == [(8, 7)]
    assert rows(profiling.dtype_counts(pumps)) == [
        ("bigint", 3),
        ("boolean", 1),
        ("string", 3),
    ]
    info = profiling.column_info(pumps.select("id", "permit"))
    assert rows(info) == [(1, "id", "bigint", 8), (2, "permit", "boolean", 6)]


def test_describe_numeric_matches_pandas(pumps, any_size):
    expected = pumps.toPandas().describe().T.astype({"count": int}).itertuples()
    assert_same_rows(profiling.describe_numeric(pumps).collect(), expected)


def test_describe_categorical_breaks_ties_by_smallest_value(pumps):
    summary_df = profiling.describe_categorical(pumps, ["installer", "permit"])
    assert rows(summary_df) == [
        ("installer", 6, 4, "a", 2),
        ("permit", 6, 2, "True", 4),
    ]


@pytest.mark.parametrize("schema", ["`a.b` double", "`a b` string"])
def test_describe_all_handles_null_column_with_special_characters_in_name(
    spark, schema
):
    (profile,) = profiling.describe_all(table(spark, schema, (None,))).collect()
    assert (profile.n_present, profile.n_missing, profile.mean) == (0, 1, None)


def test_compare_profiles_aligns_columns_by_name(pumps):
    raw_df = pumps.select("population", "installer", "permit")
    comparison = profiling.compare_profiles(raw_df, clean_data(raw_df).drop("permit"))
    actual = comparison.select(
        "column_name", "missing_before", "missing_after", "median_after"
    )
    assert rows(actual) == [
        ("installer", 2, 0, None),
        ("permit", 2, None, None),
        ("population", 1, 0, 300.5),
    ]


def test_feature_profile_counts_missing_values_zeros_and_duplicate_ids(
    spark, any_size, tmp_path
):
    amounts = [(1, None), (1, None), (2, math.nan), (3, -0.0), (4, -2.0), (5, 8.0)]
    tables = {
        "train_values": [
            form(i, amount_tsh=amount, population=None, gps_height=i if i > 1 else None)
            for i, amount in amounts
        ],
        "train_labels": [label(i, None) for i in (1, 2, 3, 4, 5, 5)],
    }
    comparison = features.profile_compare(spark, write_tables(tmp_path, tables))
    cols = [
        f"{x}_{when}"
        for x in ("missing", "distinct", "median")
        for when in ("before", "after")
    ]
    actual = {
        name: stats
        for name, *stats in comparison.select("column_name", *cols).collect()
    }
    assert actual["amount_tsh"] == [3, 0, 3, 3, 4, 0]
    assert actual["gps_height"] == [2, 0, 4, 5, 4, 3]
    assert actual["population"] == [7, 0, 0, 1, None, 0]


def test_missing_report_and_totals(pumps):
    df = pumps.select("id", "status", "permit", "installer")
    expected = [
        ("installer", 2, 25.0, 1),
        ("permit", 2, 25.0, 2),
        ("status", 1, 12.5, 3),
    ]
    assert rows(quality.missing_report(df)) == expected
    assert quality.missing_report(df, only_missing=False).count() == 4
    assert rows(quality.missing_totals(df)) == [
        (8, 3, 5, ["installer", "permit", "status"])
    ]


def test_missing_matrix_with_bucket_size_one_reports_individual_cells(pumps):
    matrix = quality.missing_matrix(pumps.select("id", "permit"), "id", bucket_size=1)
    assert values(matrix, "share_missing", "id_bucket") == [0, 1, 0, 0, 0, 1, 0, 0]


@pytest.mark.parametrize("gap", [None, math.nan])
def test_require_complete_reports_columns_with_missing_values(spark, gap):
    df = table(spark, "id int, x double", (1, 1.0), (2, gap))
    quality.require_complete(df.filter("id = 1"))
    with pytest.raises(DataCheckError, match="'x'"):
        quality.require_complete(df)


def test_pack_missing_flags_preserves_counts_beyond_64_columns(spark):
    cols = [f"c{i}" for i in range(70)]
    df = spark.range(200).selectExpr(
        [f"nullif(id % {i + 2}, 0) AS c{i}" for i in range(70)]
    )
    packed_df = quality.pack_missing_flags(df, cols[2:])
    expected = sorted(
        (name, 200, len(range(0, 200, i + 2))) for i, name in enumerate(cols)
    )
    assert (
        rows(quality.missing_counts(packed_df))
        == rows(quality.missing_counts(df))
        == expected
    )


def test_duplicate_count_treats_nulls_as_equal(pumps):
    assert rows(quality.duplicate_count(pumps, ["installer"])) == [(8, 5, 3)]


def test_nested_duplicate_counts_match_per_subset_counts(pumps):
    subsets = {"both": ["installer", "permit"], "one": ["permit"]}
    expected = [
        (name, *quality.duplicate_count(pumps, c).first())
        for name, c in subsets.items()
    ]
    assert rows(quality.nested_duplicate_counts(pumps, subsets)) == expected
    assert expected == [("both", 8, 8, 0), ("one", 8, 3, 5)]


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    df = table(spark, "x string, y string", *pairs)
    assert df.select(quality.row_digest(df, ["x", "y"])).distinct().count() == len(
        pairs
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinality_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sources = {"train": "train_values", "test": "test_values"}
    sources["both"] = "(FROM train_values UNION ALL FROM test_values)"
    reference = {
        name: connect_duckdb(data_dir)
        .sql(f"SELECT * REPLACE ({NAN_AS_NULL}) FROM {source}")
        .df()
        for name, source in sources.items()
    }
    estimates = profiles.approx_cardinality(spark, data_dir).collect()
    assert len(estimates) == 120
    for dataset, name, n_present, estimate in estimates:
        n_distinct = reference[dataset][name].nunique()
        assert n_present == reference[dataset][name].count()
        assert abs(estimate - n_distinct) <= (
            max(2, 0.05 * n_distinct) if n_present else 0
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "single_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forms_pdf = connect_duckdb(data_dir).sql("FROM train_values").df()
    estimates = profiles.approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == 9
    for name, n, *stats in estimates:
        exact = forms_pdf[name].to_numpy(dtype=float, na_value=math.nan)
        exact = exact[np.isfinite(exact)]
        assert n == len(exact)
        if n == 0:
            assert stats == [None] * 5
            continue
        assert stats == sorted(stats) and (stats[0], stats[-1]) == (
            exact.min(),
            exact.max(),
        )
        for p, estimate in zip([0.25, 0.5, 0.75], stats[1:]):
            assert (exact < estimate).sum() <= (p + 0.001) * n + 1
            assert (exact <= estimate).sum() >= (p - 0.001) * n - 1


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 300 = 1 THEN 'just enough'
                   WHEN id % 390 = 2 THEN 'too few' WHEN id % 30 = 4 THEN '' ELSE string(id) END"""
    df = spark.range(300_000, numPartitions=5).selectExpr(f"{expr} AS name")
    actual = {
        row.value: row for row in sketches.frequent_values(df, ["name"]).collect()
    }
    assert {value: row.approx_n for value, row in actual.items()} == pytest.approx(
        {"just enough": 1000, "": 10_000}, abs=200
    )
    assert actual[""].n_present == 200_000


def test_approx_top_values_returns_frequent_free_text_values(spark, medium_dir):
    forms_pdf = connect_duckdb(medium_dir).sql("FROM train_values").df()
    estimates = profiles.approx_top_values(spark, medium_dir).collect()
    for name in profiles.FREE_TEXT:
        shares = forms_pdf[name].value_counts(normalize=True)
        approx = {
            row.value: row.approx_n / row.n_present
            for row in estimates
            if row[0] == name
        }
        assert set(shares[shares >= 0.005].index) <= set(approx)
        assert all(
            shares[v] >= 0.004 and abs(shares[v] - s) <= 0.001
            for v, s in approx.items()
        )


def test_approx_quartiles_rejects_weighted_rows(pumps):
    with pytest.raises(ValueError, match="weights"):
        sketches.approx_quartiles(pumps.withColumn(WEIGHT, lit(2)), ["population"])


def test_distinct_count_distinguishes_longs_beyond_double_precision(spark):
    df = table(spark, "n long", (2**53,), (2**53 + 1,), (2**53 + 1,))
    comparison = profiling.compare_profiles(df, df.selectExpr("double(n) AS n")).first()
    assert (comparison.distinct_before, comparison.distinct_after) == (2, 1)
