import math

import pytest

from tapstand.functions import distance_km, is_located
from tapstand.operators.consistency import (
    find_dependency_violations,
    find_spatial_outliers,
)
from tapstand.operators.imputation import fill_with_medians, fit_medians
from tests.support import rows, table, values

KM_PER_DEGREE = 111.195


def test_distance_km_returns_great_circle_distance(spark):
    pairs_df = table(
        spark,
        "id int, a double, b double, c double, d double",
        (1, 179.5, 0.0, -179.5, 0.0),
        (2, 10.0, 90.0, 120.0, -90.0),
        (3, 10.0, 90.0, 120.0, 90.0),
        (4, None, 0.0, 1.0, 1.0),
    )
    actual = values(
        pairs_df.withColumn("km", distance_km(("a", "b"), ("c", "d"))), "km"
    )
    assert actual == [KM_PER_DEGREE, pytest.approx(180 * KM_PER_DEGREE), 0, None]


def test_is_located_accepts_only_valid_coordinates(spark):
    coordinates = [
        (180.0, -90.0),
        (0.0, 5.0),
        (30.0, -99.0),
        (math.nan, 5.0),
        (30.0, None),
    ]
    df = table(spark, "x double, y double", *coordinates)
    assert rows(df.filter(is_located(("x", "y")))) == [(180, -90)]


def test_spatial_outliers_use_group_median_and_skip_small_groups(spark, any_size):
    latitudes_by_ward = {
        "large": [-2, -2, -2, -2, 2],
        "small": [-2, -2, 2],
        None: [-2, -2, -2, -2, 2],
    }
    points = [
        (ward, 30.0, float(y))
        for ward, latitudes in latitudes_by_ward.items()
        for y in latitudes
    ]
    df = table(spark, "ward string, x double, y double", *points, ("large", 0.0, 0.0))
    outliers_df = find_spatial_outliers(df, ("x", "y"), ["ward"], max_km=50)
    assert rows(outliers_df) == [("large", 30, 2, 30, -2, 4 * KM_PER_DEGREE)]


def test_dependency_violation_reports_most_frequent_value(spark, any_size):
    pairs = [("well", "ground")] * 2 + [("well", "surface"), ("dam", "b"), ("dam", "a")]
    pairs += [("well", None), (None, "ground"), (None, "surface")]
    records = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    df = table(spark, "id int, fine string, coarse string", *records)
    assert rows(find_dependency_violations(df, "id", {"coarse": "fine"})) == [
        (2, "coarse", "well", "surface", "ground"),
        (3, "coarse", "dam", "b", "a"),
    ]


def test_imputation_uses_most_specific_available_group_median(spark, any_size):
    schema = "id int, region string, ward string, `the height` double, never double"
    heights = [("n", "a", 1.0), ("n", "a", 2.0), ("n", None, 9.0), ("s", "a", 50.0)]
    train_df = table(spark, schema, *[(i, *row, None) for i, row in enumerate(heights)])
    test_df = table(
        spark,
        schema,
        (1, "n", "a", 7.0, 4.0),
        (2, "n", "a", math.nan, None),
        (3, "n", "new", None, None),
        (4, "n", None, None, None),
        (5, None, "a", None, None),
    )
    cols = ["the height", "never"]
    levels = ["region", "ward"]
    imputed_df = fill_with_medians(
        test_df, fit_medians(train_df, cols, levels), cols, levels
    )
    assert imputed_df.columns == test_df.columns
    assert values(imputed_df, "the height") == [7, 1.5, 2, 2, 5.5]
    assert values(imputed_df, "never") == [4, None, None, None, None]
