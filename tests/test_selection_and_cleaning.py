import math

import pytest

from tapstand.functions import parse_date
from tapstand.operators import cleaning, selection
from tests.support import rows, table, values


@pytest.fixture
def readings(spark):
    return table(
        spark,
        "id long, `flow l.s` double, `the note` string",
        (1, 0.0, ""),
        (2, math.nan, None),
        (3, None, None),
        (4, 500.0, "0"),
    )


def test_select_existing_skips_unknown_columns(pumps):
    assert selection.select_existing(pumps, ["permit", "absent", "id"]).columns == [
        "permit",
        "id",
    ]


def test_select_by_type_treats_booleans_as_categorical(pumps):
    categorical_df = selection.select_by_type(pumps, "categorical", exclude=["status"])
    assert categorical_df.columns == ["installer", "date_recorded", "permit"]
    numeric_df = selection.select_by_type(pumps, "numeric")
    assert numeric_df.columns == ["id", "population", "construction_year"]


def test_drop_columns_rejects_unknown_column(readings):
    assert selection.drop_columns(readings, ["flow l.s"]).columns == ["id", "the note"]
    with pytest.raises(ValueError, match="typo"):
        selection.drop_columns(readings, ["id", "typo"])


def test_split_features_keeps_key_in_features_and_labels(pumps):
    features, labels = selection.split_features(pumps, "status", "id")
    assert features.columns == pumps.columns[:-1]
    assert labels.columns == ["id", "status"]


def test_filter_rows_excludes_nan_from_comparisons(readings):
    assert values(selection.filter_rows(readings, "`flow l.s` > 100"), "id") == [4]


def test_drop_missing_treats_only_numeric_zero_as_missing(readings):
    cols = ["flow l.s", "the note"]
    assert values(selection.drop_missing(readings, cols), "id") == [4]
    assert values(
        selection.drop_missing(readings, cols, zero_is_missing=False), "id"
    ) == [1, 4]
    assert values(selection.drop_unlabelled(readings, "the note"), "id") == [1, 4]


def test_stringify_formats_booleans_and_nulls(pumps):
    expected = ["True", "nan", "False", "True", "True", "nan", "False", "True"]
    assert values(cleaning.stringify(pumps, ["permit"]), "permit") == expected


def test_fill_with_empty_column_list_is_noop(pumps):
    assert rows(
        cleaning.fill_numeric(cleaning.fill_categorical(pumps, []), [])
    ) == rows(pumps)


def test_clean_data_fills_by_type_and_is_idempotent(readings):
    cleaned_df = cleaning.clean_data(readings)
    expected = [(1, 0.0, ""), (2, 0.0, "missing"), (3, 0.0, "missing"), (4, 500.0, "0")]
    assert rows(cleaned_df) == rows(cleaning.clean_data(cleaned_df)) == expected


def test_sentinel_to_null_preserves_dtypes(pumps):
    cleaned_df = cleaning.sentinel_to_null(pumps, ["population"])
    assert values(cleaned_df, "population")[:2] == [None, 100]
    assert cleaned_df.dtypes == pumps.dtypes


def test_date_parts(pumps):
    parts = cleaning.date_parts(
        pumps, parse_date("date_recorded", "coerce"), suffix="seen"
    )
    assert values(parts, "year_seen")[-2:] == [None, 2011]
    assert values(parts, "month_seen") == [3, 1, 6, 2, 12, 1, None, 7]


def test_deduplicate_treats_nan_as_null(readings):
    expected = [(1, 0.0, "", 1), (2, None, None, 2), (4, 500.0, "0", 1)]
    assert rows(cleaning.deduplicate(readings, "id")) == expected


def test_deduplicate_on_subset_keeps_full_row_with_lowest_key(pumps):
    deduped_df = cleaning.deduplicate(pumps, "id", subset=["installer"])
    assert rows(deduped_df.drop("n_copies")) == rows(
        pumps.filter("id IN (1, 3, 5, 6, 7)")
    )
    assert values(deduped_df, "n_copies") == [2, 2, 1, 2, 1]
