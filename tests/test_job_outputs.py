"""Tests for the tables and reports that batch jobs publish in addition to their return value."""

import pyarrow.parquet as pq
import pytest

from tapstand.errors import DataCheckError
from tapstand.operators import profiling
from tapstand.plans import (
    audits,
    audits_sql,
    charts,
    charts_sql,
    cleaning,
    features,
    hypotheses,
    ingest,
    ingest_sql,
    outcomes,
    outcomes_sql,
    profiles,
    revisits,
)
from tapstand.plans.inputs import WaterPoints
from tapstand.schema import FEATURES
from tapstand.sources import deliveries
from tapstand.sources.outputs import Output
from tests.sample_tables import form, label, make_visit, write_tables
from tests.support import assert_matches_sql, assert_same_rows, rows, values


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_dir(tmp_path):
    first = form(1, population=0)
    second = form(2, date_recorded="soon")
    tables = {
        "train_values": [first, first, second, form(3), form(4, date_recorded=None)],
        "train_labels": [label(1, "functional")] * 2
        + [label(2, None), label(4, "FUNCTIONAL")],
        "test_values": [form(9)],
        "resurveys": [
            make_visit(1, 10, 1, "non functional"),
            make_visit(2, 10, 7, "functional"),
        ],
    }
    return write_tables(tmp_path / "data", tables)


def drop_input_columns(tmp_path, *columns):
    for path in tmp_path.glob("data/*_values.parquet/*.parquet"):
        pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


def test_dataset_profile_publishes_chart_tables(spark, small_dir, output):
    profiles.dataset_profile(spark, small_dir, output.folder)
    expected = {
        "class_balance": outcomes_sql.VALUE_COUNTS_SQL,
        "status_by_category": outcomes_sql.CROSSTAB_MANY_SQL,
        "missing_counts": audits_sql.MISSING_REPORT_SQL,
        "missing_matrix": audits_sql.MISSING_MATRIX_SQL,
        "zero_counts": f"SELECT * EXCLUDE (place) FROM ({audits_sql.SENTINEL_COUNTS_SQL})",
        "histograms": charts_sql.HISTOGRAM_SQL,
        "box_stats": charts_sql.BOX_STATS_BY_SQL,
    }
    for name, sql in expected.items():
        assert_matches_sql(output.read(name), sql, small_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "single_dir", "empty_dir"])
def test_numeric_charts_match_sql_on_edge_cases(
    spark, any_size, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    profiles.dataset_profile(spark, data_dir, output.folder)
    assert_matches_sql(output.read("histograms"), charts_sql.HISTOGRAM_SQL, data_dir)
    assert_matches_sql(output.read("box_stats"), charts_sql.BOX_STATS_BY_SQL, data_dir)


def test_unlabelled_rows_are_excluded_only_from_box_plots(
    spark, any_size, tmp_path, output
):
    records = [(1, 0), (1, 0), (2, 10), (3, 20), (4, 110), (5, None), (6, 0)]
    tables = {
        "train_values": [
            form(i, population=n, gps_height=None, amount_tsh=0.0) for i, n in records
        ],
        "train_labels": [label(2, None), *[label(i, "Functional") for i in (1, 3, 3)]],
        "test_values": [],
    }
    profiles.dataset_profile(
        spark, write_tables(tmp_path / "data", tables), output.folder
    )
    zero_counts = dict(output.read("zero_counts").collect())
    assert [
        zero_counts[name] for name in ("population", "gps_height", "amount_tsh")
    ] == [3, 0, 8]
    column_filter = "column_name IN ('population', 'gps_height', 'amount_tsh')"
    bins = output.read("histograms").filter(column_filter)
    assert rows(bins.selectExpr("min(bin_low)", "max(bin_high)", "sum(n)")) == [
        (10, 110, 4)
    ]
    box_stats = output.read("box_stats").filter(column_filter)
    assert rows(box_stats.select("status", "n", "median")) == [("functional", 2, 20)]


def test_dataset_profile_skips_missing_columns(spark, tiny_dir, tmp_path, output):
    drop_input_columns(tmp_path, "basin", "longitude")
    assert profiles.dataset_profile(spark, tiny_dir, output.folder).count() == 38
    assert output.current().read_report() == {
        "joined": {"n_rows": 7, "n_columns": 38},
        "test": {"n_rows": 1, "n_columns": 37},
        "columns_per_type": {"string": 28, "bigint": 6, "double": 2, "boolean": 2},
    }


def test_analysis_table_reports_zero_counts_and_raises_on_missing_columns(
    spark, tiny_dir, tmp_path, output
):
    cleaning.analysis_table(spark, tiny_dir, output.folder)
    report = output.current().read_report()
    assert (
        report["zeros_before"]["population"],
        report["zeros_after"]["population"],
    ) == (4, 0)
    assert report["columns"]["population"] == {"n_distinct": 1, "pct_missing": 66.67}
    drop_input_columns(tmp_path, "source_class")
    with pytest.raises(ValueError, match="source_class"):
        cleaning.analysis_table(spark, tiny_dir, output.folder)


def test_clean_dataset_report_reconciles_row_counts(spark, tiny_dir, output):
    for _ in range(2):
        cleaning.publish_clean_dataset(spark, tiny_dir, output.folder)
    assert output.read("clean_dataset").count() == 2
    expected = {"n_merged": 6, "n_unlabelled": 1, "n_duplicates": 3, "n_published": 2}
    assert output.current().read_report() == expected


def test_dataset_with_missing_values_is_not_published(
    spark, tiny_dir, output, monkeypatch
):
    monkeypatch.setattr("tapstand.operators.cleaning.clean_data", lambda df: df)
    with pytest.raises(DataCheckError, match="year_recorded"):
        cleaning.publish_clean_dataset(spark, tiny_dir, output.folder)
    assert output.current() is None


def test_validation_and_age_jobs_publish_summaries(spark, tiny_dir, output):
    audits.validate_survey(spark, tiny_dir, output.folder)
    violations = output.current().read_report()["violations"]
    assert {rule: n for rule, n in violations.items() if n} == {
        "bad_date": 2,
        "no_label": 2,
    }
    charts.age_box_stats(spark, tiny_dir, output.folder)
    assert output.current().read_report() == {"n_unparsed_dates": 1}
    outcomes.age_profile(spark, tiny_dir, output.folder)
    assert rows(output.read("age_by_status")) == [("functional", 5, 22)]


@pytest.mark.parametrize("zero_is_unknown, mean", [(True, 150), (False, 30)])
def test_hypothesis_report_accepts_custom_analyses(
    spark, tiny_dir, output, zero_is_unknown, mean
):
    analyses = {"use by basin": hypotheses.Means("population", "basin", top=1)}
    hypotheses.hypothesis_report(
        spark, tiny_dir, output.folder, analyses, zero_is_unknown
    )
    assert rows(output.read("hypotheses").drop("hypothesis", "metric")) == [
        ("plain", "functional", mean),
        ("plain", "missing", 150),
    ]


def test_feature_profile_matches_published_tables(spark, small_dir, output):
    features.prepare_features(spark, small_dir, output.folder)
    merged = WaterPoints(spark, small_dir).merged()
    train_features = output.read("train_features")
    assert (
        train_features.columns
        == output.read("test_features").columns
        == ["id", *FEATURES]
    )
    assert rows(output.read("train_labels")) == rows(
        merged.select("id", "status_group")
    )
    expected = profiling.compare_profiles(
        merged.select(FEATURES), train_features.drop("id")
    )
    assert_same_rows(output.read("profile").collect(), expected.collect())


def test_rejected_lines_are_quarantined_with_raw_text(spark, awkward_dir, output):
    ingest.ingest_survey_csv(spark, awkward_dir, output.folder)
    expected = f"""
        SELECT r.*, line FROM ({ingest_sql.CSV_REJECTS_SQL}) r JOIN csv_lines USING (line_id)
        WHERE dataset != 'train_labels'"""
    assert_matches_sql(output.read("quarantine"), expected, awkward_dir)
    report = output.current().read_report()
    assert report.pop("n_lines") == sum(report.values())


def test_ingest_does_not_publish_on_line_count_mismatch(
    spark, single_dir, output, monkeypatch
):
    check = deliveries.check_dataset
    monkeypatch.setattr(
        deliveries, "check_dataset", lambda *a: check(*a).filter("line_no = 1")
    )
    with pytest.raises(DataCheckError, match="add up"):
        ingest.ingest_survey_csv(spark, single_dir, output.folder)
    assert output.current() is None


def test_export_partitions_by_region_and_writes_csv_header(
    spark, tiny_dir, tmp_path, output
):
    ingest.write_table(spark, tiny_dir, output.folder)
    assert list(tmp_path.glob("output/*/parquet/region_code=1/*.parquet"))
    (path,) = tmp_path.glob("output/*/csv/*.csv")
    assert path.read_text().splitlines()[0].split(",") == ["id", *FEATURES]


def test_upserts_keep_latest_visits_and_recover_from_failure(spark, tiny_dir, output):
    initial_rows = rows(revisits.upsert_resurveys(spark, tiny_dir, output.folder))
    assert (
        rows(revisits.upsert_resurveys(spark, tiny_dir, output.folder)) == initial_rows
    )

    older = make_visit(9, 1, 1, "x")
    newer = make_visit(8, 11, 7, "y")
    late_batch_dir = write_tables(f"{tiny_dir}/late", {"resurveys": [older, newer]})
    visits = spark.read.parquet(f"{late_batch_dir}/resurveys.parquet")
    with pytest.raises(Exception, match="power cut"):
        revisits.upsert_visits(
            output, visits.filter("assert_true(id != 7, 'power cut') IS NULL")
        )
    assert rows(output.read("water_points").drop("saved_at")) == initial_rows

    merged = revisits.upsert_visits(output, visits)
    assert values(merged, "status_group") == [
        "non functional",
        None,
        None,
        "FUNCTIONAL",
        "y",
    ]
    assert values(merged, "change_kind") == [
        "updated",
        "kept",
        "kept",
        "kept",
        "inserted",
    ]
