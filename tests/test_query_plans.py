"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tapstand.operators import (
    components,
    encoding,
    ordering,
    profiling,
    quality,
    segments,
)
from tapstand.operators.joins import join_labels_weighted
from tapstand.plans import (
    audits,
    charts,
    cleaning,
    features,
    ingest,
    outcomes,
    profiles,
)
from tapstand.plans.inputs import WaterPoints
from tapstand.session import temporary_settings
from tapstand.sources.scratch import checkpoint
from tapstand.streaming.jobs import stream_encode
from tests.sample_tables import form, label, write_tables
from tests.support import executed_plan

# Thresholds low enough for a few megabytes to count as skew.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_top_segments_prunes_unused_columns(spark, small_dir):
    plan = executed_plan(outcomes.top_segments(spark, small_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,management:string,payment_type:string",
        "id:bigint,status_group:string",
    ]


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = executed_plan(audits.sentinel_hotspots(spark, small_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(construction_year,0\)", plan)
    plan = executed_plan(profiles.preview(spark, small_dir))
    assert len(re.findall(r"PushedFilters: .*In\(id", plan)) == 2


@pytest.mark.parametrize(
    "operator",
    [profiling.cardinality, profiling.describe_categorical, quality.missing_report],
)
def test_all_columns_are_profiled_in_one_scan(spark, small_dir, operator):
    assert (
        executed_plan(operator(WaterPoints(spark, small_dir).values)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.redundant_columns,
        audits.train_test_shift,
        charts.box_stats,
        charts.histogram,
        ingest.value_type_census,
        outcomes.crosstab_share,
        outcomes.value_counts,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_percentile_aggs(
    spark, as_if_large, small_dir, job
):
    plan = executed_plan(job(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|percentile", plan)


def test_aqe_splits_partition_with_undeclared_skewed_key(spark, as_if_large):
    forms = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS id", "sha2(string(id), 256) AS name"
    )
    labels = spark.range(300_000).selectExpr("id", "string(id % 2) AS status")
    with temporary_settings(spark, SKEW_SETTINGS):
        counts = segments.count_by(
            join_labels_weighted(forms, labels), "name", "status"
        )
        assert "skew=true" in executed_plan(counts.filter("n > 1"))


@pytest.fixture
def sixteen_tasks(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def assert_no_task_skew(df, task_col):
    row_counts = [n for _, n in df.groupBy(task_col).count().collect()]
    assert max(row_counts) < 2 * sum(row_counts) / 16


def create_skewed_names_df(spark):
    """Build a DataFrame where a third of the rows share one name outside the 500 training names."""
    name_expr = "if(id % 3 = 0, 'unseen', string(id)) AS name"
    return spark.range(150_000, numPartitions=2).selectExpr("id", name_expr)


@pytest.mark.parametrize("cols", [["a"], ["a", "b"]])
def test_ordinal_encode_avoids_skew_on_unseen_hot_key(spark, sixteen_tasks, cols):
    col_exprs = dict.fromkeys(cols, col("id").cast("string"))
    vocabulary = encoding.fit_ordinal(spark.range(500).withColumns(col_exprs), cols)
    skewed_df = create_skewed_names_df(spark).withColumns(
        dict.fromkeys(cols, col("name"))
    )
    encoded_df = encoding.ordinal_encode(skewed_df, vocabulary, cols).filter("a = -1")
    assert_no_task_skew(encoded_df.withColumn("task", spark_partition_id()), "task")


def test_stream_encode_avoids_skew_within_micro_batch(spark, sixteen_tasks, tmp_path):
    forms = [form(i, installer=str(i)) for i in range(500)]
    labels = [label(i, None) for i in range(500)]
    write_tables(tmp_path, {"train_values": forms, "train_labels": labels})
    skewed_df = create_skewed_names_df(spark).withColumnRenamed("name", "installer")
    skewed_df.write.parquet(str(tmp_path / "test_values.parquet"))
    encoded_df = stream_encode(spark, str(tmp_path), str(tmp_path / "output"))
    assert_no_task_skew(encoded_df, "_metadata.file_name")


def test_relabel_avoids_skew_on_high_degree_node(spark, sixteen_tasks):
    edges = create_skewed_names_df(spark).selectExpr("string(id) AS a", "name AS b")
    roots = checkpoint(edges.selectExpr("b", "'leader'").distinct())
    relabelled = components._relabel(edges, "b", roots).withColumn(
        "task", spark_partition_id()
    )
    assert_no_task_skew(relabelled.filter("b = 'leader'"), "task")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    plans, dummy_df = [], spark.range(1)

    def spy_on(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    spy_on(type(dummy_df), "checkpoint", lambda df: df)
    for method in ("save", "parquet"):
        spy_on(type(dummy_df.write), method, lambda writer: writer._df)
    return plans


@pytest.mark.parametrize(
    "job, n_lookups",
    [
        (features.prepare_features, 4),
        (profiles.dataset_profile, 0),
        (cleaning.analysis_table, 0),
    ],
)
def test_labels_are_joined_once(
    spark, as_if_large, small_dir, stored_plans, job, n_lookups
):
    result = job(spark, small_dir)
    plans = "\n".join([*stored_plans, executed_plan(result)])
    assert (
        len(re.findall(r"Join \[id#", plans))
        == plans.count("train_values.parquet")
        == 1
    )
    # Encoding a table takes one narrow and one wide join, however many vocabularies are large.
    assert len(re.findall(r"Join \[[^]]*(_cell|_combination)#", plans)) == n_lookups


def scans_of_number_frequencies(plan):
    return len(re.findall(r"ReadSchema: struct<column_name:string,value:double", plan))


def test_before_and_after_profiles_share_one_numeric_frequency_scan(
    spark, any_size, small_dir, stored_plans
):
    features.prepare_features(spark, small_dir)
    assert max(map(scans_of_number_frequencies, stored_plans)) == 1


def test_dataset_profile_and_charts_share_scans(spark, small_dir, stored_plans):
    profiles.dataset_profile(spark, small_dir)
    # One scan each to size, sort and aggregate the groups, then one to compute the histograms.
    assert sum(map(scans_of_number_frequencies, stored_plans)) == 4


@pytest.fixture
def collected_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame collected during a test."""
    plans, df_class = [], type(spark.range(1))
    original = df_class.collect

    def wrapper(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original(df)

    monkeypatch.setattr(df_class, "collect", wrapper)
    return plans


def test_target_count_totals_and_sizes_are_computed_on_write(
    spark, small_dir, collected_plans
):
    features.target_encode(spark, small_dir)
    assert "\n".join(collected_plans).count("FileScan") == 1


def test_target_encode_codegen_stays_within_jit_method_limit(
    spark, any_size, small_dir, capsys
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        features.target_encode(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_null_check_is_pushed_down_to_parquet(spark, small_dir, monkeypatch):
    plans, df_class = [], type(spark.range(1))
    monkeypatch.setattr(df_class, "count", lambda df: plans.append(executed_plan(df)))
    quality.require_complete(
        WaterPoints(spark, small_dir).values.select("basin", "latitude")
    )
    assert "PushedFilters: [Or(IsNull(basin),IsNull(latitude))]" in plans[0]


def test_one_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 3 AS id")
    map_side_plan = executed_plan(ordering.one_per_key(df, "id")).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)
