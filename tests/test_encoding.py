import math

import pytest
from pyspark.sql.functions import col

from tapstand.operators import encoding
from tapstand.operators.cleaning import stringify
from tapstand.operators.target_encoding import TargetEncoder
from tapstand.operators.weights import WEIGHT
from tapstand.plans import features
from tapstand.schema import FAILED, FUNCTIONAL
from tapstand.sources.outputs import Output
from tests.sample_tables import form, label, write_tables
from tests.support import executed_plan, rows, table, values


def test_codes_follow_code_point_order_and_unseen_values_get_minus_one(spark, pumps):
    train_df = stringify(pumps, ["installer"])
    vocabulary = encoding.fit_ordinal(train_df, ["installer"])
    encoded_df = encoding.ordinal_encode(train_df, vocabulary, ["installer"])
    assert values(encoded_df, "installer") == [2, 2, 1, 1, 0, 4, 3, 4]
    assert encoded_df.columns == pumps.columns
    test_df = table(spark, "id int, installer string", (1, "A"), (2, None), (3, "c"))
    encoded_df = encoding.ordinal_encode(test_df, vocabulary, ["installer"])
    assert values(encoded_df, "installer") == [-1, -1, 3]


@pytest.fixture
def names(spark):
    """Return a DataFrame with a skewed column: one value in a third of rows, null in a sixth."""
    name_expr = (
        "CASE WHEN id % 3 = 0 THEN 'none' WHEN id % 6 != 1 THEN string(id % 1000) END"
    )
    return spark.range(6000, numPartitions=16).selectExpr(
        "id", f"{name_expr} AS `the name`"
    )


def test_large_vocabulary_encoding_round_trips(names, any_size):
    vocabulary = encoding.Vocabulary(encoding.fit_ordinal(names, ["the name"]))
    encoded_df = vocabulary.encode(names, ["the name"])
    texts = values(names, "the name")
    codes = {text: code for code, text in enumerate(sorted(set(texts) - {None}))}
    assert values(encoded_df, "the name") == [codes.get(text, -1) for text in texts]
    assert rows(vocabulary.decode(encoded_df, ["the name"])) == rows(names)


def test_vocabulary_over_broadcast_limit_spreads_hot_key_across_partitions(
    names, as_if_large
):
    vocabulary = encoding.fit_ordinal(names, ["the name"])
    encoded_df = encoding.ordinal_encode(names, vocabulary, ["the name"])
    assert "Broadcast" not in executed_plan(encoded_df)
    hot_key_df = encoded_df.selectExpr("id", "spark_partition_id() AS task").filter(
        "id % 3 = 0"
    )
    assert hot_key_df.select("task").distinct().count() > 2


def test_collapse_rare_learns_from_training_rows_only(spark, pumps):
    common_values = encoding.common_values(pumps, ["installer"], top_n=1)
    test_df = table(
        spark, "id int, installer string", (1, "b"), (2, "b"), (3, "a"), (4, None)
    )
    collapsed_df = encoding.collapse_rare(test_df, common_values)
    assert values(collapsed_df, "installer") == ["other", "other", "a", None]


def test_standardize_uses_population_stddev(spark):
    schema = "id int, x double, constant double, empty double"
    train_df = table(
        spark,
        schema,
        (1, 1.0, 0.1, None),
        (2, 3.0, 0.1, None),
        (3, math.inf, 0.1, None),
    )
    test_df = table(spark, schema, (1, 5.0, 2.1, 1.0), (2, math.nan, 0.1, None))
    scaled_df = encoding.standardize(
        test_df, encoding.fit_scales(train_df, train_df.columns[1:])
    )
    assert rows(scaled_df) == [(1, 3, 2, None), (2, None, 0, None)]


def test_target_encoding_is_out_of_fold(spark, tmp_path):
    examples = {
        0: ("a", FUNCTIONAL),
        5: ("a", FUNCTIONAL),
        -4: ("a", FAILED),
        2: (None, FAILED),
    }
    tables = {
        "train_values": [form(i, ward=ward) for i, (ward, _) in examples.items()],
        "train_labels": [label(i, status) for i, (_, status) in examples.items()],
        "test_values": [
            form(10, ward="a"),
            form(11, ward="missing"),
            form(12, ward="unseen"),
        ],
    }
    output = Output(spark, str(tmp_path / "output"))
    encoded_df = features.target_encode(
        spark, write_tables(tmp_path, tables), output.folder, 2.0
    )
    expected = [(2 + 4 / 3) / 4, 0, 2 / 3, 0, 3 / 5, 1 / 3, 1 / 2]
    assert values(encoded_df, "ward_functional") == pytest.approx(expected)
    saved_df = (
        output.read("shares")
        .filter("column_name = 'ward'")
        .selectExpr("value", "shares[0]")
    )
    assert dict(saved_df.collect()) == pytest.approx(
        {"a": 3 / 5, "missing": 1 / 3, None: 1 / 2}
    )


def test_target_encoding_uses_all_category_rows_when_fold_lacks_category_or_is_invalid(
    spark, any_size
):
    schema = f"name string, status string, fold int, {WEIGHT} long"
    train_df = table(
        spark, schema, ("a;b,", "x", 0, 12), ("a;b,", "y", 2, 4), (None, "y", 1, 4)
    )
    encoder = TargetEncoder(
        train_df, ["name"], "status", {"x": "x", "y": "y"}, col("fold"), 3, 0.0
    )
    cases = [(name, fold) for name in ("a;b,", None) for fold in (0, 1, 2, 3, -1, None)]
    test_df = table(
        spark, "id int, name string, fold int", *[(i, *c) for i, c in enumerate(cases)]
    )
    category_rates = [0, 0.75, 1, 0.75, 0.75, 0.75]
    global_rates = [0, 0.75, 0.75, 0.6, 0.6, 0.6]
    assert (
        values(encoder.transform(test_df, col("fold")), "name_x")
        == category_rates + global_rates
    )
