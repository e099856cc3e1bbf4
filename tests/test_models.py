import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tapstand.models import classifiers
from tapstand.models.classifiers import Classifier, fit_classifier
from tapstand.models.encoder import (
    ShareEncoder,
    ClassificationTask,
    transformed_by_each,
)
from tapstand.plans import outcomes
from tapstand.plans.inputs_sql import EXAMPLES, PUMP_AGE
from tests.support import connect_duckdb, rows, table, values

TASK = ClassificationTask(
    ["the size", "kind", "constant", "name"], "label", ["a", "b", "c"]
)

SMALL_MODELS = {
    "logistic": lambda: classifiers.logistic(maxIter=15),
    "tree": classifiers.tree,
    "forest": lambda: classifiers.forest(featureSubsetStrategy="all", numTrees=3),
    "boosted": lambda: classifiers.boosted(maxIter=2, maxDepth=2),
}


@pytest.fixture(scope="module")
def examples(spark):
    """Return training data where kind and size determine the label and each name is unique."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id",
        "double(id % 2 * 10) AS `the size`",
        "if(id % 3 = 0, NULL, id % 3 = 1) AS kind",
        "1 AS constant",
        "string(id) AS name",
        "CASE WHEN id % 3 = 0 THEN 'c' WHEN id % 2 = 0 THEN 'a' ELSE 'b' END AS label",
    )


def learned(encoder):
    return encoder.class_sizes, encoder.means, rows(encoder.shares)


def test_encoder_excludes_rare_categories_to_prevent_target_leakage(examples):
    encoder = ShareEncoder.fit(examples, TASK)
    shares = {
        (row.column_name, row.value): row.shares for row in encoder.shares.collect()
    }
    assert {name for name, _ in shares} == {"kind"}
    assert shares["kind", "nan"] == pytest.approx([20 / 3 / 220, (200 + 20 / 3) / 220])
    assert (encoder.class_sizes, encoder.means) == (
        [200] * 3,
        {"the size": 5, "constant": 1},
    )
    assert (
        ShareEncoder.fit(examples, replace(TASK, min_category_rows=1)).shares.count()
        == 603
    )


def test_fit_each_matches_separately_fitted_encoders(examples):
    subsets = [col("id") < 200, col("label") != "a", col("id") < 0]
    expected = [
        learned(ShareEncoder.fit(examples.filter(subset), TASK)) for subset in subsets
    ]
    assert (
        list(map(learned, ShareEncoder.fit_each(examples, TASK, subsets))) == expected
    )


def test_reloaded_classifier_handles_high_cardinality_features(
    spark, tmp_path, any_size
):
    points = spark.range(30_000).selectExpr(
        "string(id % 1000) AS ward",
        "string(id % 97) AS funder",
        "substr('abc', id % 1000 % 3 + 1, 1) AS label",
    )
    task = ClassificationTask(["ward", "funder"], "label", TASK.labels)
    fit_classifier(points, task, classifiers.tree()).save(spark, str(tmp_path))
    predictions = Classifier.load(spark, str(tmp_path)).predict(
        points, ["ward", "label"]
    )
    assert predictions.filter("label = predicted").count() == 30_000


@pytest.mark.parametrize("features", [["the size"], ["kind"]])
def test_classifier_handles_single_feature_type_and_empty_class(examples, features):
    train = examples.filter("label = 'a' OR (label = 'c' AND `the size` > 0)")
    model = fit_classifier(
        train, ClassificationTask(features, "label", TASK.labels), classifiers.tree()
    )
    assert model.predict(train, ["label"]).filter("label != predicted").count() == 0


def test_boosted_trees_assign_zero_probability_to_empty_class(examples):
    train = examples.filter("label = 'c' OR (label = 'b' AND id < 300)")
    model = fit_classifier(train, TASK, SMALL_MODELS["boosted"]())
    assert classifiers.get_class_order(model.encoder) == ["c", "b"]
    for label, probs, predicted in model.predict(train, ["label"]).collect():
        assert (predicted, probs[0], sum(probs)) == (label, 0, pytest.approx(1))


@pytest.mark.parametrize(
    "used, expected", [("label = 'b'", [0, 1, 0]), ("false", [1 / 3] * 3)]
)
def test_classifier_falls_back_to_priors_with_fewer_than_two_classes(
    examples, used, expected
):
    model = fit_classifier(examples.filter(used), TASK, classifiers.boosted())
    assert model.predict(examples, []).first().probabilities == expected


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_odds_ratios_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT status = 'non functional' AS failed, 1 AS intercept, {PUMP_AGE} / 10 AS age_decades,
               ln(population) AS log_population, quantity, extraction_type_class
        FROM (FROM {EXAMPLES} WHERE population > 0)"""
    train = connect_duckdb(data_dir).sql(sql).df().dropna()
    categorical_cols = ["quantity", "extraction_type_class"]
    design = pd.get_dummies(train, columns=categorical_cols, prefix_sep="=").astype(
        float
    )
    design = design.drop(
        columns=[f"{c}={min(train[c].mode())}" for c in categorical_cols]
    )
    y = design.pop("failed").to_numpy()
    x = design.to_numpy()
    beta = np.zeros(x.shape[1])
    penalty = np.diag(design.columns != "intercept").astype(float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta
        )

    actual = dict(outcomes.failure_odds_ratios(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(design.columns, np.exp(beta))), rel=1e-6)


def test_odds_ratios_are_empty_for_single_outcome(spark, single_dir):
    assert outcomes.failure_odds_ratios(spark, single_dir).collect() == []


def test_shared_lookup_matches_per_encoder_transform(examples, any_size):
    overrides = {
        "name": expr("string(id % 199)"),
        "village": expr("string(id DIV 3)"),
        "the size": expr("if(id % 7 = 0, NULL, if(id % 7 = 1, double('NaN'), id / 3))"),
    }
    df = examples.withColumns(overrides)
    task = replace(TASK, features=[*TASK.features, "village"], min_category_rows=3)
    encoders = ShareEncoder.fit_each(
        df, task, [col("id") % 5 != fold for fold in (0, 1)]
    )
    with transformed_by_each(encoders, df, ["id"]) as encoded_dfs:
        for encoder, encoded_df in zip(encoders, encoded_dfs, strict=True):
            assert sorted(encoded_df.collect()) == sorted(
                encoder.transform(df, ["id"]).collect()
            )
