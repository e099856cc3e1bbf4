"""Tests for the training jobs, including their accuracy on held-out water points."""

import numpy as np
import pandas as pd
import pytest

from tapstand.plans import training
from tapstand.plans.ingest_sql import INGEST_SURVEY_CSV_SQL
from tapstand.plans.inputs_sql import EXAMPLES
from tapstand.schema import CLASSES, FAILED, FEATURES, NEEDS_REPAIR, STATUSES
from tapstand.sources.outputs import Output
from tests.support import connect_duckdb, rows

PROBABILITY_COLUMNS = [f"p_{name}" for name in CLASSES]


def load_statuses(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT id, status FROM {EXAMPLES}")
        .df()
        .set_index("id")
        .status
    )


def assert_consistent(predictions, prediction_col):
    probabilities = predictions[PROBABILITY_COLUMNS].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )
    assert list(predictions[prediction_col]) == [
        STATUSES[i] for i in probabilities.argmax(axis=1)
    ]


@pytest.mark.parametrize(
    "job, lead",
    [
        (training.fit_logistic, 0.03),
        (training.fit_tree, 0.05),
        (training.fit_forest, 0.10),
        (training.fit_boosted, 0.10),
    ],
)
def test_models_outperform_majority_baseline_on_holdout(
    spark, medium_dir, tmp_path, job, lead
):
    predictions = job(spark, medium_dir, str(tmp_path)).toPandas()
    expected_labels = sorted(load_statuses(medium_dir).items())
    assert sorted(zip(predictions.id, predictions.status)) == expected_labels
    assert_consistent(predictions, "predicted")
    holdout = predictions[predictions.subset == "holdout"]
    accuracy = (holdout.status == holdout.predicted).mean()
    assert 0.15 < len(holdout) / len(predictions) < 0.25
    assert accuracy >= holdout.status.value_counts(normalize=True).max() + lead

    report = Output(spark, str(tmp_path)).current().read_report()
    assert sum(cell["n"] for cell in report["confusion_matrix"]) == len(holdout)
    assert [s["f1"] for s in report["scores"] if s["label"] == "accuracy"] == [accuracy]


def test_leaf_probabilities_match_training_class_proportions(
    spark, awkward_dir, tmp_path
):
    predictions = training.fit_tree(spark, awkward_dir, str(tmp_path)).toPandas()
    leaves = (
        Output(spark, str(tmp_path)).read("splits").dropna(subset=["leaf_no"]).collect()
    )
    assert len(leaves) == predictions.leaf_no.nunique() > 1
    for leaf in leaves:
        leaf_rows = predictions[predictions.leaf_no == leaf.leaf_no]
        proportions = [
            (leaf_rows.status[leaf_rows.subset == "train"] == s).mean()
            for s in STATUSES
        ]
        assert np.allclose(leaf_rows[PROBABILITY_COLUMNS], proportions)
        assert set(leaf_rows.predicted) == {leaf.predicted}


def test_rebalanced_model_meets_needs_repair_and_macro_recall_thresholds(
    spark, medium_dir
):
    holdout = (
        training.fit_rebalanced(spark, medium_dir)
        .filter("subset = 'holdout'")
        .toPandas()
    )
    recall = (holdout.status == holdout.predicted).groupby(holdout.status).mean()
    assert recall[NEEDS_REPAIR] >= 0.4 and recall.mean() >= 0.5


def test_boosting_reduces_and_logs_training_loss(spark, medium_dir, tmp_path):
    curve = training.boosting_loss_curve(spark, medium_dir, str(tmp_path)).toPandas()
    class_priors = load_statuses(medium_dir).value_counts(normalize=True)
    assert list(curve.iteration) == list(range(20))
    assert np.allclose(
        curve.baseline_loss, -(class_priors * np.log(class_priors)).sum()
    )
    assert curve.train_loss[19] < min(curve.train_loss[0], 0.9 * curve.baseline_loss[0])
    (log_path,) = tmp_path.glob("*/loss_log/*.csv")
    assert np.allclose(pd.read_csv(log_path, sep="\t").train_loss, curve.train_loss)


@pytest.mark.parametrize("family", ["forest", "logistic"])
def test_water_quantity_is_among_the_most_important_features(spark, medium_dir, family):
    ranked = (
        training.feature_importance(spark, medium_dir, family)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(ranked.index) == sorted(FEATURES)
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance["recorded_by"] == 0
    )
    assert ranked.sort_values("place").importance.is_monotonic_decreasing
    assert ranked.place[["quantity", "quantity_group"]].min() <= 3


def test_logistic_importance_is_reported_per_class(spark, medium_dir, tmp_path):
    ranked = training.logistic_importance(spark, medium_dir, str(tmp_path)).toPandas()
    importance = ranked.pivot(index="feature", columns="status", values="importance")
    assert importance.shape == (39, 3) and (importance.loc["recorded_by"] == 0).all()
    assert (2 * importance.max(axis=1) <= importance.sum(axis=1) + 1e-9).all()
    top_features = ranked.feature[(ranked.status == FAILED) & (ranked.place <= 5)]
    assert {"quantity", "quantity_group"} & set(top_features)
    coefficients = Output(spark, str(tmp_path)).read("coefficients").toPandas()
    assert set(coefficients.feature.dropna()) == set(FEATURES)


def test_cross_validation_splits_examples_into_five_similarly_sized_folds(
    spark, medium_dir
):
    folds = training.cross_validate(spark, medium_dir).toPandas()
    assert sorted(folds.fold_no) == [1, 2, 3, 4, 5]
    assert (
        set(folds.n_examples)
        == {folds.n_test.sum()}
        == {len(load_statuses(medium_dir))}
    )
    assert (folds.n_test / folds.n_examples).between(0.15, 0.25).all()
    assert folds.accuracy.mean() >= folds.majority_share.mean() + 0.03


def test_grid_search_selects_simplest_model_on_ties(spark, single_dir):
    best_df = training.grid_search(spark, single_dir).filter("is_best")
    assert rows(best_df.select("max_depth", "min_leaf")) == [(3, 50)]


def test_all_model_families_outperform_majority_baseline(spark, medium_dir):
    ranking = training.compare_models(spark, medium_dir).toPandas().set_index("model")
    accuracy_gain = ranking.accuracy.drop("majority") - ranking.accuracy["majority"]
    assert (
        len(accuracy_gain) == 4
        and accuracy_gain.min() >= 0.03
        and accuracy_gain.max() >= 0.10
    )
    assert ranking.sort_values("place").macro_f1.is_monotonic_decreasing
    assert ranking.n_holdout.nunique() == 1


def stop(*_):
    raise InterruptedError
